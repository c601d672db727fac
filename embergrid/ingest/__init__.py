"""Ingest the download archive into the observation table: select, land, validate and load the CSV files."""
