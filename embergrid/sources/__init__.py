"""Readers and writers for input tables, raw CSV directories, partitioned tables and the catalog."""
