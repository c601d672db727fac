"""Data quality: detection validation and profiling, warehouse load reconciliation, and feed timeliness."""
