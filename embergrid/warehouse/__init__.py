"""The warehouse: the observation table, the staging view, the country dimension and the fact table."""
