"""Per-country dashboard measures: frequency, composition, extent, intensity and their trends."""
