"""Fire activity over time: daily series, anomalies, seasons, spells, time of day and fire power."""
