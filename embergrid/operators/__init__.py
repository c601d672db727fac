"""Join, ordering and graph operators that keep work evenly distributed under key skew."""
