"""Compact summaries of very large datasets: mergeable sketches and a weighted sample."""
