"""Embergrid: loading, warehousing and analysis of satellite hot-spot detections on Spark."""

__version__ = "0.1.0"
