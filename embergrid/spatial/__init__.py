"""Spatial fire analysis: map grids, burned area, nearby detections, recurring locations and industrial sites."""
