"""Lazy transformations shared by all jobs: from detections to observations, staging rows and facts."""
