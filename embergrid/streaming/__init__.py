"""Structured Streaming jobs that incrementally update tables from the detection feed.

Messages can arrive months late and out of order, and must never be dropped, so no job sets a watermark.
"""
