"""Approximate statistics and model-based suggestions for planning archival description work."""
