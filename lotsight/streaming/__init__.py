"""Structured Streaming jobs over landing folders, with checkpoints and exactly-once output."""
