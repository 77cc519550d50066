"""Structured Streaming jobs. Each ``start_...`` function returns a running ``StreamingQuery``.

Each job checkpoints to its output location, so restarting it with the same location resumes processing.
"""
