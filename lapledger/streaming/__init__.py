"""Structured Streaming jobs that incrementally update stored tables as new data lands.

Each builder takes streaming DataFrames and returns a ``DataStreamWriter``; the caller sets the checkpoint location
and trigger. No job drops late data, and replaying a micro-batch is idempotent.
"""
