"""Structured Streaming jobs.

Each function takes a streaming DataFrame, its output tables and a checkpoint directory, and returns
writers that :func:`tillwatch.streaming.runner.run` starts and supervises.
"""
