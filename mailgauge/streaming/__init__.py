"""Structured Streaming jobs that incrementally update saved tables.

The feed contains duplicates, rows that arrive days late, and timestamps decades in the future.
A watermark would drop the late rows and be advanced by the invalid timestamps, so these jobs do
not use one. Their final results are independent of arrival order and micro-batch boundaries.
"""
