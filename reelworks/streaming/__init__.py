"""Streaming jobs that incrementally update a stored result.

Rows can arrive months late and must still be included, so no job uses a watermark that would drop them.
Results are independent of arrival order, micro-batch boundaries and restarts.
"""
