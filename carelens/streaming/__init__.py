"""Structured Streaming jobs that incrementally update stored tables as feed files arrive.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Results are
independent of arrival order and batch size, and every job is idempotent when a micro-batch is
replayed after a restart.
"""
