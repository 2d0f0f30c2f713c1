"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and returns a writer to pass to ``runner.start``. Writes are keyed
and idempotent, so a micro-batch can safely be retried after a crash. No job uses a watermark, because rows can arrive
weeks late and must still be processed.
"""
