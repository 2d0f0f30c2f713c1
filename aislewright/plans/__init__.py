"""Batch jobs that connect operators to their output tables. Every job is safe to rerun."""
