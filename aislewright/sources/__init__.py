"""Readers and writers for input tables, the product store, CSV snapshots and shared scratch space."""
