"""Batch jobs that read from a warehouse, apply operators and write tables in idempotent steps."""
