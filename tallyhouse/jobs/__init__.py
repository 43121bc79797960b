"""Batch jobs that write to the warehouse. Each is idempotent and can be rerun after an interruption."""
