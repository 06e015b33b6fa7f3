"""Batch jobs that write stored tables. Each is safe to rerun after an interruption."""
