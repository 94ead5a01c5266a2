"""Batch jobs that read and write tables. Each can be rerun after an interruption."""
