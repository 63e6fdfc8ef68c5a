"""Batch jobs that maintain tables. Each can be rerun after a failure without creating duplicate rows."""
