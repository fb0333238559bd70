"""Batch jobs that maintain stored tables. Each is idempotent and safe to restart after an interruption."""
