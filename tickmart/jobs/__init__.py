"""Idempotent batch jobs that write to a warehouse and are safe to rerun after an interruption."""
