"""Idempotent batch jobs that write persistent tables."""
