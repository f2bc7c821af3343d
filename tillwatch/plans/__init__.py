"""Idempotent batch jobs that combine operators and write to a warehouse."""
