"""Structured Streaming jobs that incrementally update a warehouse as data arrives."""
