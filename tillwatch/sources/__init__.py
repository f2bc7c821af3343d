"""Readers and writers: input tables, CSV folders, snapshots, models and the warehouse."""
