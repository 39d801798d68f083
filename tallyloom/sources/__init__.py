"""Readers and writers for source tables, delimited files, persisted results and scratch storage."""
