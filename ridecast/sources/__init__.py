"""Readers and writers for input tables, schedule files, scratch storage and incremental tables."""
