"""Readers and writers: stored tables, raw delivered lines and split files."""
