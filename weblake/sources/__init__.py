"""Readers and writers: bronze JSON files, partitioned silver and gold, catalog registration."""
