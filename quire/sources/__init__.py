"""Readers and writers: input tables, Word folders, catalog tables and versioned tables."""
