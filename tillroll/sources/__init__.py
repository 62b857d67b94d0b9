"""Readers and writers: declared schemas, table loading, CSV exchange and table storage."""
