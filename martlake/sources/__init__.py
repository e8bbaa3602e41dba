"""Readers and writers at the edges of the platform: raw tables, extracts, text landing and partitioned tables."""
