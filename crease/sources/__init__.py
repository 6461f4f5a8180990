"""Readers and writers: raw files bound to fixed schemas, CSV, and season-partitioned tables."""
