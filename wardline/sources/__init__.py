"""Readers and writers: declared-schema table reads, CSV exports and stored snapshots."""
