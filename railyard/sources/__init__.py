"""Readers and writers: declared-schema table scans, CSV publishing, appends."""

from railyard.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
