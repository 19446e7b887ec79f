"""Readers and writers: table files, catalog tables, the keyed post store."""

from feedlens.sources.tables import read_languages, read_table, table_path

__all__ = [
    "read_languages",
    "read_table",
    "table_path",
]
