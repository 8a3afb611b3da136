"""Readers: tables with declared schemas, card files, streams and message logs."""

from ledgerflow.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
