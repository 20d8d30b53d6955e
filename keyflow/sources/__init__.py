"""Readers for the feed tables, streams and topics, always with declared schemas."""

from keyflow.sources.tables import SCHEMAS, read_table, read_table_stream

__all__ = ["SCHEMAS", "read_table", "read_table_stream"]
