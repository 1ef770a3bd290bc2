"""Readers for Parquet folders, file streams, external relational databases and small summary tables."""

from loadwarden.sources.files import read_table, stream_table
from loadwarden.sources.summaries import summary_table

__all__ = ["read_table", "stream_table", "summary_table"]
