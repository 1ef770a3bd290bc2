"""Structured Streaming queries that incrementally update tables from log records and extracts.

Late-arriving rows are never dropped, and results are exactly-once across restarts.
"""
