"""Structured Streaming jobs that incrementally update tables from attendance and incident feeds.

Each ``update_`` function takes streams from ``feeds.read_feed`` and a folder for its checkpoint and
tables. It processes all available data and returns its output table. Each ``stream_`` job replays
the warehouse's history through one of these functions.

Late data is never dropped, so none of these jobs sets a watermark.
"""
