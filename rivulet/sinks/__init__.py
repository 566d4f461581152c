"""Sinks: CSV, text, snapshots and topics for tables; files, topics and batch writers for streams."""
