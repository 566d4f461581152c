"""Structured Streaming: running aggregates, event-time windows, stream joins, upserts and sinks."""
