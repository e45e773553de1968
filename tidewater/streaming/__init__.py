"""Structured Streaming forms of the consumer and producer, and stream-only reports."""
