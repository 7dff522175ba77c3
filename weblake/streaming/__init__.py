"""Structured Streaming: file ingestion, stream-fed gold and stateful stream operators."""
