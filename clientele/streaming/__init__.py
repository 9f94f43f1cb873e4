"""Structured Streaming jobs over landed customer record batches."""
