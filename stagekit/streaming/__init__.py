"""Structured Streaming loads: extract files as they arrive, and changed rows as micro-batches."""
