"""Structured Streaming job execution, and stateful operators that span micro-batches."""
