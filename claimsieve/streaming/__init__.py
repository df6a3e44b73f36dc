"""Structured Streaming jobs: landing the claim topic and auditing it in micro-batches."""
