"""Readers: stored tables, claim messages, SQL dumps and archived headers."""
