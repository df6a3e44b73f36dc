"""Whole jobs: the two audits, their reports, the dump backfill and archive upkeep."""
