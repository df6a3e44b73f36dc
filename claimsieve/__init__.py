"""Inpatient claim audit on Spark: unpack claim messages, audit them against
stay history and settlements, route verdicts to hospitals and keep an archive."""

__version__ = "0.1.0"
