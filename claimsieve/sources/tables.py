"""Readers for the stored tables the audit works on.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Reads go
through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_MESSAGES = "claim_messages"
STAY_HISTORY = "stay_history"
SETTLEMENT_RECORDS = "settlement_records"
HEADER_DUMP = "header_dump"
LINE_DUMP = "line_dump"
ARCHIVE_STAGING = "archive_staging"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLAIM_MESSAGES)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STAY_HISTORY)


def read_settlements(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SETTLEMENT_RECORDS)
