"""Plain table writes used for rejects, landed messages and other job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimsieve.session import new_work_dir


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_rejects(df: DataFrame, path: str) -> DataFrame:
    """Write a rejects table and return it as read back from storage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it from there.

    What follows starts from the stored files, so nothing before them is
    computed twice or again after an executor is lost.
    """
    path = write_parquet(df, new_work_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
