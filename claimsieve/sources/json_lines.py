"""Tables delivered as JSON lines: one object per line, fields by name, missing ones null.

The columns are declared, never inferred, and all of them are text that comes
back exactly as sent. A line that is not one JSON object is kept apart with its
text, so a damaged delivery loses nothing and stops no load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.functions.json import is_single_json_value
from claimsieve.sinks.tables import stored, write_parquet
from claimsieve.sources.tables import table_path


def read_json_lines(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path``, and the lines that could not be read (``file_path, line``)."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in columns])
    # Inside a text, line breaks are escaped; only a newline ends a line.
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_path").alias("file_path"))
    is_object = is_single_json_value("value") & F.col("value").rlike(r"^\s*\{")
    row = F.when(is_object, F.from_json("value", schema))
    # Both outputs come from one parse, which is stored first.
    parsed = stored(lines.select("file_path", row.alias("row"), F.when(row.isNull(), F.col("value")).alias("line")), "json-lines")
    blank = F.trim(F.col("line")) == ""
    return parsed.where("row is not null").select("row.*"), parsed.where(F.col("row").isNull() & ~blank).select("file_path", "line")


def load_json_lines(spark: SparkSession, path: str, columns: list[str], root: str, name: str) -> DataFrame:
    """Load a delivery as the table ``name`` under ``root``, where every audit reads it; return the unreadable lines.

    These are also written beside it, as ``<name>_unreadable``.
    """
    rows, unreadable = read_json_lines(spark, path, columns)
    write_parquet(rows, table_path(root, name))
    return spark.read.schema(unreadable.schema).parquet(write_parquet(unreadable, table_path(root, f"{name}_unreadable")))
