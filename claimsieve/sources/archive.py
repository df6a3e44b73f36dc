"""Reading the staged verdict archive.

The archive holds one claim header JSON object per line, in files under
``.../<adopt or noadopt>/<epoch millis>.txt`` (adopt = accepted, noadopt =
rejected). Files written with CRLF leave a carriage return on each record;
replayed batches leave duplicate files; a few lines hold two records glued
together. Readers here tolerate all of that and never fail a job on a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import is_single_json_value, json_field, strip_trailing_cr
from claimsieve.schemas import ARCHIVED_HEADER_SCHEMA, CORRUPT_COLUMN

VERDICT_FOLDER_PATTERN = r"/(adopt|noadopt)/[^/]*$"


def verdict_folder(path: Column) -> Column:
    """'adopt' or 'noadopt' from a staged file path."""
    folder = F.regexp_extract(path, VERDICT_FOLDER_PATTERN, 1)
    return F.when(folder != "", folder)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return is_single_json_value(text) & text.rlike(r"^\s*\{")


def staged_records(staging: DataFrame) -> DataFrame:
    """Staging rows with ``rec`` (the record without one trailing CR) and ``verdict``."""
    return staging.withColumn("rec", strip_trailing_cr(F.col("record"))).withColumn(
        "verdict", verdict_folder(F.col("file_path"))
    )


def json_lines_scan(staging: DataFrame) -> DataFrame:
    """Each staged line read with the declared header schema; unreadable lines kept as corrupt."""
    return scanned_records(staging).select("file_path", "line_no", "d504_01", "d504_02", "d504_14", "corrupt")


def scanned_records(staging: DataFrame) -> DataFrame:
    """:func:`json_lines_scan` plus the verdict folder and file time of each line."""
    s = staged_records(staging)
    parsed = F.from_json(F.col("rec"), ARCHIVED_HEADER_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    # Under a one-element generator the parse runs once per line even when
    # later filters test its fields.
    once = F.struct(parsed.alias("h"), is_json_object(F.col("rec")).alias("ok"))
    s = s.select("*", F.explode(F.array(once)).alias("_once"))
    s = s.withColumn("_h", F.col("_once.h"))
    good = F.col("_once.ok")
    return s.select(
        "file_path",
        "line_no",
        "verdict",
        "file_time",
        F.when(good, F.col("_h.d504_01")).alias("d504_01"),
        F.when(good, F.col("_h.d504_02")).alias("d504_02"),
        F.when(good, F.col("_h.d504_14")).alias("d504_14"),
        F.when(~good, F.col("rec")).alias("corrupt"),
    )


def json_field_extract(staging: DataFrame) -> DataFrame:
    """Claim id and hospital of each staged line that is one JSON object, without a full parse."""
    s = staged_records(staging).filter(is_json_object(F.col("rec")))
    return s.select(
        "file_path",
        "line_no",
        json_field(F.col("rec"), "d504_01").alias("claim_id"),
        json_field(F.col("rec"), "d504_14").alias("hospital_id"),
    )
