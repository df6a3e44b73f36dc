"""Reading SQL text dumps of claim headers (D504) and charge lines (D505).

A dump is stored as one row per text line (file, 1-based line number, text).
Each record is an ``insert into ... (columns)`` line followed by a
``values (...);`` line; other lines are client commands. Values are named by
position in the wire layout of their table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.dumps import clean_literals, split_tuple
from claimsieve.schemas import HEADER_FIELDS, LINE_FIELDS

HEADER_SOURCE = "header"
LINE_SOURCE = "line"

EXPECTED_ARITY = {HEADER_SOURCE: len(HEADER_FIELDS), LINE_SOURCE: len(LINE_FIELDS)}
LAYOUT = {HEADER_SOURCE: HEADER_FIELDS, LINE_SOURCE: LINE_FIELDS}


def value_tuples(dump: DataFrame, source: str) -> DataFrame:
    """One row per values line: source, dump_file, line_no, fields (raw texts), arity."""
    rows = dump.filter(F.col("line").startswith("values"))
    fields = split_tuple(F.col("line"))
    return rows.select(
        F.lit(source).alias("source"),
        "dump_file",
        "line_no",
        fields.alias("fields"),
    ).withColumn("arity", F.size("fields").cast("int"))


def both_dumps(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    return value_tuples(header_dump, HEADER_SOURCE).unionByName(value_tuples(line_dump, LINE_SOURCE))


def cleaned_tuples(tuples: DataFrame) -> DataFrame:
    """The tuples with each raw value reduced to its plain text (``values``)."""
    return tuples.withColumn("values", clean_literals(F.col("fields")))


def arity_checked(tuples: DataFrame) -> DataFrame:
    """Adds ``kept``: the tuple has exactly the expected number of values for its table."""
    expected = F.when(F.col("source") == HEADER_SOURCE, F.lit(EXPECTED_ARITY[HEADER_SOURCE])).otherwise(
        F.lit(EXPECTED_ARITY[LINE_SOURCE])
    )
    return tuples.withColumn("kept", F.col("arity") == expected)


def named_records(dump: DataFrame, source: str, fields: list[str] | None = None) -> DataFrame:
    """Kept tuples of one dump, cleaned, with values named by position.

    Repeated tuples stay repeated. ``fields`` picks the named columns (all by default).
    """
    layout = LAYOUT[source]
    wanted = fields or layout
    t = arity_checked(cleaned_tuples(value_tuples(dump, source))).filter(F.col("kept"))
    return t.select("dump_file", "line_no", *[F.col("values")[layout.index(f)].alias(f) for f in wanted])


def rejected_tuples(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    """Tuples with the wrong number of values, kept whole for inspection."""
    t = arity_checked(both_dumps(header_dump, line_dump))
    return t.filter(~F.col("kept")).select("source", "dump_file", "line_no", "arity", "fields")
