"""Lenient readers for wire text: numbers, dates and blanks.

All wire values are text. The audit reads some of them as numbers or dates;
a value that does not read gives NULL instead of failing the job, whatever
the session's ANSI setting. Every reader here is a built-in Spark expression,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimsieve.schemas import AMOUNT, LARGEST_AMOUNT, MONEY

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# A leading day-month-year date: one- or two-digit day and month, four-digit year.
LEADING_DATE_PATTERN = r"^(\d{1,2}-\d{1,2}-\d{4})(?!\d)"

# The same date with two-digit day and month and nothing after it.
STRICT_DATE_PATTERN = r"^\d{2}-\d{2}-\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Text without surrounding white space (tabs and newlines included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after trimming."""
    x = _col(c)
    return x.isNull() | (strip_ws(x) == "")


def _number_text(c: Column | str) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def as_double(c: Column | str) -> Column:
    """Trimmed text read as a double; NULL for blanks, 'null' and other junk."""
    return _number_text(c).try_cast("double")


def as_amount(c: Column | str) -> Column:
    """Trimmed text read as a wide decimal, rounded to four places; NULL for junk.

    A number beyond the type reads as the largest amount of its sign, so it
    still counts as above any cap and a sum over many rows cannot overflow.
    """
    text = _number_text(c)
    size = text.try_cast("double")
    largest = F.lit(LARGEST_AMOUNT)
    return (
        F.when(size >= largest, largest.cast(AMOUNT))
        .when(size <= -largest, (-largest).cast(AMOUNT))
        .otherwise(text.try_cast(AMOUNT))
    )


def as_money(c: Column | str) -> Column:
    """Trimmed text read as decimal(18,4) for output; NULL for junk and what does not fit."""
    return as_amount(c).try_cast(MONEY)


def money(c: Column | str) -> Column:
    """A wide amount as decimal(18,4) for output; NULL when it does not fit."""
    return _col(c).try_cast(MONEY)


def leading_date(c: Column | str) -> Column:
    """The leading d-M-yyyy date of the text, ignoring a trailing time.

    NULL when the text does not start with such a date or the date does not
    exist (31-02-2020).
    """
    head = F.regexp_extract(_col(c), LEADING_DATE_PATTERN, 1)
    return F.try_to_date(F.when(head != "", head), "d-M-yyyy")


def is_strict_date(c: Column | str) -> Column:
    """True when the text is exactly dd-MM-yyyy and names a real date."""
    x = _col(c)
    return F.coalesce(x.rlike(STRICT_DATE_PATTERN) & F.try_to_date(x, "dd-MM-yyyy").isNotNull(), F.lit(False))


# The same readers for SQL text. ``tests/test_rule_trial.py`` holds both forms against each other.
SQL_READERS = {
    "wire_number(text STRING)": rf"""RETURNS DECIMAL(28,4) RETURN
      WITH read AS (SELECT regexp_extract(regexp_replace(text, r'^\s+|\s+$', ''), r'{NUMBER_PATTERN}', 0) AS found)
      SELECT CASE
        WHEN found = '' THEN NULL
        WHEN try_cast(found AS DOUBLE) >= {LARGEST_AMOUNT} THEN CAST({LARGEST_AMOUNT} AS DECIMAL(28,4))
        WHEN try_cast(found AS DOUBLE) <= -{LARGEST_AMOUNT} THEN CAST(-{LARGEST_AMOUNT} AS DECIMAL(28,4))
        ELSE try_cast(found AS DECIMAL(28,4)) END FROM read""",
    "wire_date(text STRING)": rf"""RETURNS DATE RETURN
      try_to_date(nullif(regexp_extract(text, r'{LEADING_DATE_PATTERN}', 1), ''), 'd-M-yyyy')""",
}


def register_sql_readers(spark: SparkSession) -> None:
    """Offer ``wire_number(text)`` and ``wire_date(text)`` to the session's SQL, as built-in expressions."""
    for signature, body in SQL_READERS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} {body}")
