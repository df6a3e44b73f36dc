"""Column functions: lenient numbers and dates, JSON validity, dump tuples."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from claimsieve.functions import as_double, as_money, is_strict_date, leading_date
from claimsieve.functions.dumps import clean_literals, split_tuple


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_leading_date(spark):
    values = ["5-9-2019", "05-09-2019", "15-03-2020 09:30:00", "31-02-2020", "2020-03-15", "", None, "null",
              " 15-03-2020", "15-03-20201"]
    expected = [date(2019, 9, 5), date(2019, 9, 5), date(2020, 3, 15), None, None, None, None, None, None, None]
    assert _one_col(spark, values, leading_date) == expected


def test_strict_date(spark):
    values = ["05-09-2019", "5-9-2019", "15-03-2020 09:30:00", "31-02-2020", None]
    assert _one_col(spark, values, is_strict_date) == [True, False, False, False, False]


def test_as_double(spark):
    values = ["7", " 7", "7.5", "-3", "1e3", "abc", "", " ", "null", None, "1d", "NaN", "0.0000", ".5"]
    expected = [7.0, 7.0, 7.5, -3.0, 1000.0, None, None, None, None, None, None, None, 0.0, 0.5]
    assert _one_col(spark, values, as_double) == expected


def test_as_money(spark):
    values = ["299700.01", "100", "", "null", "12.345678", "-5.5"]
    expected = [Decimal("299700.0100"), Decimal("100.0000"), None, None, Decimal("12.3457"), Decimal("-5.5000")]
    assert _one_col(spark, values, as_money) == expected


def test_split_and_clean_dump_tuple(spark):
    # A made-up tuple exercising quoted commas, doubled apostrophes, to_date and null.
    line = "values ('C1', 'a, b', to_date('10-03-2020', 'dd-mm-yyyy'), null, 5, '', 'it''s');"
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(split_tuple(F.col("line")).alias("f")).select("f", clean_literals(F.col("f")).alias("v")).first()
    assert row.f == ["'C1'", "'a, b'", "to_date('10-03-2020', 'dd-mm-yyyy')", "null", "5", "''", "'it''s'"]
    assert row.v == ["C1", "a, b", "10-03-2020", "null", "5", "", "it's"]
