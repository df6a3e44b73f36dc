"""Typed views of headers, stay history and settlements.

Rules compare some fields as raw text (claim, patient and hospital ids,
codes, the discharge text) and read others as numbers or dates. Empty strings
stay empty; only the number and date readers turn junk into NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_double, as_money, leading_date


def typed_headers(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable message row, with the audited header fields typed and ``extra`` columns kept."""
    h = F.col
    return parsed.filter(F.col("usable")).select(
        *extra,
        "msg_id",
        h("header.d504_01").alias("claim_id"),
        h("header.d504_02").alias("patient_id"),
        leading_date(h("header.d504_11")).alias("admit_date"),
        leading_date(h("header.d504_12")).alias("discharge_date"),
        h("header.d504_12").alias("discharge_text"),
        as_double(h("header.d504_13")).alias("stay_days"),
        h("header.d504_14").alias("hospital_id"),
        h("header.d504_20").alias("exemption_code"),
        h("header.d504_21").alias("diagnosis_code"),
        "arrival_time",
    )


def typed_history(history: DataFrame) -> DataFrame:
    """One row per stay_history row, repeats included."""
    return history.select(
        F.col("d504_01").alias("claim_id"),
        F.col("d504_02").alias("patient_id"),
        F.col("d504_14").alias("hospital_id"),
        F.col("d504_21").alias("diagnosis_code"),
        leading_date("d504_11").alias("admit_date"),
        leading_date("d504_12").alias("discharge_date"),
        as_double("d504_13").alias("stay_days"),
    )


def typed_settlements(settlements: DataFrame) -> DataFrame:
    """One row per settlement row, repeats included."""
    return settlements.select(
        F.col("d506_01").alias("settlement_id"),
        F.col("d506_02").alias("claim_id"),
        F.col("e506_01").alias("patient_id"),
        as_money("d506_24").alias("paid_amount"),
        as_double("d506_25").alias("settlement_flag"),
        leading_date("d506_13").alias("settled_on"),
    )
