"""Per-patient aggregates the secondary rules join to.

Every aggregate here is one row per key, so joining it to claims never fans
out, and Spark's partial aggregation keeps a patient with a large share of the
rows from overloading one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_amount, as_double, money


def patient_paid_totals(settlements: DataFrame) -> DataFrame:
    """patient_id, paid_total (NULL when no amount reads), settlements, flagged_rows.

    All settlement rows count, repeated rows included, with no year or flag
    filter. A flagged row has a settlement flag that reads as a non-zero number.
    """
    flag = as_double("d506_25")
    return (
        settlements.filter(F.col("e506_01").isNotNull())
        .groupBy(F.col("e506_01").alias("patient_id"))
        .agg(
            F.sum(as_amount("d506_24")).alias("paid_total"),
            F.count(F.lit(1)).alias("settlements"),
            F.count(F.when(flag.isNotNull() & (flag != 0), True)).alias("flagged_rows"),
        )
    )


def patients_with_history(history: DataFrame) -> DataFrame:
    """patient_id, stays: patients with at least one stay_history row."""
    return (
        history.filter(F.col("d504_02").isNotNull())
        .groupBy(F.col("d504_02").alias("patient_id"))
        .agg(F.count(F.lit(1)).alias("stays"))
    )


def patient_profile(history: DataFrame, settlements: DataFrame) -> DataFrame:
    """One row per patient with history or settlements.

    Both inputs are already grouped by patient, so the outer join reuses that
    partitioning instead of shuffling again.
    """
    paid = patient_paid_totals(settlements)
    stays = patients_with_history(history)
    joined = paid.join(stays, "patient_id", "full")
    return joined.select(
        "patient_id",
        "paid_total",
        F.coalesce("settlements", F.lit(0)).alias("settlements"),
        F.coalesce("flagged_rows", F.lit(0)).alias("flagged_rows"),
        F.coalesce("stays", F.lit(0)).alias("stays"),
    )


def cap_headroom(settlements: DataFrame, cap: Decimal = Decimal("300000")) -> DataFrame:
    """Per patient, how much reimbursement remains below the cap."""
    paid = patient_paid_totals(settlements)
    total = F.coalesce(F.col("paid_total"), F.lit(0))
    return paid.select(
        "patient_id",
        money(total).alias("paid_total"),
        money(F.lit(cap) - total).alias("headroom"),
        (total > F.lit(cap)).alias("over_cap"),
    )
