"""Primary audit building blocks, as the original rules are written.

The primary audit keeps a claim when its headers with a stay of at most 14
days, paired with its class-'0' lines dated (as text) on the discharge day,
form 1 to 15 pairs. Pairs count rows: k copies of a message give k * k pairs
per matching line.

The pair count is computed without forming the pairs: headers are counted per
(claim id, discharge text), lines per (claim id, line date text), and the
product of the two counts is summed per claim. That join is one row per key
on each side, so a claim sent many times costs no more than one sent once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_amount, as_double
from claimsieve.policy import AS_WRITTEN, AuditPolicy
from claimsieve.sources.messages import header_rows, line_rows

AUDIT_LINE_FIELDS = ["d505_01", "e505_01", "e505_02", "d505_13", "e505_06"]


def stay_ok(stay_text_col, policy: AuditPolicy = AS_WRITTEN):
    """Stated stay read as a number and at most the limit; NULL fails."""
    return F.coalesce(as_double(stay_text_col) <= F.lit(policy.max_stay_days), F.lit(False))


def stay_length_filter(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Usable header rows whose stated stay is at most the limit (no lower bound)."""
    h = header_rows(parsed, ["d504_01", "d504_13"], extra=["msg_id"])
    return h.filter(stay_ok(F.col("d504_13"), policy)).select(
        "msg_id",
        F.col("d504_01").alias("claim_id"),
        F.col("d504_13").alias("stay_text"),
        as_double("d504_13").alias("stay_days"),
    )


def item_class_filter(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Lines of every parsed message whose item class is exactly the counted class."""
    lines = line_rows(parsed, AUDIT_LINE_FIELDS, usable_only=False)
    return lines.filter(F.col("e505_02") == F.lit(policy.counted_item_class)).select(
        "msg_id",
        F.col("d505_01").alias("claim_id"),
        F.col("e505_01").alias("line_no"),
        F.col("d505_13").alias("line_date"),
        F.col("e505_06").alias("line_amount"),
    )


def _eligible_headers(parsed: DataFrame, policy: AuditPolicy) -> DataFrame:
    h = header_rows(parsed, ["d504_01", "d504_12", "d504_13"])
    return h.filter(stay_ok(F.col("d504_13"), policy)).select(
        F.col("d504_01").alias("claim_id"), F.col("d504_12").alias("discharge_text")
    )


def _counted_lines(parsed: DataFrame, policy: AuditPolicy) -> DataFrame:
    lines = line_rows(parsed, AUDIT_LINE_FIELDS, usable_only=False)
    return lines.filter(F.col("e505_02") == F.lit(policy.counted_item_class)).select(
        F.col("d505_01").alias("claim_id"), F.col("d505_13").alias("discharge_text"), F.col("e505_01").alias("line_no")
    )


def discharge_day_pairs(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Every (header, line) pair of a claim dated on the discharge day, as text.

    This is the evidence table and emits one row per pair by definition; the
    audit itself uses :func:`discharge_day_pair_counts`.
    """
    return _eligible_headers(parsed, policy).join(_counted_lines(parsed, policy), ["claim_id", "discharge_text"])


def discharge_day_pair_counts(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """claim_id, cnt: number of discharge-day pairs per claim (claims with none absent)."""
    hc = _eligible_headers(parsed, policy).groupBy("claim_id", "discharge_text").agg(F.count(F.lit(1)).alias("hc"))
    lc = _counted_lines(parsed, policy).groupBy("claim_id", "discharge_text").agg(F.count(F.lit(1)).alias("lc"))
    joined = hc.join(lc, ["claim_id", "discharge_text"])
    return joined.groupBy("claim_id").agg(F.sum(F.col("hc") * F.col("lc")).alias("cnt"))


def discharge_day_line_limit(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Claims whose pair count is within the limits (at least one pair)."""
    cnt = discharge_day_pair_counts(parsed, policy)
    return cnt.filter(
        (F.col("cnt") >= policy.min_discharge_day_lines) & (F.col("cnt") <= policy.max_discharge_day_lines)
    )


def primary_survivors(parsed: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Every usable header copy of a claim that passes the primary audit."""
    ids = discharge_day_line_limit(parsed, policy).select("claim_id")
    h = header_rows(parsed, ["d504_01", "d504_02", "d504_14"], extra=["msg_id"]).select(
        "msg_id",
        F.col("d504_01").alias("claim_id"),
        F.col("d504_02").alias("patient_id"),
        F.col("d504_14").alias("hospital_id"),
    )
    return h.join(ids, "claim_id", "left_semi").select("msg_id", "claim_id", "patient_id", "hospital_id")


def claim_amount_totals(parsed: DataFrame, usable_only: bool) -> DataFrame:
    """claim_id, total, lines: line totals per claim id over all line copies.

    ``usable_only`` chooses the lines of usable messages (as the audit reads
    them) or of every parsed message (as the line table holds them).
    """
    lines = line_rows(parsed, ["d505_01", "e505_06"], usable_only=usable_only)
    return (
        lines.filter(F.col("d505_01").isNotNull())
        .groupBy(F.col("d505_01").alias("claim_id"))
        .agg(F.sum(as_amount("e505_06")).alias("total"), F.count(F.lit(1)).alias("lines"))
    )
