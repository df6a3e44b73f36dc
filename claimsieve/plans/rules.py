"""Single-rule queries: each secondary rule on its own, with its evidence.

These answer "which claims does this rule catch, and why" without running
the whole audit. They share the per-key aggregates of the audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import money
from claimsieve.operators.patients import patient_paid_totals, patients_with_history
from claimsieve.operators.primary import claim_amount_totals
from claimsieve.operators.readmission import latest_discharge_profile
from claimsieve.operators.readmission import readmission_pairs as _readmission_pairs
from claimsieve.operators.typing import typed_headers
from claimsieve.plans.audit_corrected import AUDIT_HEADER_FIELDS
from claimsieve.plans.audit_written import parse_headers, readmission_columns, written_claim_facts
from claimsieve.policy import AS_WRITTEN, CORRECTED, AuditPolicy
from claimsieve.sources.messages import CLAIM_ID_ONLY, latest_envelopes, line_rows, parse_messages


def settlement_reconciliation(messages: DataFrame, history: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per settled stay (d506_02): its settlement rows and whether its claim appears in history and messages.

    Settlements are matched to patients by the audit, so a settlement whose
    stay is unknown still counts toward the cap; this report sizes how many
    there are. Each side is reduced to distinct claim ids before the joins.
    """
    settled = settlements.filter(F.col("d506_02").isNotNull()).groupBy(F.col("d506_02").alias("claim_id")).agg(
        F.count(F.lit(1)).alias("settlements"))
    stays = history.select(F.col("d504_01").alias("claim_id")).distinct().withColumn("_h", F.lit(True))
    sent = parse_messages(messages, **CLAIM_ID_ONLY).filter(F.col("usable")).select("claim_id").distinct() \
        .withColumn("_m", F.lit(True))
    x = settled.join(stays, "claim_id", "left").join(sent, "claim_id", "left")
    return x.select("claim_id", "settlements", F.coalesce("_h", F.lit(False)).alias("in_history"),
                    F.coalesce("_m", F.lit(False)).alias("in_messages"))


def claim_amount_total(messages: DataFrame) -> DataFrame:
    """Per claim id: the total over all lines of parsed messages, and the line count."""
    totals = claim_amount_totals(parse_messages(messages, ["d504_01"], ["d505_01", "e505_06"]), usable_only=False)
    return totals.withColumn("total", money("total"))


def patient_paid_total(settlements: DataFrame) -> DataFrame:
    return patient_paid_totals(settlements).select("patient_id", money("paid_total").alias("paid_total"), "settlements")


def _claim_patients(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("usable")).select("claim_id", F.col("header.d504_02").alias("patient_id")).distinct()


def history_coverage(messages: DataFrame, history: DataFrame, settlements: DataFrame) -> DataFrame:
    """(claim id, patient) pairs the as-written secondary audit can judge.

    The claim has a line, and its patient has a stay and a settlement.
    """
    parsed = parse_messages(messages)
    with_line = line_rows(parsed, ["d505_01"], usable_only=False).select(F.col("d505_01").alias("claim_id")).distinct()
    stays = patients_with_history(history).select("patient_id")
    paid = patient_paid_totals(settlements).select("patient_id")
    pairs = _claim_patients(parsed)
    return (
        pairs.join(with_line, "claim_id", "left_semi")
        .join(stays, "patient_id", "left_semi")
        .join(paid, "patient_id", "left_semi")
        .select("claim_id", "patient_id")
    )


def _written_readmission(messages: DataFrame, history: DataFrame, rule: str, gap: str) -> DataFrame:
    headers = typed_headers(parse_headers(messages)).join(latest_discharge_profile(history), "patient_id", "left")
    hits = headers.select("claim_id", *readmission_columns(AS_WRITTEN)).filter(F.col(rule))
    return hits.groupBy("claim_id").agg(F.min(gap).cast("int").alias("min_gap_days"))


def same_hospital_readmission(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Claims readmitted to the same hospital within 7,000 days, as written (no lower bound)."""
    return _written_readmission(messages, history, "same_hospital", "same_gap")


def cross_hospital_readmission(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Claims with the same diagnosis at another hospital within 7,000 days, unless exempt."""
    return _written_readmission(messages, history, "cross_hospital", "cross_gap")


def cumulative_cap(messages: DataFrame, settlements: DataFrame, policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """(claim id, patient) pairs whose paid total plus claim total exceeds the cap."""
    parsed = parse_messages(messages)
    paid = patient_paid_totals(settlements).select("patient_id", "paid_total").filter(F.col("paid_total").isNotNull())
    totals = claim_amount_totals(parsed, usable_only=False).select("claim_id", F.col("total").alias("claim_total"))
    x = _claim_patients(parsed).join(paid, "patient_id").join(totals.filter(F.col("claim_total").isNotNull()),
                                                               "claim_id")
    over = (F.col("paid_total") + F.col("claim_total")) > F.lit(policy.reimbursement_cap)
    return x.filter(over).select(
        "claim_id", "patient_id", money("paid_total").alias("paid_total"), money("claim_total").alias("claim_total"))


def flagged_settlement(messages: DataFrame, settlements: DataFrame) -> DataFrame:
    """Claims whose patient has a settlement with a non-zero flag, with the number of such rows."""
    parsed = parse_messages(messages)
    flagged = patient_paid_totals(settlements).filter(F.col("flagged_rows") > 0).select("patient_id", "flagged_rows")
    x = _claim_patients(parsed).join(flagged, "patient_id")
    return x.groupBy("claim_id").agg(F.max("flagged_rows").alias("flagged_rows"))


def secondary_flagged_claims(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                             policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """Surviving, covered claims removed by the as-written secondary audit, with each rule's outcome.

    A claim qualifies when it passes the primary audit, can be judged at all
    (it has a line and a copy's patient has both a stay and a settlement) and
    meets at least one rule on some copy.
    """
    facts = written_claim_facts(messages, history, settlements, policy)
    x = facts.filter(F.col("survives") & F.col("has_line") & F.col("covered"))
    out = x.select("claim_id", "same_hospital", "cross_hospital", "over_cap", "flagged_settlement")
    return out.filter(F.col("same_hospital") | F.col("cross_hospital") | F.col("over_cap") | F.col("flagged_settlement"))


def readmission_pairs(messages: DataFrame, history: DataFrame, policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Each corrected-policy readmission claim paired with each stay that makes it one."""
    env = latest_envelopes(parse_messages(messages, **CLAIM_ID_ONLY), header_fields=AUDIT_HEADER_FIELDS, line_fields=["d505_01"])
    claims = typed_headers(env.withColumn("usable", F.lit(True)))
    lo = policy.min_gap_days if policy.min_gap_days is not None else 0
    return _readmission_pairs(claims, history, lo, policy.readmission_days, policy.exemption_ok_codes)
