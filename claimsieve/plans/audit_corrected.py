"""The claim audit under the corrected policy.

One envelope is audited per claim id (or per claim id and batch): the latest
to arrive. Its own lines decide the primary audit, so the discharge-day count
and the claim total are computed inside the envelope with higher-order array
functions and need no join. The secondary rules are independent of each
other: readmission within 0..7 days against other stays of the patient (same
hospital, or same diagnosis at another hospital unless exempt), the paid total
plus the claim total above the cap with missing totals read as 0, and any
flagged settlement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_amount, as_double, leading_date, money
from claimsieve.operators.patients import patient_profile
from claimsieve.operators.readmission import with_windowed_readmission
from claimsieve.policy import CORRECTED, ERROR, SUCCESS, AuditPolicy
from claimsieve.sources.messages import CLAIM_ID_ONLY, latest_envelopes, parse_messages


# Envelope fields the corrected audit reads.
AUDIT_HEADER_FIELDS = ["d504_01", "d504_02", "d504_11", "d504_12", "d504_13", "d504_14", "d504_20", "d504_21"]
AUDIT_LINE_FIELDS = ["e505_02", "d505_13", "e505_06"]


def _discharge_day_count(lines: Column, discharge: Column, policy: AuditPolicy) -> Column:
    def counted(line):
        return (line["e505_02"] == F.lit(policy.counted_item_class)) & (leading_date(line["d505_13"]) == discharge)

    return F.size(F.filter(lines, lambda line: F.coalesce(counted(line), F.lit(False)))).cast("long")


def line_total(lines: Column) -> Column:
    wide = "decimal(38,4)"
    return F.aggregate(
        lines,
        F.lit(0).cast(wide),
        lambda acc, line: (acc + F.coalesce(as_amount(line["e505_06"]), F.lit(0))).cast(wide),
    )


def envelope_facts(envelopes: DataFrame, keys: list[str], policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Per-envelope fields of the corrected audit, computed without a shuffle.

    ``keys`` are the unit columns of ``envelopes`` and include claim_id.
    """
    h = F.col
    discharge = leading_date(h("header.d504_12"))
    return envelopes.select(
        *keys,
        *[c for c in ("msg_id", "arrival_time") if c in envelopes.columns and c not in keys],
        h("header.d504_02").alias("patient_id"),
        h("header.d504_14").alias("hospital_id"),
        h("header.d504_20").alias("exemption_code"),
        h("header.d504_21").alias("diagnosis_code"),
        leading_date(h("header.d504_11")).alias("admit_date"),
        discharge.alias("discharge_date"),
        F.coalesce(as_double(h("header.d504_13")) <= F.lit(policy.max_stay_days), F.lit(False)).alias("stay_ok"),
        _discharge_day_count(h("lines"), discharge, policy).alias("discharge_day_lines"),
        line_total(h("lines")).alias("claim_total"),
    )


def audit_envelopes(envelopes: DataFrame, history: DataFrame, settlements: DataFrame,
                    keys: list[str] | None = None, policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Audit chosen envelopes (one row per ``keys``, default claim id) under ``policy``.

    Returns what :func:`audit_facts` does.
    """
    keys = keys or ["claim_id"]
    return audit_facts(envelope_facts(envelopes, keys, policy), history, settlements, keys, policy)


def audit_facts(facts: DataFrame, history: DataFrame, settlements: DataFrame, keys: list[str],
                policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Audit claims given as :func:`envelope_facts`, one row per ``keys``, under ``policy``.

    Returns the unit keys, patient_id, hospital_id, discharge_date, stay_ok, discharge_day_lines,
    lines_ok, same_hospital, cross_hospital, over_cap, flagged_settlement,
    paid_total, claim_total, covered and verdict. Every boolean is non-NULL.
    """
    lo = policy.min_gap_days if policy.min_gap_days is not None else 0
    readm = with_windowed_readmission(facts, history, keys, lo, policy.readmission_days, policy.exemption_ok_codes)
    profile = patient_profile(history, settlements)

    x = readm.join(profile, "patient_id", "left")
    paid = F.coalesce(F.col("paid_total"), F.lit(0))
    lines_ok = F.col("discharge_day_lines") <= F.lit(policy.max_discharge_day_lines)
    same = F.coalesce(F.col("same_hospital"), F.lit(False))
    cross = F.coalesce(F.col("cross_hospital"), F.lit(False))
    over_cap = F.coalesce(paid + F.col("claim_total") > F.lit(policy.reimbursement_cap), F.lit(False))
    flagged_settlement = F.coalesce(F.col("flagged_rows") > 0, F.lit(False))
    covered = F.coalesce((F.col("stays") > 0) & (F.col("settlements") > 0), F.lit(False))
    ok = F.col("stay_ok") & lines_ok & ~same & ~cross & ~over_cap & ~flagged_settlement
    return x.select(
        *keys,
        *[c for c in ("msg_id", "arrival_time") if c in facts.columns and c not in keys],
        "patient_id",
        "hospital_id",
        "discharge_date",
        "stay_ok",
        "discharge_day_lines",
        lines_ok.alias("lines_ok"),
        same.alias("same_hospital"),
        cross.alias("cross_hospital"),
        over_cap.alias("over_cap"),
        flagged_settlement.alias("flagged_settlement"),
        money(paid).alias("paid_total"),
        money("claim_total").alias("claim_total"),
        covered.alias("covered"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(ERROR)).alias("verdict"),
    )


def corrected_claim_facts(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                          policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Corrected audit of the latest envelope of each claim id in ``messages``."""
    envelopes = latest_envelopes(parse_messages(messages, **CLAIM_ID_ONLY),
                                 header_fields=AUDIT_HEADER_FIELDS, line_fields=AUDIT_LINE_FIELDS)
    return audit_envelopes(envelopes, history, settlements, ["claim_id"], policy)


def claim_audit_corrected(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                          policy: AuditPolicy = CORRECTED) -> DataFrame:
    """claim_id, hospital_id, verdict under the corrected policy."""
    return corrected_claim_facts(messages, history, settlements, policy).select("claim_id", "hospital_id", "verdict")
