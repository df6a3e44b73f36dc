"""The claim audit exactly as the original rules are written.

One batch is audited at once. Headers are the usable messages (copies
included); lines are those of every message that parses, also of one without a
claim id, and belong to the claim they name. A claim id passes the primary
audit when its discharge-day pair count is 1 to 15; it is flagged when one
of its header copies is *covered* (the claim has a line and the copy's
patient has both a stay and a settlement) and meets one of the four
secondary rules. Verdicts are per claim id.

Plan: equal header copies are counted first, so a claim sent a million times is
one row from then on. The patient-side facts (paid total, flags, number of
stays, latest discharge per hospital and diagnosis) form one profile per patient
from one pass over each table, which the headers pick up through a single join
that never fans out. Headers and lines then meet in two groupings, first by
claim and day, then by claim. Both are sums, minima and maxima that Spark
combines before the shuffle: no pairs of rows are formed, and no claim's or
patient's rows ever gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_amount
from claimsieve.operators.patients import patient_paid_totals
from claimsieve.operators.readmission import latest_discharge, latest_discharge_profile
from claimsieve.operators.typing import typed_headers
from claimsieve.policy import AS_WRITTEN, ERROR, SUCCESS, AuditPolicy
from claimsieve.sources.messages import line_rows, parse_messages


AUDIT_HEADER_FIELDS = ["d504_01", "d504_02", "d504_11", "d504_12", "d504_13", "d504_14", "d504_20", "d504_21"]
AUDIT_LINE_FIELDS = ["d505_01", "e505_02", "d505_13", "e505_06"]


def parse_headers(messages: DataFrame) -> DataFrame:
    """Messages parsed for the audited header fields only (lines skipped)."""
    return parse_messages(messages, AUDIT_HEADER_FIELDS, [])


def readmission_columns(policy: AuditPolicy = AS_WRITTEN) -> list[Column]:
    """same_hospital, same_gap, cross_hospital and cross_gap of headers joined to the discharge profile."""
    here = lambda stay: stay["hospital_id"] == F.col("hospital_id")
    elsewhere = lambda stay: (stay["diagnosis_code"] == F.col("diagnosis_code")) & (stay["hospital_id"] != F.col("hospital_id"))
    same_gap = F.datediff("admit_date", latest_discharge(here))
    cross_gap = F.datediff("admit_date", latest_discharge(elsewhere))
    limit = F.lit(policy.readmission_days)
    exempt_ok = F.col("exemption_code").isin(*policy.exemption_ok_codes)
    return [
        F.coalesce(same_gap <= limit, F.lit(False)).alias("same_hospital"),
        same_gap.alias("same_gap"),
        F.coalesce(exempt_ok & (cross_gap <= limit), F.lit(False)).alias("cross_hospital"),
        cross_gap.alias("cross_gap"),
    ]


#: How the facts of a claim combine over its header copies and lines. ``hospitals`` is bounded by the hospital domain.
_COMBINED = {
    "copies": F.sum, "stay_ok": F.bool_or, "same_hospital": F.bool_or, "same_gap": F.min, "cross_hospital": F.bool_or,
    "cross_gap": F.min, "flagged_settlement": F.bool_or, "covered": F.bool_or, "paid": F.max, "covered_paid": F.max,
    "covered_hit": F.bool_or, "total": F.sum, "lines": F.sum,
}


def header_facts(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                 policy: AuditPolicy = AS_WRITTEN, unit: tuple[str, ...] = ()) -> DataFrame:
    """One row per different usable header, with its number of copies and the patient-level rule outcomes."""
    compared = ["claim_id", "patient_id", "hospital_id", "admit_date", "discharge_text", "stay_days", "exemption_code",
                "diagnosis_code"]
    headers = typed_headers(parse_headers(messages), unit).groupBy(*unit, *compared).agg(F.count(F.lit(1)).alias("copies"))
    profile = patient_paid_totals(settlements).join(latest_discharge_profile(history), "patient_id", "full")
    x = headers.join(profile, "patient_id", "left").select("*", *readmission_columns(policy))
    covered = F.coalesce((F.col("stays") > 0) & (F.col("settlements") > 0), F.lit(False))
    flagged = F.coalesce(F.col("flagged_rows") > 0, F.lit(False))
    stay_ok = F.coalesce(F.col("stay_days") <= F.lit(policy.max_stay_days), F.lit(False))
    return x.select(
        *unit,
        "claim_id",
        F.col("discharge_text").alias("day"),
        F.when(stay_ok, F.col("copies")).otherwise(F.lit(0)).alias("eligible"),
        F.array(F.struct("hospital_id")).alias("hospitals"),
        "copies",
        stay_ok.alias("stay_ok"),
        "same_hospital",
        F.when(F.col("same_hospital"), F.col("same_gap")).alias("same_gap"),
        "cross_hospital",
        F.when(F.col("cross_hospital"), F.col("cross_gap")).alias("cross_gap"),
        flagged.alias("flagged_settlement"),
        covered.alias("covered"),
        F.col("paid_total").alias("paid"),
        F.when(covered, F.col("paid_total")).alias("covered_paid"),
        (covered & (F.col("same_hospital") | F.col("cross_hospital") | flagged)).alias("covered_hit"),
    )


def line_facts(messages: DataFrame, policy: AuditPolicy = AS_WRITTEN, unit: tuple[str, ...] = ()) -> DataFrame:
    """Per claim id and line date text: lines of the counted class, all lines, and their amount."""
    lines = line_rows(parse_messages(messages, ["d504_01"], AUDIT_LINE_FIELDS), AUDIT_LINE_FIELDS, usable_only=False,
                      extra=list(unit))
    return lines.groupBy(*unit, F.col("d505_01").alias("claim_id"), F.col("d505_13").alias("day")).agg(
        F.count(F.when(F.col("e505_02") == F.lit(policy.counted_item_class), True)).alias("counted"),
        F.sum(as_amount("e505_06")).alias("total"),
        F.count(F.lit(1)).alias("lines"),
    )


def written_claim_facts(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                        policy: AuditPolicy = AS_WRITTEN, unit: tuple[str, ...] = ()) -> DataFrame:
    """One row per claim id with every rule outcome and the verdict, as written.

    ``unit`` names non-null columns of ``messages``, such as a batch: messages
    that differ in them are audited apart, with one row per unit and claim id.

    Columns: claim_id, hospitals (of all copies), copies, pair_count, survives,
    stay_ok (some copy passes), same_hospital, same_min_gap, cross_hospital,
    cross_min_gap, over_cap, flagged_settlement, covered, has_line,
    claim_total, max_paid_total (largest paid total among the copies'
    patients), flagged, verdict.

    The pair count of a claim is the sum over days of its header copies that
    pass the stay test times its counted lines, both dated on that day.
    """
    keys = [*unit, "claim_id"]
    rows = header_facts(messages, history, settlements, policy, unit).unionByName(
        line_facts(messages, policy, unit), allowMissingColumns=True)
    combined = [how(name).alias(name) for name, how in _COMBINED.items()]
    hospitals = F.array_distinct(F.flatten(F.collect_set("hospitals"))).alias("hospitals")
    by_day = rows.groupBy(*keys, "day").agg(
        F.sum("eligible").alias("eligible"), F.sum("counted").alias("counted"), hospitals, *combined)
    pairs = F.sum(F.when(F.col("day").isNotNull(), F.col("eligible") * F.col("counted")))
    x = by_day.groupBy(*keys).agg(F.coalesce(pairs, F.lit(0)).alias("pair_count"), hospitals, *combined)

    cap = F.lit(policy.reimbursement_cap)
    survives = (F.col("pair_count") >= policy.min_discharge_day_lines) & (F.col("pair_count") <= policy.max_discharge_day_lines)
    has_line = F.coalesce(F.col("lines") > 0, F.lit(False))
    over_cap = F.coalesce(F.col("paid") + F.col("total") > cap, F.lit(False))
    covered_over_cap = F.coalesce(F.col("covered_paid") + F.col("total") > cap, F.lit(False))
    flagged = has_line & (F.col("covered_hit") | covered_over_cap)
    return x.filter(F.col("copies") > 0).select(
        *keys,
        F.transform("hospitals", lambda h: h["hospital_id"]).alias("hospitals"),
        "copies",
        "pair_count",
        survives.alias("survives"),
        "stay_ok",
        "same_hospital",
        F.col("same_gap").alias("same_min_gap"),
        "cross_hospital",
        F.col("cross_gap").alias("cross_min_gap"),
        over_cap.alias("over_cap"),
        "flagged_settlement",
        "covered",
        has_line.alias("has_line"),
        F.col("total").alias("claim_total"),
        F.col("paid").alias("max_paid_total"),
        flagged.alias("flagged"),
        F.when(survives & ~flagged, F.lit(SUCCESS)).otherwise(F.lit(ERROR)).alias("verdict"),
    )


def claim_audit(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                policy: AuditPolicy = AS_WRITTEN) -> DataFrame:
    """claim_id, hospital_id, verdict: one row per claim id and hospital its copies name, with the claim's verdict."""
    facts = written_claim_facts(messages, history, settlements, policy)
    return facts.select("claim_id", F.explode("hospitals").alias("hospital_id"), "verdict")
