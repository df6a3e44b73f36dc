"""Reviews of past claims: items charged twice, verdicts that later settlements change, and other limits.

All of them judge a claim by the envelope that the corrected audit chooses, so
repeated messages change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import as_amount, as_double, leading_date
from claimsieve.operators.patients import patient_paid_totals
from claimsieve.operators.readmission import with_windowed_readmission
from claimsieve.plans.audit_corrected import AUDIT_HEADER_FIELDS, AUDIT_LINE_FIELDS, audit_envelopes, envelope_facts
from claimsieve.policy import CORRECTED, ERROR, SUCCESS, AuditPolicy
from claimsieve.sinks.tables import stored
from claimsieve.sources.messages import CLAIM_ID_ONLY, latest_envelopes, parse_messages

TOTAL = "decimal(38,4)"


def _chosen(messages: DataFrame, header_fields: list[str], line_fields: list[str]) -> DataFrame:
    return latest_envelopes(parse_messages(messages, **CLAIM_ID_ONLY), header_fields=header_fields, line_fields=line_fields)


def double_charged_items(messages: DataFrame) -> DataFrame:
    """Items that several claims charge for one patient on one day, with what they charge beyond the dearest claim.

    Lines are added up per claim first, so only one row of each claim meets the
    others that charge the same item.
    """
    envelopes = _chosen(messages, ["d504_02", "d504_14"], ["d505_03", "d505_13", "e505_06"])
    lines = envelopes.where(F.length("header.d504_02") > 0).select(
        "claim_id", F.col("header.d504_02").alias("patient_id"), F.col("header.d504_14").alias("hospital_id"),
        F.explode("lines").alias("line"))
    charges = lines.select("claim_id", "patient_id", "hospital_id", F.col("line.d505_03").alias("item"),
                           leading_date("line.d505_13").alias("charge_date"), as_amount("line.e505_06").alias("amount"))
    charges = charges.where((F.length("item") > 0) & F.col("charge_date").isNotNull() & (F.col("amount") > 0))
    item = ["patient_id", "item", "charge_date"]
    per_claim = charges.groupBy(*item, "claim_id", "hospital_id").agg(F.sum("amount").alias("charged"))
    total = F.sum("charged").cast(TOTAL)
    shared = per_claim.groupBy(*item).agg(
        F.array_sort(F.collect_list("claim_id")).alias("claims"),
        F.array_sort(F.collect_set("hospital_id")).alias("hospitals"),
        total.alias("total"),
        (total - F.max("charged")).cast(TOTAL).alias("excess"),
    )
    return shared.where(F.size("claims") > 1)


def _settled_after(claims: DataFrame, settlements: DataFrame) -> DataFrame:
    """patient_id, arrived, and rows, paid total and flagged rows of settlements dated after that day.

    Settlements are added up per patient and day. Sums then run back from the
    last day, over at most one row for each day of the calendar.
    """
    amounts = settlements.select(
        F.col("e506_01").alias("patient_id"), leading_date("d506_13").alias("day"), as_amount("d506_24").alias("paid"),
        as_double("d506_25").alias("flag"))
    flagged = F.when(F.col("flag") != 0, 1).otherwise(0)
    settled = amounts.where("patient_id is not null and day is not null").groupBy("patient_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("paid"), F.sum(flagged).alias("flagged"))
    asked = claims.where("patient_id is not null").select("patient_id", F.col("arrived").alias("day")).distinct()
    nothing = [F.lit(0).cast(settled.schema[c].dataType).alias(c) for c in ("rows", "paid", "flagged")]
    days = settled.withColumn("asked", F.lit(False)).unionByName(asked.select("*", *nothing, F.lit(True).alias("asked")))
    days = days.groupBy("patient_id", "day").agg(
        F.sum("rows").alias("rows"), F.sum("paid").cast(TOTAL).alias("paid"), F.sum("flagged").alias("flagged"), F.bool_or("asked").alias("asked"))
    later = Window.partitionBy("patient_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"late_{c}") for c in ("rows", "paid", "flagged")]
    return days.select("patient_id", F.col("day").alias("arrived"), "asked", *sums).where("asked").drop("asked")


def late_settlement_review(messages: DataFrame, history: DataFrame, settlements: DataFrame,
                           policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Claims whose verdict today differs from the one on arrival because of settlements dated after that day."""
    envelopes = _chosen(messages, AUDIT_HEADER_FIELDS, AUDIT_LINE_FIELDS)
    audited = audit_envelopes(envelopes, history, settlements, policy=policy).drop("paid_total")
    claims = stored(audited.withColumn("arrived", F.to_date("arrival_time")), "audited")
    judged = claims.join(_settled_after(claims, settlements), ["patient_id", "arrived"]).where("late_rows > 0")
    judged = judged.join(patient_paid_totals(settlements), "patient_id")
    paid = F.coalesce("paid_total", F.lit(0)) - F.col("late_paid")
    within = paid + F.col("claim_total") <= F.lit(policy.reimbursement_cap)
    others = F.col("stay_ok") & F.col("lines_ok") & ~F.col("same_hospital") & ~F.col("cross_hospital")
    then = F.when(others & within & (F.col("flagged_rows") == F.col("late_flagged")), SUCCESS).otherwise(ERROR)
    return judged.select(
        "claim_id", "patient_id", "hospital_id",
        then.alias("verdict_on_arrival"),
        F.col("verdict").alias("verdict_now"),
        "late_rows",
        F.col("late_paid").cast(TOTAL).alias("late_paid"),
        (F.col("late_flagged") > 0).alias("late_flagged"),
    ).where("verdict_on_arrival <> verdict_now")


@dataclass(frozen=True)
class Limits:
    """The limits to combine: days of stay, discharge-day lines, days until readmission, and reimbursement."""

    stay: tuple[int, ...] = (7, 14, 21, 30)
    lines: tuple[int, ...] = (10, 15, 20)
    gap: tuple[int, ...] = (3, 7, 14, 30)
    cap: tuple[int, ...] = (200_000, 300_000, 400_000)


def _met(limits: tuple[int, ...], passes) -> Column:
    """Those of ``limits`` under which a claim passes."""
    return F.filter(F.array(*[F.lit(limit) for limit in sorted(set(limits))]), lambda limit: F.coalesce(passes(limit), F.lit(False)))


def _combined(rows: DataFrame, named: dict[str, tuple[int, ...]]) -> DataFrame:
    """Each row once for every combination of the named limits."""
    for name, limits in named.items():
        rows = rows.withColumn(name, F.explode(F.array(*[F.lit(limit) for limit in sorted(set(limits))])))
    return rows


def policy_limit_sweep(messages: DataFrame, history: DataFrame, settlements: DataFrame, limits: Limits = Limits(),
                       policy: AuditPolicy = CORRECTED) -> DataFrame:
    """Claims and money accepted under every combination of limits, the other rules staying as they are.

    Every claim is audited once. What it passes is a part of each list of limits,
    so claims fall into few groups, and only these groups meet the combinations.
    """
    envelopes = _chosen(messages, AUDIT_HEADER_FIELDS, AUDIT_LINE_FIELDS)
    unit = ["claim_id", "stay_days"]
    facts = envelope_facts(envelopes.withColumn("stay_days", as_double("header.d504_13")), unit, policy)
    claims = with_windowed_readmission(facts, history, unit, policy.min_gap_days or 0, max(limits.gap), policy.exemption_ok_codes)
    claims = claims.join(patient_paid_totals(settlements), "patient_id", "left")
    used = F.coalesce("paid_total", F.lit(0)) + F.col("claim_total")
    groups = claims.groupBy(
        _met(limits.stay, lambda limit: F.col("stay_days") <= limit).alias("stay"),
        _met(limits.lines, lambda limit: F.col("discharge_day_lines") <= limit).alias("lines"),
        _met(limits.gap, lambda limit: F.col("readmitted_after").isNull() | (F.col("readmitted_after") > limit)).alias("gap"),
        _met(limits.cap, lambda limit: used <= limit).alias("cap"),
        F.coalesce(F.col("flagged_rows") > 0, F.lit(False)).alias("flagged"),
    ).agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_total").alias("amount"))

    named = {"stay_limit": limits.stay, "line_limit": limits.lines, "gap_limit": limits.gap, "cap": limits.cap}
    every = _combined(messages.sparkSession.range(1).drop("id"), named)
    combined = _combined(groups.withColumnRenamed("cap", "caps"), named)
    accepted = ~F.col("flagged") & reduce(lambda a, b: a & b, [
        F.array_contains(F.col(met), F.col(limit)) for met, limit in zip(("stay", "lines", "gap", "caps"), named)])
    counted = combined.groupBy(*named).agg(
        F.sum(F.when(accepted, F.col("claims")).otherwise(0)).alias("accepted"),
        F.sum(F.when(accepted, 0).otherwise(F.col("claims"))).alias("rejected"),
        F.sum(F.when(accepted, F.col("amount"))).alias("accepted_amount"))
    return every.join(counted, list(named), "left").select(
        *named,
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("accepted_amount", F.lit(0)).cast(TOTAL).alias("accepted_amount"),
    )
