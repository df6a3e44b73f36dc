"""Readmission tests of a claim against the patient's earlier stays.

Both tests ask whether *some* stay of the patient meets a gap condition,
where gap = admission date of the claim - discharge date of the stay, in days.
Neither test pairs every claim with every stay:

* With no lower bound (as written), a stay qualifies when its discharge is
  on or after ``admit - limit``, so only the latest discharge per (patient,
  hospital, diagnosis) matters.
* With a bounded window of ``lo..hi`` days (corrected), time is cut into slots
  as long as the window. A claim looks into the one or two slots that its
  window touches, however long that is, and is equi-joined to the stays by
  patient and slot. The join is keyed by time as well as patient, so a patient
  with many stays spreads over many tasks.

Stays whose patient, hospital or discharge date is missing never match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.typing import typed_history


def latest_discharge_profile(history: DataFrame) -> DataFrame:
    """patient_id, stays (history rows) and recent: the latest discharge per hospital and diagnosis.

    One row per patient from one pass over the history. ``recent`` is built from
    rows already reduced to one per hospital and diagnosis, so its length is
    bounded by those domains, not by the patient's number of stays.
    """
    t = typed_history(history).filter(F.col("patient_id").isNotNull())
    reduced = t.groupBy("patient_id", "hospital_id", "diagnosis_code").agg(
        F.max("discharge_date").alias("discharge_date"), F.count(F.lit(1)).alias("rows"))
    entry = F.struct("hospital_id", "diagnosis_code", "discharge_date")
    return reduced.groupBy("patient_id").agg(F.sum("rows").alias("stays"), F.collect_list(entry).alias("recent"))


def latest_discharge(matches: Callable[[Column], Column]) -> Column:
    """The latest discharge among the ``recent`` stays that match; NULL if none does."""
    return F.array_max(F.transform(F.filter("recent", matches), lambda stay: stay["discharge_date"]))


def stay_index(history: DataFrame) -> DataFrame:
    """Stays reduced to one row per (patient, discharge date, hospital, diagnosis).

    ``min_claim`` and ``max_claim`` tell whether the group holds a stay under
    a claim id other than a given one: it does unless both equal that id.
    """
    t = typed_history(history).filter(
        F.col("patient_id").isNotNull() & F.col("hospital_id").isNotNull() & F.col("discharge_date").isNotNull()
    )
    return t.groupBy("patient_id", "discharge_date", "hospital_id", "diagnosis_code").agg(
        F.min("claim_id").alias("min_claim"),
        F.max("claim_id").alias("max_claim"),
        F.count(F.lit(1)).alias("stays"),
    )


def _slot(day: Column, lo: int, hi: int) -> Column:
    """The time slot of a day; slots are as long as the window of ``lo..hi`` days."""
    return F.floor(F.unix_date(day) / F.lit(hi - lo + 1))


def _asked_slots(lo: int, hi: int, admitted: str = "admit_date") -> Column:
    """The one or two slots with the discharges ``lo..hi`` days before a claim's admission."""
    return F.sequence(_slot(F.date_sub(admitted, hi), lo, hi), _slot(F.date_sub(admitted, lo), lo, hi))


def joined_by_gap(entered: DataFrame, left: DataFrame, keys: list[str], lo: int, hi: int) -> DataFrame:
    """Rows of ``entered`` (with ``admitted``) beside those of ``left`` (``discharged``) with equal ``keys`` and ``lo..hi`` days between.

    Each row of ``entered`` is repeated for one or two time slots, however long the window is.
    """
    asking = entered.withColumn("slot", F.explode(_asked_slots(lo, hi, "admitted")))
    filed = left.withColumn("slot", _slot(F.col("discharged"), lo, hi))
    return asking.join(filed, [*keys, "slot"]).where(F.datediff("admitted", "discharged").between(lo, hi))


def with_windowed_readmission(claims: DataFrame, history: DataFrame, keys: list[str], lo: int, hi: int,
                              exemption_ok_codes: tuple[str, ...]) -> DataFrame:
    """``claims`` plus same_hospital and cross_hospital for a gap of lo..hi days, and readmitted_after, the shortest such gap.

    ``claims`` holds one row per unit (``keys``) with claim_id, patient_id,
    hospital_id, diagnosis_code, exemption_code and admit_date. A stay under
    the claim's own id never counts. Each unit row is repeated for the one or
    two time slots of its window, left-joined to the stay index and grouped back
    by the unit (with its other columns), so those columns travel along
    instead of being joined back afterwards.
    """
    carried = [c for c in claims.columns if c not in keys]
    cand = claims.withColumn("_slot", F.explode_outer(_asked_slots(lo, hi)))
    idx = stay_index(history).select(
        F.col("patient_id").alias("_s_patient"), F.col("discharge_date").alias("_s_discharge"),
        F.col("hospital_id").alias("_s_hospital"), F.col("diagnosis_code").alias("_s_diagnosis"),
        _slot(F.col("discharge_date"), lo, hi).alias("_s_slot"), "min_claim", "max_claim",
    )
    gap = F.datediff("admit_date", "_s_discharge")
    joined = cand.join(
        idx, (cand["patient_id"] == idx["_s_patient"]) & (cand["_slot"] == idx["_s_slot"]) & gap.between(lo, hi), "left")
    other_claim = ~((F.col("min_claim") == F.col("claim_id")) & (F.col("max_claim") == F.col("claim_id")))
    same = other_claim & (F.col("_s_hospital") == F.col("hospital_id"))
    cross = (
        other_claim
        & F.col("exemption_code").isin(*exemption_ok_codes)
        & (F.col("_s_diagnosis") == F.col("diagnosis_code"))
        & (F.col("_s_hospital") != F.col("hospital_id"))
    )
    # Every candidate row of a unit carries the same unit columns, so grouping
    # by all of them restores one row per unit.
    return joined.groupBy(*keys, *carried).agg(
        F.bool_or(F.coalesce(same, F.lit(False))).alias("same_hospital"),
        F.bool_or(F.coalesce(cross, F.lit(False))).alias("cross_hospital"),
        F.min(F.when(same | cross, gap)).alias("readmitted_after"),
    )


def readmission_pairs(claims: DataFrame, history: DataFrame, lo: int, hi: int,
                      exemption_ok_codes: tuple[str, ...]) -> DataFrame:
    """Each claim paired with each stay that makes it a readmission (evidence rows).

    ``claims``: claim_id, patient_id, hospital_id, diagnosis_code,
    exemption_code, admit_date. Repeated stays give repeated rows.
    """
    cand = claims.select(F.col("claim_id").alias("_cid"), "patient_id", F.col("hospital_id").alias("_hosp"),
                         F.col("diagnosis_code").alias("_diag"), F.col("exemption_code").alias("_exempt"), "admit_date",
                         F.explode(_asked_slots(lo, hi)).alias("slot"))
    t = typed_history(history).filter(
        F.col("patient_id").isNotNull() & F.col("hospital_id").isNotNull() & F.col("discharge_date").isNotNull()
    ).select(F.col("claim_id").alias("history_claim_id"), "patient_id", "discharge_date", "hospital_id", "diagnosis_code",
             _slot(F.col("discharge_date"), lo, hi).alias("slot"))
    # Claims are read out of message texts, so their size is not known beforehand;
    # judged by the size of the files, a large set would be sent whole to every task.
    joined = cand.hint("merge").join(t, ["patient_id", "slot"])
    joined = joined.withColumn("gap_days", F.datediff("admit_date", "discharge_date")).filter(F.col("gap_days").between(lo, hi))
    joined = joined.filter(F.col("history_claim_id") != F.col("_cid"))
    kind = (
        F.when(F.col("hospital_id") == F.col("_hosp"), F.lit("same_hospital"))
        .when(
            F.col("_exempt").isin(*exemption_ok_codes)
            & (F.col("diagnosis_code") == F.col("_diag"))
            & (F.col("hospital_id") != F.col("_hosp")),
            F.lit("cross_hospital"),
        )
    )
    out = joined.select(F.col("_cid").alias("claim_id"), "history_claim_id", kind.alias("kind"),
                        F.col("gap_days").cast("int").alias("gap_days"))
    return out.filter(F.col("kind").isNotNull())
