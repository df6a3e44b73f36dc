"""The corrected audit with each patient's claims judged one after another.

An accepted claim counts for the patient's later ones like a stay in the history
and like money paid, so several new claims cannot slip past the rules together.

Going through a patient's claims in order would put all of them into one task.
Instead every claim is judged at once, assuming the verdicts found so far, until
a patient's verdicts no longer change. The first claim of a patient depends on no
other, the second on the first alone, and so on; so verdicts that no longer
change are those that judging in order would give, and each turn settles at
least one more claim. Few turns are needed, since most claims do not touch each
other, and patients whose verdicts hold leave the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import leading_date
from claimsieve.plans.stays import audited_headers
from claimsieve.policy import CORRECTED, ERROR, SUCCESS, AuditPolicy
from claimsieve.session import new_work_dir
from claimsieve.sinks.tables import stored, write_parquet

ORDER = ["arrival_time", "msg_id"]


def _counted_before(claims: DataFrame) -> DataFrame:
    """``claims`` with the number and the total of the patient's accepted claims before each.

    Claims are dealt out in order over ``part``. Every part adds up its own and
    the parts before it add what they hold.
    """
    taken = claims.withColumn("taken", F.when(F.col("accepted"), F.col("claim_total")).otherwise(0)).withColumn(
        "counted", F.col("accepted").cast("long"))
    earlier = Window.partitionBy("patient_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = taken.groupBy("patient_id", "part").agg(F.sum("taken").alias("total"), F.sum("counted").alias("claims"))
    parts = parts.select("patient_id", "part", F.sum("total").over(earlier).alias("total"), F.sum("claims").over(earlier).alias("claims"))
    within = Window.partitionBy("patient_id", "part").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    own = taken.withColumn("taken", F.sum("taken").over(within)).withColumn("counted", F.sum("counted").over(within))

    def both(a: str, b: str):
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    return own.join(parts, ["patient_id", "part"]).select(
        *claims.columns, both("counted", "claims").alias("earlier_accepted"), both("taken", "total").alias("earlier_total"))


def _readmitted(claims: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Ids of claims that are readmissions after an accepted claim judged before them.

    Of the accepted claims that left a hospital on one day with one diagnosis, only the first to be judged is needed.
    """
    first = claims.where("accepted and discharged is not null and hospital_id is not null").groupBy(
        "patient_id", "discharged", F.col("hospital_id").alias("left_hospital"), F.col("diagnosis_code").alias("left_diagnosis"),
    ).agg(F.min(F.struct(*ORDER)).alias("first"))
    gaps = F.explode(F.sequence(F.lit(policy.min_gap_days or 0), F.lit(policy.readmission_days)))
    asking = claims.where("possible and admitted is not null").drop("discharged").withColumn("gap", gaps)
    asking = asking.withColumn("discharged", F.date_sub("admitted", F.col("gap")))
    same = F.col("left_hospital") == F.col("hospital_id")
    elsewhere = ~same & (F.col("left_diagnosis") == F.col("diagnosis_code")) & F.col("exemption_code").isin(*policy.exemption_ok_codes)
    met = asking.join(first, ["patient_id", "discharged"]).where((F.col("first") < F.struct(*ORDER)) & (same | elsewhere))
    return met.select("claim_id").distinct()


def _judged(claims: DataFrame, policy: AuditPolicy) -> DataFrame:
    """``claims`` with the verdict each gets if the ``accepted`` ones before it count."""
    readmitted = _readmitted(claims, policy).withColumn("readmitted", F.lit(True))
    within = F.col("paid_total") + F.col("earlier_total") + F.col("claim_total") <= F.lit(policy.reimbursement_cap)
    passes = F.col("possible") & F.col("readmitted").isNull() & F.coalesce(within, F.lit(False))
    return _counted_before(claims).join(readmitted, "claim_id", "left").withColumn("passes", passes).drop("readmitted", "earlier_total")


def sequential_audit(messages: DataFrame, history: DataFrame, settlements: DataFrame, policy: AuditPolicy = CORRECTED) -> DataFrame:
    """claim_id, patient_id, hospital_id, verdict, verdict_alone and earlier_accepted, the number of earlier claims that counted.

    Claims are judged in order of arrival. Those without a patient id keep the verdict they get alone.
    """
    audited = audited_headers(messages, history, settlements, ["d504_11", "d504_20", "d504_21"])
    claims = audited.select(
        "claim_id", "patient_id", "hospital_id", *ORDER, "claim_total", "paid_total",
        leading_date("header.d504_11").alias("admitted"),
        F.col("discharge_date").alias("discharged"),
        F.col("header.d504_20").alias("exemption_code"),
        F.col("header.d504_21").alias("diagnosis_code"),
        F.expr("stay_ok and lines_ok and not (same_hospital or cross_hospital or flagged_settlement)").alias("possible"),
        F.col("verdict").alias("verdict_alone"),
        (F.col("verdict") == SUCCESS).alias("accepted"),
    )
    known = F.coalesce(F.length("patient_id") > 0, F.lit(False))
    found = ["claim_id", "patient_id", "hospital_id", "accepted", "verdict_alone", "earlier_accepted"]
    settled = write_parquet(claims.where(~known).withColumn("earlier_accepted", F.lit(0).cast("long")).select(*found),
                            new_work_dir(messages.sparkSession, "sequential-verdicts"))
    ordered = claims.where(known).repartitionByRange("patient_id", *ORDER)
    claims = stored(ordered.withColumn("part", F.spark_partition_id()), "claims-in-order")
    while not claims.isEmpty():
        judged = stored(_judged(claims, policy), "judged-claims")
        changing = judged.where("accepted <> passes").select("patient_id").distinct()
        write_parquet(judged.join(changing, "patient_id", "left_anti").select(*found), settled, mode="append")
        again = judged.join(changing, "patient_id", "left_semi").withColumn("accepted", F.col("passes"))
        claims = stored(again.select(*claims.columns), "claims-in-order")
    return messages.sparkSession.read.parquet(settled).select(
        "claim_id", "patient_id", "hospital_id",
        F.when(F.col("accepted"), SUCCESS).otherwise(ERROR).alias("verdict"), "verdict_alone", "earlier_accepted")
