"""One record per patient: all that an audit asks of the stay history and the settlements.

A published set of records is filed in buckets by a hash of the patient id, so
that a batch of claims reads the buckets of its own patients and leaves the rest
of the table alone. :func:`as_tables` turns records back into rows of the two
tables. Every audit gives the same verdicts over those rows as over the tables
themselves, as long as amounts have at most four decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators.patients import patient_paid_totals
from claimsieve.operators.typing import typed_history
from claimsieve.sinks.tables import stored
from claimsieve.sinks.versions import current, publish

#: Patients in a bucket, about; a bucket is the least that a batch reads for one patient.
BUCKET_PATIENTS = 50_000
#: A small table has this many buckets all the same.
LEAST_BUCKETS = 16

STAY_FIELDS = ["claim_id", "hospital_id", "diagnosis_code", "discharge_date"]


def patient_records(history: DataFrame, settlements: DataFrame) -> DataFrame:
    """patient_id, stays, history_rows, settlement_rows, paid_total and flagged of every patient in either table.

    ``stays`` lists the different stays with a readable discharge date, in order.
    Rows are counted and repeats removed before a patient's stays come together,
    so the list is as long as the patient's different stays. ``paid_total`` is
    NULL when no amount reads. Rows without a patient id are left out.
    """
    rows = typed_history(history).where("patient_id is not null")
    different = rows.groupBy("patient_id", *STAY_FIELDS).agg(F.count(F.lit(1)).alias("rows"))
    dated = F.when(F.col("discharge_date").isNotNull(), F.struct(*STAY_FIELDS))
    stays = different.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(dated)).alias("stays"), F.sum("rows").alias("history_rows"))
    return stays.join(patient_paid_totals(settlements), "patient_id", "full").select(
        "patient_id",
        F.coalesce("stays", F.array()).alias("stays"),
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        F.coalesce("settlements", F.lit(0)).alias("settlement_rows"),
        F.col("paid_total").cast("decimal(38,4)").alias("paid_total"),
        F.coalesce(F.col("flagged_rows") > 0, F.lit(False)).alias("flagged"),
    )


def _bucket(buckets: int | Column) -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(buckets)).cast("int")


def publish_records(records: DataFrame, root: str) -> DataFrame:
    """Make ``records`` the current ones at ``root``; readers see the old or the new set, never a part."""
    records = stored(records, "patient-records")
    buckets = max(LEAST_BUCKETS, -(-records.count() // BUCKET_PATIENTS))
    filed = records.withColumn("buckets", F.lit(buckets)).withColumn("bucket", _bucket(buckets))
    filed = filed.repartition("bucket").sortWithinPartitions("bucket", "patient_id")
    return publish(filed, root, ["buckets", "bucket"]).drop("buckets", "bucket")


def records_of(spark: SparkSession, root: str, patients: DataFrame) -> DataFrame:
    """The current records of the patients in ``patients`` (column patient_id), read from their buckets only."""
    records = current(spark, root)
    layout = records.select("buckets").first()
    if layout is None:
        return records.drop("buckets", "bucket")
    wanted = patients.where("patient_id is not null").select("patient_id").distinct()
    buckets = [row.bucket for row in wanted.select(_bucket(layout.buckets).alias("bucket")).distinct().collect()]
    return records.where(F.col("bucket").isin(buckets)).drop("buckets", "bucket").join(wanted, "patient_id", "left_semi")


def as_tables(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stay history and settlements with the columns that audits read, as far as ``records`` tell them."""
    stays = records.where("history_rows > 0").select("patient_id", F.explode_outer("stays").alias("stay"))
    absent = F.lit(None).cast("string")
    history = stays.select(
        F.col("stay.claim_id").alias("d504_01"),
        F.col("patient_id").alias("d504_02"),
        absent.alias("d504_11"),
        F.date_format("stay.discharge_date", "dd-MM-yyyy").alias("d504_12"),
        absent.alias("d504_13"),
        F.col("stay.hospital_id").alias("d504_14"),
        F.col("stay.diagnosis_code").alias("d504_21"),
    )
    settlements = records.where("settlement_rows > 0").select(
        F.col("patient_id").alias("e506_01"),
        F.col("paid_total").cast("string").alias("d506_24"),
        F.when(F.col("flagged"), "1").otherwise("0").alias("d506_25"),
    )
    return history, settlements
