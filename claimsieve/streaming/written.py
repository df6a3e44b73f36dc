"""The original audit policy over the live claim stream.

The original rules count message copies, so a verdict depends on which
messages are audited together: those that arrived in the same 10 seconds. The
stream may deliver such an interval in pieces. Every micro-batch is therefore
stored first, and each interval it touches is audited again with all messages
of it stored so far. The latest audit of an interval is the valid one.

Every write replaces the micro-batch's own partitions, so a batch replayed
after a failure leaves the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimsieve.plans.audit_written import written_claim_facts
from claimsieve.plans.intake import batch_start
from claimsieve.policy import AS_WRITTEN, AuditPolicy
from claimsieve.sinks.verdicts import archive_rows, deliver_verdicts, verdict_records, write_archive
from claimsieve.sources.messages import header_json, parse_messages, quarantine_rows

UNIT = ("batch_start",)


def _keep(messages: DataFrame, batch_id: int, path: str) -> DataFrame | None:
    """Store a micro-batch's messages and return those of earlier ones that arrived on the same days.

    Days come first in the folders, so the batches of other days are not even
    listed. None if no message tells when it arrived.
    """
    numbered = messages.withColumn("batch_id", F.lit(batch_id).cast("long"))
    # The days are gathered while the messages are written.
    seen = Observation()
    numbered.observe(seen, F.collect_set(F.col("arrival_day").cast("string")).alias("days")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("arrival_day", "batch_id").parquet(path)
    days = seen.get.get("days")
    if not days:
        return None
    reader = messages.sparkSession.read.schema(numbered.schema).option("basePath", path)
    return reader.parquet(*[f"{path}/arrival_day={day}" for day in days]).where(F.col("batch_id") < batch_id)


def _store(rows: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Replace a micro-batch's part of a table and return that part."""
    own = f"{path}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(own)
    return rows.sparkSession.read.schema(rows.schema).parquet(own)


def _with_earlier(arrived: DataFrame, earlier: DataFrame, batch_id: int, target: str) -> DataFrame:
    """A micro-batch's messages and the ``earlier`` ones of the same intervals."""
    if earlier.isEmpty():
        return arrived
    # Few intervals reach from one micro-batch into the next. They are stored first,
    # so that Spark knows how few and need not shuffle a day's texts to find their messages.
    interval = ["arrival_day", *UNIT]
    continued = earlier.select(*interval).distinct().join(arrived.select(*interval), interval, "left_semi")
    continued = _store(continued, batch_id, f"{target}/continued")
    return arrived.unionByName(earlier.drop("batch_id").join(continued, interval, "left_semi"))


def audit_intervals(batch: DataFrame, batch_id: int, history: DataFrame, settlements: DataFrame, target: str,
                    policy: AuditPolicy = AS_WRITTEN, kafka_servers: str | None = None) -> None:
    """Audit every 10-second interval that a micro-batch touches and write all outputs under ``target``."""
    spark = batch.sparkSession
    arrived = batch.withColumn("batch_start", batch_start(F.col("arrival_time"))).withColumn(
        "arrival_day", F.to_date("batch_start"))
    earlier = _keep(arrived, batch_id, f"{target}/messages")
    if earlier is None:
        return
    messages = _with_earlier(arrived, earlier, batch_id, target)
    _store(messages.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("messages")), batch_id, f"{target}/batch_counts")
    parsed = parse_messages(messages, ["d504_14"], [])
    _store(quarantine_rows(parsed), batch_id, f"{target}/quarantine")

    keys = [*UNIT, "claim_id"]
    verdicts = written_claim_facts(messages, history, settlements, policy, UNIT).select(*keys, "verdict")
    headers = parsed.where("usable").select(
        *keys, F.col("header.d504_14").alias("hospital_id"), header_json(F.col("value")).alias("record"))
    audited = _store(headers.join(verdicts, keys), batch_id, f"{target}/audited")
    sent = audited.select(*keys, "hospital_id", "verdict").distinct()
    records = verdict_records(sent).withColumn("batch_id", F.lit(batch_id).cast("long"))
    deliver_verdicts(spark, records, f"{target}/verdicts", kafka_servers, extra_partitions=["batch_id"])
    write_archive(archive_rows(audited, batch_id), f"{target}/archive")


def interval_verdicts(spark: SparkSession, target: str) -> DataFrame:
    """``batch_start, claim_id, hospital_id, verdict`` from the latest audit of each interval."""
    audited = spark.read.parquet(f"{target}/audited")
    # A later audit of an interval has all claims of the earlier ones.
    return audited.groupBy(*UNIT, "claim_id", "hospital_id").agg(F.max_by("verdict", "batch_id").alias("verdict"))
