"""Running per-hospital verdict counts over the verdict stream.

The verdict stream is at-least-once, so a claim's verdict may arrive more
than once. The query keeps, in checkpointed state, which (hospital, verdict,
claim) triples it has seen and counts each triple once per (hospital,
verdict). The state survives restarts through the checkpoint. The state store
is RocksDB when the session has not chosen one, so state larger than memory
spills to local disk and is backed up to the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session names a provider other than Spark's default."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def running_verdict_counts(verdicts: DataFrame) -> DataFrame:
    """hospital_id, verdict, verdicts (distinct claim ids) over a stream of (topic, key, value)."""
    triples = verdicts.select(F.col("topic").alias("hospital_id"), F.col("value").alias("verdict"),
                              F.col("key").alias("claim_id"))
    seen = triples.dropDuplicates(["hospital_id", "verdict", "claim_id"])
    return seen.groupBy("hospital_id", "verdict").agg(F.count(F.lit(1)).alias("verdicts"))


def start_verdict_counts(counts: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Keep the full current counts table at ``target``, rewritten after each micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
