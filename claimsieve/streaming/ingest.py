"""Landing the claim topic into a table, once per delivery id.

The stream is read with a declared schema and written to a Parquet table by
Spark's file sink, whose commit log together with the query checkpoint gives
exactly-once output across restarts. Redelivered copies (same msg_id) are
dropped by a streaming de-duplication on msg_id whose state lives in the
checkpoint, so a copy is recognised however late it comes back.

The state holds one entry per delivery id and is kept in RocksDB (spilling
to local disk, backed up to the checkpoint). Where the source guarantees that
a copy never arrives more than a known delay after the original, passing
``dedup_delay`` bounds the state by a watermark on the arrival time instead;
rows older than the watermark are then dropped, so the bound must hold.
Nothing in a message is parsed or altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.streaming.counts import use_rocksdb_state


def land_messages(stream: DataFrame, target: str, checkpoint: str, dedup_delay: str | None = None,
                  available_now: bool = True):
    """Start the landing query; returns the StreamingQuery."""
    use_rocksdb_state(stream.sparkSession)
    if dedup_delay:
        landed = (
            stream.withColumn("_event_time", F.col("arrival_time").cast("timestamp"))
            .withWatermark("_event_time", dedup_delay)
            .dropDuplicatesWithinWatermark(["msg_id"])
            .drop("_event_time")
        )
    else:
        landed = stream.dropDuplicates(["msg_id"])
    writer = landed.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)
