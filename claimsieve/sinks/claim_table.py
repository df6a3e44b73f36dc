"""The current-claim table: one envelope per claim id, newer arrivals replacing older.

A merge takes the table as it stands and a batch of latest envelopes, keeps
per claim id the greater by (arrival time, msg_id, value text) and adds the
copy counts, and writes the result as a new snapshot folder. The previous
snapshot is left untouched, so a failed merge never damages the table and
readers of the old snapshot are not disturbed. The choice is a plain
aggregate, so no claim's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLAIM_TABLE_COLUMNS = ["claim_id", "msg_id", "arrival_time", "value", "copies"]


def merge_latest_claims(spark: SparkSession, batch: DataFrame, current: DataFrame | None, target: str) -> DataFrame:
    """Merge ``batch`` into ``current`` (None for an empty table); write and return the new snapshot."""
    rows = batch.select(*CLAIM_TABLE_COLUMNS)
    if current is not None:
        rows = current.select(*CLAIM_TABLE_COLUMNS).unionByName(rows)
    merged = rows.groupBy("claim_id").agg(
        F.max(F.struct("arrival_time", "msg_id", "value")).alias("_pick"),
        F.sum("copies").alias("copies"),
    )
    out = merged.select("claim_id", "_pick.msg_id", "_pick.arrival_time", "_pick.value", "copies")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
