"""Backfill of older claims from SQL text dumps into claim messages.

Header and line dumps are split into value tuples, cleaned, checked for
arity (wrong-arity tuples go to a rejects table), named by position, nested
into one envelope per header with its lines in file order, and serialised in
the claim topic's JSON format. The audit can then read them like any other
message.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimsieve.functions import is_blank
from claimsieve.plans.audit_corrected import audit_envelopes
from claimsieve.plans.reference_sql import reference_sql
from claimsieve.schemas import HEADER_FIELDS, LINE_FIELDS
from claimsieve.session import new_work_dir
from claimsieve.sinks.tables import write_parquet, write_rejects
from claimsieve.sources.dumps import HEADER_SOURCE, LINE_SOURCE, named_records, rejected_tuples
from claimsieve.sources.messages import parse_messages


# Delivery ids of the backfill start here; those of live topics stay far below.
FIRST_BACKFILL_ID = 2**62

# Reference statement for DuckDB: the backfilled messages, one per kept header tuple.
DUMP_BACKFILL_SQL = (
    "SELECT claim_id, CAST(coalesce(line_count, 0) AS INTEGER) AS line_count, hospital_id\n"
    "FROM (" + reference_sql("claim_envelopes") + ")"
)


# Reference statement for DuckDB: the backfill envelopes presented as claim messages (a later
# header tuple in the dumps counting as a later arrival) and audited by the corrected statement.
DUMP_BACKFILL_AUDIT_SQL = (
    "WITH claim_messages AS (\n"
    "  SELECT row_number() OVER (ORDER BY dump_file, line_no) AS msg_id,\n"
    "         TIMESTAMP '2000-01-01 00:00:00' AS arrival_time, value\n"
    "  FROM (" + reference_sql("envelope_json").replace(
        "SELECT hj.claim_id AS key,", "SELECT hj.dump_file, hj.line_no, hj.claim_id AS key,") + "))\n"
    "SELECT * FROM (" + reference_sql("claim_audit_corrected") + ")"
)


def lines_by_claim(line_dump: DataFrame) -> DataFrame:
    """Per line claim id: the lines' e505_01 keys in file order, and their count."""
    lines = named_records(line_dump, LINE_SOURCE, ["d505_01", "e505_01"])
    g = lines.groupBy(F.col("d505_01").alias("claim_id")).agg(
        F.array_sort(F.collect_list(F.struct("dump_file", "line_no", "e505_01"))).alias("_lines")
    )
    return g.select("claim_id", F.col("_lines.e505_01").alias("line_keys"), F.size("_lines").cast("int").alias("lines"))


def _nested_lines(line_dump: DataFrame) -> DataFrame:
    """Per line claim id: every line as a full wire struct, in file order."""
    lines = named_records(line_dump, LINE_SOURCE)
    line = F.struct(*[F.col(f) for f in LINE_FIELDS])
    g = lines.groupBy(F.col("d505_01").alias("_claim")).agg(
        F.array_sort(F.collect_list(F.struct("dump_file", "line_no", line.alias("line")))).alias("_lines")
    )
    return g.select("_claim", F.col("_lines.line").alias("lines"))


def claim_envelopes(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    """One row per kept header tuple: claim_id, hospital_id, line_count (NULL without lines)."""
    headers = named_records(header_dump, HEADER_SOURCE, ["d504_01", "d504_14"])
    lines = lines_by_claim(line_dump).select(F.col("claim_id").alias("_claim"), "lines")
    x = headers.join(lines, headers["d504_01"] == lines["_claim"], "left")
    return x.select(F.col("d504_01").alias("claim_id"), F.col("d504_14").alias("hospital_id"),
                    F.col("lines").alias("line_count"))


def envelope_structs(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    """One row per kept header tuple: dump_file, line_no, claim_id, header (struct), lines (array or NULL)."""
    headers = named_records(header_dump, HEADER_SOURCE)
    lines = _nested_lines(line_dump)
    x = headers.join(lines, headers["d504_01"] == lines["_claim"], "left")
    header = F.struct(*[F.col(f) for f in HEADER_FIELDS])
    return x.select("dump_file", "line_no", F.col("d504_01").alias("claim_id"), header.alias("header"), "lines")


def envelope_messages(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    """One row per kept header tuple: dump_file, line_no, claim_id, hospital_id, line_count, key, value.

    ``value`` is the envelope JSON: all header fields, its lines in file order
    with all line fields, nulls omitted and the list left out when there are
    no lines.
    """
    env = envelope_structs(header_dump, line_dump)
    envelope = F.struct(F.col("header").alias("d504Bean"), F.col("lines").alias("d505BeanList"))
    return env.select(
        "dump_file",
        "line_no",
        "claim_id",
        F.col("header.d504_14").alias("hospital_id"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"),
        F.col("claim_id").alias("key"),
        F.to_json(envelope).alias("value"),
    )


def envelope_json(header_dump: DataFrame, line_dump: DataFrame) -> DataFrame:
    return envelope_messages(header_dump, line_dump).select("key", "value")


def _as_deliveries(messages: DataFrame, arrival_time: datetime | None) -> DataFrame:
    """Backfill messages with the columns of the claim topic.

    The delivery id holds the dump file's number and the line's, in a range no
    live delivery reaches, so it is unique and grows with file and line.
    """
    # One row per dump file.
    files = messages.select("dump_file").distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("dump_file")).cast("long"))
    msg_id = F.lit(FIRST_BACKFILL_ID) + F.shiftleft("_file", 40) + F.col("line_no")
    arrived = F.lit(arrival_time) if arrival_time else F.current_timestamp()
    return messages.join(files, "dump_file").select(
        msg_id.alias("msg_id"), F.col("key").alias("msg_key"), "value", arrived.cast("timestamp").alias("arrival_time"))


def dump_backfill(spark: SparkSession, header_dump: DataFrame, line_dump: DataFrame,
                  target: str | None = None, arrival_time: datetime | None = None) -> DataFrame:
    """Run the backfill and write its outputs; return the written messages.

    Envelopes go to ``<target>/messages`` as Parquet rows with the columns of
    the claim topic, so the audit stream can read them; ``arrival_time`` is
    theirs, by default the time of the run. Wrong-arity tuples go to
    ``<target>/rejects``. The returned rows are read back from the written
    messages: claim_id, line_count (0 when none), hospital_id.
    """
    target = target or new_work_dir(spark, "backfill")
    write_rejects(rejected_tuples(header_dump, line_dump), f"{target}/rejects")
    msgs = _as_deliveries(envelope_messages(header_dump, line_dump), arrival_time)
    write_parquet(msgs, f"{target}/messages")
    written = parse_messages(spark.read.parquet(f"{target}/messages"))
    return written.select(
        "claim_id",
        F.size("lines").cast("int").alias("line_count"),
        F.col("header.d504_14").alias("hospital_id"),
    )


def dump_backfill_audit(header_dump: DataFrame, line_dump: DataFrame, history: DataFrame,
                        settlements: DataFrame) -> DataFrame:
    """Corrected audit of the backfilled envelopes, one per claim id (the last header in the dumps).

    The envelopes are audited as the nested records they serialise to, which
    parse back to the same fields, so no JSON round trip is needed here.
    """
    env = envelope_structs(header_dump, line_dump).filter(~is_blank(F.col("claim_id")))
    pick = F.max(F.struct("dump_file", "line_no", "header", F.coalesce("lines", F.array()).alias("lines")))
    latest = env.groupBy("claim_id").agg(pick.alias("_pick")).select(
        "claim_id", F.col("_pick.header").alias("header"), F.col("_pick.lines").alias("lines"))
    audited = audit_envelopes(latest, history, settlements, ["claim_id"])
    return audited.select("claim_id", "hospital_id", "verdict")
