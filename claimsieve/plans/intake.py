"""Intake reports over the landed claim topic: unpacking, duplicates, timing and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import as_double, is_blank, is_strict_date, leading_date
from claimsieve.operators.typing import typed_headers, typed_history
from claimsieve.sources.messages import CLAIM_ID_ONLY, header_rows, latest_messages, line_rows, parse_messages

HEADER_REPORT_FIELDS = ["d504_01", "d504_02", "d504_11", "d504_12", "d504_13", "d504_14", "d504_20", "d504_21"]
LINE_REPORT_FIELDS = ["d505_01", "e505_01", "e505_02", "d505_13", "e505_06", "d505_03"]

BATCH_INTERVAL = "10 seconds"


def claim_headers(messages: DataFrame) -> DataFrame:
    """One header row per usable message row, wire-named, text as sent."""
    return header_rows(parse_messages(messages), HEADER_REPORT_FIELDS, extra=["msg_id"])


def claim_lines(messages: DataFrame) -> DataFrame:
    """One row per charge line of each usable message, with its 1-based position."""
    return line_rows(parse_messages(messages), LINE_REPORT_FIELDS, usable_only=True)


def claim_latest_envelope(messages: DataFrame) -> DataFrame:
    """The current envelope per claim id: latest arrival, then highest msg_id, then greatest text."""
    latest = latest_messages(parse_messages(messages, **CLAIM_ID_ONLY))
    return latest.select("claim_id", "msg_id", "arrival_time", "value", "copies")


def claim_header_typing(messages: DataFrame) -> DataFrame:
    return typed_headers(parse_messages(messages)).drop("arrival_time")


def history_typing(history: DataFrame) -> DataFrame:
    return typed_history(history).select(
        "claim_id", "patient_id", "hospital_id", "diagnosis_code", "admit_date", "discharge_date", "stay_days"
    )


def value_fingerprint(value_col) -> F.Column:
    """A 256-bit digest standing in for a message text when counting distinct texts.

    Counting distinct digests instead of texts keeps large values out of the
    shuffle; a SHA-256 collision between two message texts is not a practical
    concern.
    """
    return F.sha2(value_col, 256)


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Claim ids delivered more than once: rows, distinct ids, distinct texts, first and last arrival."""
    p = parse_messages(messages, **CLAIM_ID_ONLY).filter(F.col("usable"))
    g = p.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_id").alias("distinct_ids"),
        F.count_distinct(value_fingerprint(F.col("value"))).alias("distinct_texts"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )
    return g.filter(F.col("rows") > 1)


def conflicting_resubmissions(messages: DataFrame) -> DataFrame:
    """Claim ids sent with at least two different texts, with their stay texts and line counts.

    Rows are first reduced to one per (claim id, text digest), so the per-claim
    step sees one row per version however often each was sent.
    """
    p = parse_messages(messages, ["d504_13"], ["d505_01"]).filter(F.col("usable"))
    versions = p.groupBy("claim_id", value_fingerprint(F.col("value")).alias("_digest")).agg(
        F.first(F.col("header.d504_13"), ignorenulls=True).alias("stay_text"),
        F.max(F.size("lines")).alias("line_count"),
    )
    g = versions.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("stay_text")).alias("stay_texts"),
        F.min("line_count").cast("int").alias("min_lines"),
        F.max("line_count").cast("int").alias("max_lines"),
    )
    return g.filter(F.col("versions") >= 2)


def batch_start(ts_col) -> F.Column:
    """Start of the epoch-aligned 10-second interval holding the timestamp."""
    return F.window(ts_col, BATCH_INTERVAL)["start"]


def batch_message_count(messages: DataFrame) -> DataFrame:
    """Messages per 10-second arrival interval; empty intervals are absent."""
    return messages.groupBy(batch_start(F.col("arrival_time")).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def arrival_lag_by_hospital(messages: DataFrame) -> DataFrame:
    """Per hospital: messages with a readable discharge date, the largest lag and those over 30 days."""
    h = typed_headers(parse_messages(messages)).filter(F.col("discharge_date").isNotNull())
    lag = F.datediff(F.to_date("arrival_time"), F.col("discharge_date"))
    return h.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(lag > 30, True)).alias("over_30"),
    )


def numeric_coercion(messages: DataFrame, settlements: DataFrame) -> DataFrame:
    """How each distinct raw text of the numeric fields reads as a number, with its count."""
    p = parse_messages(messages, ["d504_13"], ["e505_06"]).filter(F.col("ok"))
    stays = p.select(F.lit("d504_13").alias("field"), F.col("header.d504_13").alias("raw"))
    amounts = line_rows(p, ["e505_06"], usable_only=False).select(F.lit("e505_06").alias("field"),
                                                                   F.col("e505_06").alias("raw"))
    paid = settlements.select(F.lit("d506_24").alias("field"), F.col("d506_24").alias("raw"))
    flags = settlements.select(F.lit("d506_25").alias("field"), F.col("d506_25").alias("raw"))
    raw = stays.unionByName(amounts).unionByName(paid).unionByName(flags)
    g = raw.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    return g.select("field", "raw", as_double("raw").alias("value"), "occurrences")


def date_quality_report(messages: DataFrame, history: DataFrame, settlements: DataFrame) -> DataFrame:
    """Per (source, field): total, missing, strict, lenient and invalid date values.

    Every date value becomes one (source, field, text) row, with the message
    header and line dates taken from a single parse, and one grouping counts
    them all.
    """
    p = parse_messages(messages, ["d504_11", "d504_12"], ["d505_13"]).filter(F.col("ok"))

    def tagged(field: str, text) -> F.Column:
        return F.struct(F.lit(field).alias("field"), text.alias("text"))

    message_dates = F.concat(
        F.array(tagged("d504_11", F.col("header.d504_11")), tagged("d504_12", F.col("header.d504_12"))),
        F.transform("lines", lambda line: tagged("d505_13", line["d505_13"])),
    )
    from_messages = p.select(F.lit("messages").alias("source"), F.explode(message_dates).alias("_d"))
    from_history = history.select(
        F.lit("history").alias("source"),
        F.explode(F.array(tagged("d504_11", F.col("d504_11")), tagged("d504_12", F.col("d504_12")))).alias("_d"))
    from_settlements = settlements.select(F.lit("settlements").alias("source"),
                                          tagged("d506_13", F.col("d506_13")).alias("_d"))
    dates = from_messages.unionByName(from_history).unionByName(from_settlements).select(
        "source", F.col("_d.field").alias("field"), F.col("_d.text").alias("text"))
    x = F.col("text")
    counts = dates.groupBy("source", "field").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(is_blank(x), True)).alias("missing"),
        F.count(F.when(is_strict_date(x), True)).alias("strict"),
        F.count(F.when(leading_date(x).isNotNull(), True)).alias("lenient"),
    )
    return counts.withColumn("invalid", F.col("total") - F.col("missing") - F.col("lenient"))


def admission_gap(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Every (claim, earlier stay of the same patient) pair with the gap in days.

    The output is the pairs themselves, so its size is the number of pairs.
    """
    h = header_rows(parse_messages(messages), ["d504_01", "d504_02", "d504_11"]).filter(
        F.col("d504_02") != "").distinct()
    s = history.select(F.col("d504_01").alias("history_claim_id"), F.col("d504_02"), F.col("d504_12").alias("_dis"))
    j = h.join(s, "d504_02")
    return j.select(
        F.col("d504_01").alias("claim_id"),
        "history_claim_id",
        F.datediff(leading_date("d504_11"), leading_date("_dis")).cast("int").alias("gap_days"),
    )


def line_amount_quantiles_approx(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hospital: exact count and approximate 50th, 90th and 99th percentiles of line amounts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hospital with a large share of the lines costs no more
    memory than a small one. The rank error is at most n / accuracy.
    """
    p = parse_messages(messages, ["d504_14"], ["e505_06"]).filter(F.col("usable"))
    # A line's hospital is its own message's header, so no join is needed.
    src = p.select(F.col("header.d504_14").alias("hospital_id"), F.explode("lines").alias("_line"))
    amounts = src.select("hospital_id", as_double(F.col("_line.e505_06")).alias("amount")).filter(
        F.col("amount").isNotNull())
    g = amounts.groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select("hospital_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def distinct_patients_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per hospital per admission month (HyperLogLog++)."""
    h = typed_headers(parse_messages(messages)).filter(F.col("admit_date").isNotNull())
    return h.groupBy("hospital_id", F.trunc("admit_date", "month").alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients")
    )
