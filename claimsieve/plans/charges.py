"""Reports on charges and on claims as data for analysts."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import as_amount, as_double, leading_date
from claimsieve.functions.values import strip_ws
from claimsieve.plans.audit_corrected import line_total
from claimsieve.sources.messages import CLAIM_ID_ONLY, latest_envelopes, parse_messages

#: Width of the ranges of totals that locate a median. A range holds a bounded number of different totals.
MEDIAN_RANGE = 100


def _exact_medians(totals: DataFrame) -> DataFrame:
    """``diagnosis_group, group_claims, group_median`` of rows ``diagnosis_group, total``.

    Equal totals are counted first. Counts per range of totals then tell which
    range holds the middle, and only that range is ordered, so a group that
    holds most of the claims is never sorted in one task.
    """
    counted = totals.groupBy("diagnosis_group", "total").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.col("total") / MEDIAN_RANGE))
    group = Window.partitionBy("diagnosis_group")
    ranges = (
        counted.groupBy("diagnosis_group", "range").agg(F.sum("n").alias("in_range"))
        .withColumn("below", F.sum("in_range").over(group.orderBy("range")) - F.col("in_range"))
        .withColumn("group_claims", F.sum("in_range").over(group))
        .withColumn("low", F.floor((F.col("group_claims") + 1) / 2))
        .withColumn("high", F.floor((F.col("group_claims") + 2) / 2))
        .where("below < high and below + in_range >= low")
    )
    order = Window.partitionBy("diagnosis_group", "range").orderBy("total")
    middle = counted.join(ranges, ["diagnosis_group", "range"]).withColumn(
        "upto", F.col("below") + F.sum("n").over(order))

    def at(rank: str) -> Column:
        holds = (F.col("upto") >= F.col(rank)) & (F.col("upto") - F.col("n") < F.col(rank))
        return F.max(F.when(holds, F.col("total"))).cast("double")

    return middle.groupBy("diagnosis_group", "group_claims").agg(((at("low") + at("high")) / 2).alias("group_median"))


def claim_cost_benchmark(messages: DataFrame) -> DataFrame:
    """Each claim's total charge beside the exact median of its diagnosis group.

    A group is the first three characters of the diagnosis code. Claims
    without a readable amount or a diagnosis take no part.
    """
    envelopes = latest_envelopes(parse_messages(messages, **CLAIM_ID_ONLY),
                                 header_fields=["d504_14", "d504_21"], line_fields=["e505_06"])
    readable = F.exists("lines", lambda line: as_amount(line["e505_06"]).isNotNull())
    claims = envelopes.where(readable).select(
        "claim_id",
        F.col("header.d504_14").alias("hospital_id"),
        F.substring(F.upper(strip_ws("header.d504_21")), 1, 3).alias("diagnosis_group"),
        line_total(F.col("lines")).alias("total"),
    ).where("diagnosis_group <> ''")
    ratio = F.when(F.col("group_median") > 0, F.col("total").cast("double") / F.col("group_median"))
    return claims.join(_exact_medians(claims.select("diagnosis_group", "total")), "diagnosis_group").select(
        "claim_id", "hospital_id", "diagnosis_group", "total", "group_claims", "group_median", ratio.alias("ratio"))


def _token(value: Column, key: bytes) -> Column:
    """Keyed digest of an id. The key travels with the function, so no query plan or event log shows it."""

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array(
            [hmac.new(key, x.encode(), hashlib.sha256).hexdigest() if x else None for x in ids.to_pylist()], pa.string())

    return digest(value)


def deidentified_claims(messages: DataFrame, secret: str | None = None) -> DataFrame:
    """Claims without personal data; tokens made with ``secret`` stand for claim and patient ids.

    Exports made with the same secret can be linked to each other. Without
    one, a random key serves this export alone.
    """
    key = secret.encode() if secret else secrets.token_bytes(32)
    fields = ["d504_02", "d504_04", "d504_11", "d504_13", "d504_14", "d504_21", "n504_16"]
    claims = latest_envelopes(parse_messages(messages, **CLAIM_ID_ONLY), header_fields=fields, line_fields=["e505_06"])
    h = {name: F.col(f"header.{name}") for name in fields}
    return claims.select(
        _token(F.col("claim_id"), key).alias("claim_token"),
        _token(h["d504_02"], key).alias("patient_token"),
        h["d504_14"].alias("hospital_id"),
        h["d504_04"].alias("sex"),
        F.year(leading_date(h["n504_16"])).alias("birth_year"),
        h["d504_21"].alias("diagnosis_code"),
        F.trunc(leading_date(h["d504_11"]), "month").alias("admit_month"),
        as_double(h["d504_13"]).alias("stay_days"),
        line_total(F.col("lines")).alias("amount"),
    )
