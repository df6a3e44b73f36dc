"""Unpacking of claim messages.

A message value is a JSON envelope ``{"d504Bean": header, "d505BeanList": [line, ...]}``.
It is parsed once per scan, with a declared schema restricted to the fields
the job reads, into a nested record; the header and line tables are
projections of that record.

A message is *parsed* (``ok``) when its whole value is one JSON object whose
``d504Bean`` is an object, and *usable* when it is parsed and its claim id
``d504_01`` is not blank. Messages that are not usable go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimsieve.functions import is_blank, json_field
from claimsieve.schemas import CORRUPT_COLUMN, ENVELOPE_SCHEMA, envelope_schema

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT_COLUMN}

REASON_UNPARSEABLE = "unparseable"
REASON_MISSING_CLAIM_ID = "missing_claim_id"


# Field sets for parses that need only part of an envelope.
CLAIM_ID_ONLY = {"header_fields": ["d504_01"], "line_fields": []}


# What a message text is wrapped in to be parsed: one list of messages, and one of this many empty records.
_AFTER = 3
_WRAPPED = ("[[", "],[" + ",".join(["{}"] * _AFTER) + "]]")


def parse_envelope(value: Column, schema=ENVELOPE_SCHEMA) -> Column:
    """The message's record within lists, from which :func:`whole_envelope` takes it.

    Spark's JSON reader stops after the first value, so a text with trailing
    junk or two glued objects would otherwise read as valid. Inside the lists
    such a text changes how many records each holds, so that one parse tells
    both what the message says and whether it is one JSON object.
    """
    wrapped = F.concat(F.lit(_WRAPPED[0]), value, F.lit(_WRAPPED[1]))
    return F.from_json(wrapped, T.ArrayType(T.ArrayType(schema)), _PARSE_OPTIONS)


def whole_envelope(parsed: Column) -> Column:
    """The record of a text that is one JSON object, else NULL."""
    message, after = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    return F.when((F.size(parsed) == 2) & (F.size(message) == 1) & (F.size(after) == _AFTER), F.get(message, F.lit(0)))


def header_json(value: Column) -> Column:
    """A message's header as it was sent: every field, known or not, with its own value."""
    return json_field(value, "d504Bean")


def parse_messages(messages: DataFrame, header_fields: list[str] | None = None,
                   line_fields: list[str] | None = None) -> DataFrame:
    """Add ``ok``, ``usable``, ``claim_id``, ``header`` and ``lines`` to each message row.

    ``header`` is the parsed ``d504Bean`` struct and ``lines`` the parsed
    ``d505BeanList`` array (empty when the list is absent or null); both are
    NULL for rows that do not parse. All input columns are kept.

    ``header_fields`` and ``line_fields`` restrict the parse to the fields a
    job reads (``None`` = all); with ``line_fields=[]`` the lines are skipped
    and no ``lines`` column is added. Parsing is the dominant cost, and the
    parser skips unrequested fields without building them. Whether a message
    is ``ok`` or ``usable`` does not depend on the fields requested.
    """
    schema = envelope_schema(header_fields, line_fields)
    with_lines = "d505BeanList" in schema.fieldNames()
    # The parse sits under a one-element generator, so later filters on its
    # fields are not pushed below it by substituting the parse expression:
    # each message text is parsed exactly once.
    parsed = messages.select("*", F.explode(F.array(parse_envelope(F.col("value"), schema))).alias("_once"))
    parsed = parsed.withColumn("_env", whole_envelope(F.col("_once")))
    parsed = parsed.withColumn("ok", F.col("_env.d504Bean").isNotNull())
    parsed = parsed.withColumn("header", F.when(F.col("ok"), F.col("_env.d504Bean")))
    if with_lines:
        parsed = parsed.withColumn("lines", F.when(F.col("ok"), F.coalesce(F.col("_env.d505BeanList"), F.array())))
    parsed = parsed.drop("_env", "_once")
    parsed = parsed.withColumn("claim_id", F.col("header.d504_01"))
    return parsed.withColumn("usable", F.col("ok") & ~is_blank(F.col("claim_id")))


def envelope_status(messages: DataFrame) -> DataFrame:
    """One row per message row: msg_id, ok, claim_id, line_count, corrupt."""
    p = parse_messages(messages)
    return p.select(
        "msg_id",
        "ok",
        F.when(F.col("ok"), F.col("claim_id")).alias("claim_id"),
        F.when(F.col("ok"), F.size("lines")).cast("int").alias("line_count"),
        F.when(~F.col("ok"), F.col("value")).alias("corrupt"),
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages the audit cannot use, with the reason; usable ones are absent."""
    return quarantine_rows(parse_messages(messages, **CLAIM_ID_ONLY))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """The unusable rows of already parsed messages: msg_id, reason, value, arrival_time."""
    p = parsed.filter(~F.col("usable"))
    reason = F.when(~F.col("ok"), F.lit(REASON_UNPARSEABLE)).otherwise(F.lit(REASON_MISSING_CLAIM_ID))
    return p.select("msg_id", reason.alias("reason"), "value", "arrival_time")


def header_rows(parsed: DataFrame, fields: list[str], extra: list[str] | None = None) -> DataFrame:
    """Usable header rows (copies included) with the named wire fields as columns."""
    cols = [F.col(c) for c in (extra or [])] + [F.col(f"header.{f}").alias(f) for f in fields]
    return parsed.filter(F.col("usable")).select(*cols)


def line_rows(parsed: DataFrame, fields: list[str], usable_only: bool = True, extra: list[str] | None = None) -> DataFrame:
    """One row per charge line of each parsed (or usable) message, copies included.

    ``pos`` is the 1-based position of the line in its message's list.
    """
    src = parsed.filter(F.col("usable") if usable_only else F.col("ok"))
    keep = ["msg_id"] + (extra or [])
    exploded = src.select(*keep, F.posexplode("lines").alias("_pos", "_line"))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        *[F.col(f"_line.{f}").alias(f) for f in fields],
    )


ARRIVAL_ORDER = ("arrival_time", "msg_id", "value")


def latest_messages(
    parsed: DataFrame,
    unit: list[str] | None = None,
    order: tuple[str, ...] = ARRIVAL_ORDER,
) -> DataFrame:
    """One usable message row per claim id (and per extra unit column), unparsed.

    The row kept is the greatest by ``order``: by default the latest to
    arrive, then the highest msg_id, then the greatest value text. The choice
    is a plain aggregate (max of a struct), so Spark combines map-side and a
    claim id holding a large share of the rows never lands in one task whole.
    Only the raw text and the order columns cross the shuffle. ``copies``
    counts the usable rows per unit.
    """
    keys = ["claim_id"] + (unit or [])
    carried = list(order) + [c for c in ("msg_id", "arrival_time", "value") if c not in order and c in parsed.columns]
    pick = F.max(F.struct(*carried)).alias("_pick")
    agg = parsed.filter(F.col("usable")).groupBy(*keys).agg(pick, F.count(F.lit(1)).alias("copies"))
    return agg.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in carried], "copies")


def latest_envelopes(
    parsed: DataFrame,
    unit: list[str] | None = None,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    header_fields: list[str] | None = None,
    line_fields: list[str] | None = None,
) -> DataFrame:
    """The envelope of :func:`latest_messages`, parsed again into ``header`` and ``lines``.

    ``header_fields`` and ``line_fields`` restrict the second parse as in
    :func:`parse_messages`.
    """
    keys = ["claim_id"] + (unit or [])
    chosen = latest_messages(parsed, unit, order)
    renamed = chosen.select(*[F.col(k).alias(f"_unit_{k}") for k in keys], *[c for c in chosen.columns if c not in keys])
    reparsed = parse_messages(renamed, header_fields, line_fields).drop("ok", "usable", "claim_id")
    rest = [c for c in chosen.columns if c not in keys]
    return reparsed.select(*[F.col(f"_unit_{k}").alias(k) for k in keys], *rest, "header", "lines")
