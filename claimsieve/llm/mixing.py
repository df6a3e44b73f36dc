"""Mixing sources to target weights by repeating and leaving out whole documents.

Every source gets a target number of words by its weight. A document of a
source whose target is 1.3 times its size should stand in the mix 1.3 times:
once for certain and once more with probability 0.3. Those fractions are
rounded by the pivotal method. Two documents of a source exchange words of
probability, in a random direction, until one of them is at 0 or 1; the other
meets the next document. The exchange keeps the expected words of the pair,
so a source misses its target by no more than one document.

Documents are first paired inside small groups made by a hash of their id.
Each group leaves at most one open document per source, and the open ones are
combined in a tree of further groups. Random numbers come from the ids, so a
rerun takes the same documents.

Null texts have no words. Documents without words are never taken. Rows that
share an id and a source are one document and are taken together; a null id
or source is an id or source like any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage, unused_prefix

WEIGHTS = (5.0, 2.0, 1.0)
#: No source may fill more of the mix than this many times its own size.
MAX_REPEATS = 3
#: Documents per group of the first pairing, and open documents per group of the tree.
GROUP_ROWS = 2_048

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source: ``source, source_size, documents, target``.

    ``sizes`` has ``source`` and ``size`` per document. Weights repeat over the
    sources in code-point order, null last. A source stops at ``max_repeats``
    times its size, and the rest is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source from here on, so a window over all of them is small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - filled) / open_weight
    return (
        capped.withColumn("level", level)
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "documents", "target")
    )


def _pair_up(table: pa.Table) -> pa.Table:
    """Round a group's fractions; at most one document per source stays open."""
    rows = sorted(
        table.to_pylist(), key=lambda r: (r["source"] is None, r["source"] or "", r["chance"], r["id"] or "")
    )
    held = None
    for row in rows:
        row["open"] = 0.0 < row["part"] < 1.0
        if not row["open"]:
            continue
        if held is None or held["source"] != row["source"]:
            held = row
            continue
        give = min(held["size"] * (1.0 - held["part"]), row["size"] * row["part"])
        take = min(held["size"] * held["part"], row["size"] * (1.0 - row["part"]))
        # 53 bits of the id's hash decide the direction.
        if (row["chance"] & (2**53 - 1)) / 2**53 * (give + take) < take:
            moved, full, empty = give, held, row
        else:
            moved, full, empty = take, row, held
        done_full = full["size"] * (1.0 - full["part"]) <= moved
        done_empty = empty["size"] * empty["part"] <= moved
        full["part"] = 1.0 if done_full else full["part"] + moved / full["size"]
        empty["part"] = 0.0 if done_empty else empty["part"] - moved / empty["size"]
        full["open"], empty["open"] = 0.0 < full["part"] < 1.0, 0.0 < empty["part"] < 1.0
        held = next((r for r in (full, empty) if r["open"]), None)
    return pa.Table.from_pylist(rows, schema=table.schema)


def copy_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id, source, size, source_size, target, copies``, one row per id
    and source.
    """
    id_type = docs.schema[id_col].dataType
    sizes = stage(
        docs.select(
            F.col(id_col).cast("string").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"),
        )
        .groupBy("id", "source")
        .agg(F.sum("size").alias("size")),
        "mix-sizes",
    )
    targets = stage(source_targets(sizes, weights, max_repeats), "mix-targets")
    documents = targets.agg(F.sum("documents")).first()[0] or 0
    groups = max(1, ceil(documents / GROUP_ROWS))

    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sizes.join(targets.drop("documents"), sizes["source"].eqNullSafe(targets["source"]))
        .drop(targets["source"])
        .withColumn("share", share)
        .withColumn("whole", F.floor("share"))
        .withColumn("part", F.col("share") - F.col("whole"))
        .withColumn("chance", F.xxhash64("id", "source"))
        .withColumn("node", F.pmod(F.xxhash64(F.lit("group"), "id", "source"), F.lit(groups)))
        .withColumn("open", F.lit(True))
        .drop("share")
    )
    level = stage(rows.groupBy("node").applyInArrow(_pair_up, rows.schema), "mix-level")
    settled = [level.where(~F.col("open"))]
    while groups > 1:
        groups = ceil(groups / GROUP_ROWS)
        rows = level.where("open").withColumn("node", F.floor(F.col("node") / GROUP_ROWS))
        level = stage(rows.groupBy("source", "node").applyInArrow(_pair_up, rows.schema), "mix-level")
        settled.append(level.where(~F.col("open")))
    # The last open document of a source has nobody to exchange with.
    alone = F.pmod(F.col("chance"), F.lit(1_000_003)) / 1_000_003 < F.col("part")
    settled.append(level.where("open").withColumn("part", F.when(alone, 1.0).otherwise(0.0)))
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(
        F.col("id").cast(id_type).alias("id"),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.col("part")).cast("int").alias("copies"),
    )


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    own = unused_prefix(docs)
    taken = copy_counts(docs, id_col, text_col, source_col).where("copies > 0").select("id", "source", "copies")
    taken = taken.toDF(*[f"{own}{name}" for name in taken.columns])
    same = docs[id_col].eqNullSafe(taken[f"{own}id"]) & docs[source_col].eqNullSafe(taken[f"{own}source"])
    return (
        docs.join(taken.hint("shuffle_hash"), same)
        .withColumn(f"{own}copy", F.explode(F.sequence(F.lit(1), F.col(f"{own}copies"))))
        .select(*docs.columns)
    )
