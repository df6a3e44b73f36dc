"""Hard negatives: for an anchor and each of its positives, the rows of other labels that score almost as high.

An anchor's positives are the highest scoring rows of its own label. A negative
counts while its score lies between two shares of the positive's score, and the
highest ones are kept. Scores are exact inner products of integer vectors.

Rows are dealt into cells of bounded size, the anchors visit all cells that can
hold what they look for, and a cover tree in each cell (see
:mod:`claimsieve.llm.cover_tree`) answers them. The first few cells are searched
first; in later ones a row must reach the scores found so far, so that the
number of finds hardly grows with the number of cells.

Rows with a null id or label take no part, nor do vectors that are null, hold
nulls or entries beyond 2^26 either way, or are shorter than the longest. An
anchor that repeats is asked for once, other rows that repeat are found
repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.cover_tree import CoverTree
from claimsieve.llm.tables import stage
from claimsieve.llm.vectors import as_matrix, block_of, every, fits

POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score that a negative's must lie between.
LEAST_SHARE, MOST_SHARE = 30, 90
LARGEST = 2**26
#: Rows of a cell, and anchors that visit it at a time.
CELL_ROWS = 8_192
#: Cells searched first; each later round searches so many times as many as all before it.
FIRST_CELLS = 8
_ANY = 2**62
_FINDS = "query_id bigint, place int, vec_id bigint, score bigint"


def _searcher(most: int, other_labels: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Best rows of a cell for the queries that visit it."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            tree = CoverTree(as_matrix(rows["vector"]).astype(np.int64))
            ids = rows["vec_id"].to_numpy()
            names = np.concatenate([t["label"].to_numpy() for t in (rows, queries)])
            labels = np.unique(names, return_inverse=True)[1]
            row_labels, query_labels = labels[: len(ids)], labels[len(ids) :]
            vectors = as_matrix(queries["vector"]).astype(np.int64)
            windows = zip(queries["low"].to_pylist(), queries["high"].to_pylist())
            for i, (query, (low, high)) in enumerate(zip(queries["query_id"].to_pylist(), windows)):
                allowed = row_labels != query_labels[i] if other_labels else ids != query
                best = tree.search(vectors[i], np.array(low), np.array(high), most, ids, allowed)
                for place, (at, scores) in enumerate(best):
                    found.append((np.full(len(at), query), np.full(len(at), place), ids[at], scores))
        columns = [np.concatenate(parts) for parts in zip(*found)] or [np.zeros(0, np.int64)] * 4
        kinds = {"query_id": pa.int64(), "place": pa.int32(), "vec_id": pa.int64(), "score": pa.int64()}
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds.values())], pa.schema(kinds))

    return run


def _highest(rows: DataFrame, queries: DataFrame, most: int, group: Column, other_labels: bool) -> DataFrame:
    """Per query and window the ``most`` highest scoring rows of the query's group: ``query_id, place, rank, vec_id, score``.

    ``queries`` has ``query_id, label, vector`` and the windows' bounds, ``low`` and ``high``.
    """

    def number(name: str) -> Column:
        return F.ceil(F.count("*") / CELL_ROWS).cast("bigint").alias(name)

    sizes = rows.groupBy(group.alias("group")).agg(number("parts"))
    sizes = stage(sizes.join(queries.groupBy(group.alias("group")).agg(number("blocks")), "group"), "cells")
    cell = ["group", "part", "block"]
    dealt = rows.withColumn("group", group).join(sizes, "group").withColumn("part", block_of(F.col("vec_id"), F.col("parts")))
    parts = sizes.agg(F.max("parts")).first()[0] or 0
    order = Window.partitionBy("query_id", "place").orderBy(F.col("score").desc(), "vec_id")
    best, searched = None, 0
    while best is None or searched < parts:
        until = (searched or 1) * FIRST_CELLS
        visits = queries.withColumn("group", group).join(sizes.where(F.col("parts") > searched), "group")
        last = F.least("parts", F.lit(until)) - 1
        visits = visits.withColumn("part", F.explode(F.sequence(F.lit(searched).cast("bigint"), last)))
        visits = visits.withColumn("block", block_of(F.col("query_id"), F.col("blocks")))
        here = dealt.where((F.col("part") >= searched) & (F.col("part") < until)).withColumn("block", every(F.col("blocks")))
        found = here.select(*cell, "vec_id", "label", "vector").groupBy(*cell).cogroup(
            visits.select(*cell, "query_id", "label", "vector", "low", "high").groupBy(*cell)
        ).applyInArrow(_searcher(most, other_labels), _FINDS)
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "finds")
        searched = until
        if searched < parts:
            full = best.where(F.col("rank") == most).groupBy("query_id")
            reached = full.agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("reached"))
            risen = F.transform("low", lambda low, place: F.greatest(low, F.try_element_at("reached", place)))
            queries = queries.join(reached, "query_id", "left").withColumn("low", F.coalesce(risen, "low")).drop("reached")
            queries = stage(queries, "queries")
    return best


def _floor_share(score: Column, percent: int) -> Column:
    """``percent`` of a score, rounded down."""
    scaled = score * percent
    return F.call_function("div", scaled - F.pmod(scaled, F.lit(100)), F.lit(100))


def mine(
    rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Negatives of each anchor and positive, highest first.

    ``anchors`` has the columns of ``rows``, of which it is a part. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """

    def usable(df: DataFrame, name: str) -> DataFrame:
        columns = [F.col(id_col).cast("bigint").alias(name), F.col(label_col).alias("label")]
        kept = df.select(*columns, F.col(vector_col).cast("array<bigint>").alias("vector"))
        return kept.where(F.col(name).isNotNull() & F.col("label").isNotNull() & fits(F.col("vector"), LARGEST))

    kept = usable(rows, "vec_id")
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    whole = F.size("vector") == longest
    kept = stage(kept.where(whole), "rows")
    asked = usable(anchors, "query_id").where(whole).groupBy("query_id").agg(F.min(F.struct("label", "vector")).alias("a"))
    asked = stage(asked.select("query_id", "a.*"), "anchors")

    anything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", -_ANY), ("high", _ANY))]
    nearest = _highest(kept, asked.select("*", *anything), POSITIVES, F.col("label"), other_labels=False)
    positives = nearest.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    low = F.transform("positives", lambda p: -_floor_share(-p["score"], LEAST_SHARE)).alias("low")
    high = F.transform("positives", lambda p: _floor_share(p["score"], MOST_SHARE)).alias("high")
    windows = stage(asked.join(positives, "query_id").select("query_id", "label", "vector", low, high, "positives"), "windows")
    found = _highest(kept, windows.drop("positives"), NEGATIVES, F.lit(0), other_labels=True)
    positive = F.get("positives", F.col("place"))
    return found.join(windows.select("query_id", "positives"), "query_id").select(
        F.col("query_id").alias("anchor_id"),
        positive["vec_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
