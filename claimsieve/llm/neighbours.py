"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index rotates all vectors by a fast pseudo-rotation (three
rounds of random signs and a Hadamard transform) and files each under the
signed axis it lies nearest to. For large tables several such axes, each of a
rotation of its own, make up one key, so that the number of buckets grows with
the number of rows. A query looks into the buckets that lie nearest to itself in
every table and scores what it finds there exactly, in double precision.

How many buckets that are is measured on the table at hand: a sample of queries
is compared with all rows, and as many buckets are probed as their true
neighbours need. Vectors that resemble one another need few; for random ones,
the hardest case, a query still has to see much of a small table.

Every row is indexed. To find the largest inner product for vectors of any
length, rows get one more component that brings all rows of similar length, a
band, to the same length. A query that finds too few rows is compared with all
rows. A bucket, or its queries, of any size is dealt out in blocks.

Null, zero and non-finite vectors take no part, nor do rows with a null id or
vectors shorter than the longest. Ids that repeat are asked for, and found, once.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage
from claimsieve.llm.vectors import BLOCK_ROWS, as_matrix, block_of, complete, every, ranked

NEIGHBOURS = 20
TABLES = 8
#: Rotated coordinates that compete for a key's part; each has two signed axes.
WIDTH = 32
AXES = 2 * WIDTH
#: Most buckets per table that a query may look into.
MOST_PROBES = AXES
#: Queries the index is measured on, and the share of their neighbours it has to find.
SAMPLE, RECALL = 64, 0.97
#: Bands of row lengths from one length to its double.
BANDS = 4
#: One more bucket that holds all rows, for queries that are compared with all of them.
OPEN_BUCKET = -1


@lru_cache(maxsize=64)
def _signs(rotation: int, size: int) -> np.ndarray:
    return np.random.default_rng([rotation, size]).choice([-1.0, 1.0], (3, size))


def rotate(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """The first ``WIDTH`` coordinates of the vectors under a pseudo-rotation."""
    size = max(WIDTH, 1 << (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for signs in _signs(rotation, size):
        turned *= signs
        half = 1
        while half < size:
            pairs = turned.reshape(len(turned), -1, 2, half)
            turned = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(-1, size)
            half *= 2
    return turned[:, :WIDTH]


def nearest_keys(vectors: np.ndarray, table: int, parts: int, most: int) -> np.ndarray:
    """The table's keys nearest to each vector, nearest first; a key joins the signed axes of ``parts`` rotations."""
    keys, scores = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for part in range(parts):
        turned = rotate(vectors, table + TABLES * part)
        axes = np.concatenate((-turned, turned), axis=1)
        scores = (scores[:, :, None] + axes[:, None, :]).reshape(len(vectors), -1)
        keys = (keys[:, :, None] * AXES + np.arange(AXES)).reshape(len(vectors), -1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        keys, scores = np.take_along_axis(keys, best, 1), np.take_along_axis(scores, best, 1)
    return keys


def _buckets(vector: Column, longest: Column, parts: int, most: int) -> Column:
    """Buckets nearest to a vector, ``most`` of each table in turn; vectors shorter than ``longest`` are padded to it."""

    @F.arrow_udf("array<bigint>")
    def run(vectors: pa.Array, lengths: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        if not len(matrix):
            return pa.array([], pa.list_(pa.int64()))
        rest = np.sqrt(np.maximum(lengths.to_numpy(zero_copy_only=False) ** 2 - (matrix**2).sum(1), 0.0))
        matrix = np.column_stack((matrix, rest))
        found = [nearest_keys(matrix, table, parts, most) * TABLES + table for table in range(TABLES)]
        return pa.array(list(np.concatenate(found, axis=1)), pa.list_(pa.int64()))

    return run(vector, longest)


def _search(rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Best rows of one block of a bucket for the queries that look into it."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if rows.num_rows and queries.num_rows:
        ids, query_ids = rows["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        x, q = as_matrix(rows["vector"]), as_matrix(queries["vector"])
        rough = q @ x.T
        rough[query_ids[:, None] == ids] = -np.inf
        place = min(NEIGHBOURS, len(ids))
        least = np.partition(rough, -place, axis=1)[:, -place]
        room = 1e-12 * x.shape[1] * np.abs(q).max(1) * np.abs(x).max()
        query, row = np.nonzero((rough >= (least - room)[:, None]) & (rough > -np.inf))
        # Summed component by component, so equal vectors get equal scores.
        scores = np.zeros(len(row))
        for k in range(x.shape[1]):
            scores += q[query, k] * x[row, k]
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < NEIGHBOURS
        found = {"query_id": query_ids[query[kept]], "vec_id": ids[row[kept]], "score": scores[kept]}
    return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def _compare(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Each query's best rows among those that share one of its ``buckets``."""
    rows, queries = (df.withColumn("bucket", F.explode("buckets")).drop("buckets") for df in (rows, queries))
    row_blocks = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
    query_blocks = queries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("query_blocks"))
    grid = stage(row_blocks.join(query_blocks, "bucket"), "grid")

    cell = ["bucket", "row_block", "query_block"]
    left = (
        rows.join(grid, "bucket")
        .withColumn("row_block", block_of(F.col("vec_id"), F.col("row_blocks")))
        .withColumn("query_block", every(F.col("query_blocks")))
        .select(*cell, "vec_id", "vector")
    )
    right = (
        queries.join(grid, "bucket")
        .withColumn("query_block", block_of(F.col("query_id"), F.col("query_blocks")))
        .withColumn("row_block", every(F.col("row_blocks")))
        .select(*cell, "query_id", "vector")
    )
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(_search, "query_id bigint, vec_id bigint, score double")
    # A pair may meet in several tables.
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), NEIGHBOURS)


def _key_parts(rows: int) -> int:
    """Axes per key, so that a bucket keeps about half a block of rows or more."""
    return max(1, int(log(max(1, 2 * rows / BLOCK_ROWS)) / log(AXES)))


def nearest(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest rows found for each query: ``query_id, rank, vec_id, score``, nearest first.

    ``queries`` has the same two columns; a query never finds a row with its own id.
    """

    def usable(df: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("bigint").alias(name), vector.alias("vector")).where(
            F.col(name).isNotNull() & complete(vector) & F.exists(vector, lambda x: x != 0)
        )

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    # Squares of the smallest numbers vanish; such rows share a band.
    band = F.coalesce(F.round(F.log2(length) * BANDS), F.lit(float("-inf")))
    kept = usable(rows, "vec_id").withColumn("band", band)
    size, count = kept.agg(F.max(F.size("vector")), F.count("*")).first()
    whole = F.size("vector") == (size or 0)
    # At most a few thousand bands: doubles have so many powers of two.
    bands = stage(kept.where(whole).groupBy("band").agg(F.max(length).alias("longest")), "bands")
    banded = kept.where(whole).join(F.broadcast(bands), "band")
    asked = usable(queries, "query_id").where(whole).groupBy("query_id").agg(F.min("vector").alias("vector"))
    asked = stage(asked, "asked")

    everything = F.array(F.lit(OPEN_BUCKET).cast("bigint"))
    open_rows = banded.select("vec_id", "vector", everything.alias("buckets"))
    sample = stage(asked.orderBy(F.xxhash64("query_id")).limit(SAMPLE), "sample")
    truth = stage(_compare(open_rows, sample.withColumn("buckets", everything)), "sample-neighbours")

    parts = _key_parts(count)
    while True:
        filed = stage(banded.select("vec_id", "vector", _buckets(F.col("vector"), F.col("longest"), parts, 1).alias("buckets")), "filed")
        probed = sample.select("query_id", _buckets(F.col("vector"), F.lit(0.0), parts, MOST_PROBES).alias("probed"))
        pairs = truth.join(probed, "query_id").join(filed.select("vec_id", "buckets"), "vec_id")
        place = F.transform("buckets", lambda bucket: F.nullif(F.array_position("probed", bucket), F.lit(0)))
        needed = F.array_min(F.transform(place, lambda at: (at - 1) % MOST_PROBES + 1)).alias("needed")
        # A bounded number: the neighbours of the sample.
        known = sorted(r.needed or MOST_PROBES + 1 for r in pairs.select(needed).collect())
        probes = known[ceil(RECALL * len(known)) - 1] if known else 1
        if probes <= MOST_PROBES or parts == 1:
            break
        parts -= 1
    probes = min(probes, MOST_PROBES)

    found = stage(_compare(filed, asked.withColumn("buckets", _buckets(F.col("vector"), F.lit(0.0), parts, probes))), "found")
    served = found.where(F.col("rank") == NEIGHBOURS).select("query_id")
    short = asked.join(served, "query_id", "left_anti")
    if short.isEmpty():
        return found
    again = _compare(open_rows, short.withColumn("buckets", everything))
    return found.join(served, "query_id", "left_semi").unionByName(again)
