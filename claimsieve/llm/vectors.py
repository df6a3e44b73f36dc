"""Shared steps of the vector searches: usable rows, blocks of rows against blocks of queries, best rows."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows, and queries, that one task compares at a time.
BLOCK_ROWS = 2_048


def complete(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fits(vector: Column, largest: int) -> Column:
    """Whether a vector has entries and all of them are integers of no more than ``largest`` either way."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= largest)), F.lit(False))


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 0)


def blocks(rows: int) -> int:
    return max(1, ceil(rows / BLOCK_ROWS))


def block_of(vec_id: Column, count: Column | int) -> Column:
    """The block of a row, by a hash of its id."""
    return F.pmod(F.xxhash64(vec_id), F.lit(count) if isinstance(count, int) else count)


def every(count: Column | int) -> Column:
    """One output row per block number."""
    last = F.lit(count - 1) if isinstance(count, int) else count - 1
    return F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint")))


def best_rows(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest scores of each row, ties to smaller ids; -inf never counts."""
    if not scores.size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if scores.shape[1] > most:
        least = np.partition(scores, -most, axis=1)[:, -most, None]
    else:
        least = np.full((len(scores), 1), -np.inf)
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < most], column[place < most]


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The best ``most`` of each query's finds, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )
