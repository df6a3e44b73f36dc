"""Exact top-k search by refining histograms of all scores.

Every query is scored against every row, block by block. A first pass counts
each query's scores in coarse bins, which tells the bin that holds its k-th
highest score; the next pass divides that bin, until the k-th score itself is
known. A last pass keeps what reaches it and breaks ties by the smaller id.
Only counts and the few rows at the top ever leave a block.

Scores are inner products of integer vectors. Null vectors, vectors with null
or non-finite components, vectors shorter than the longest and rows with a
null id take no part. A query id that repeats is asked for once, other rows that
repeat are found repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage
from claimsieve.llm.vectors import as_matrix, best_rows, block_of, blocks, complete, every, ranked

#: Bins that one pass divides a query's range of scores into.
BINS = 512


def _scores(rows: pa.Table, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Exact scores of a block and which of them count: all but those of a query with itself."""
    x, q = as_matrix(rows["vector"]), as_matrix(queries["vector"])
    if np.abs(x).max() * np.abs(q).max() * x.shape[1] >= 2.0**53:  # sums of doubles would be rounded
        x, q = x.astype(np.int64), q.astype(np.int64)
    other = queries["query_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()
    return (q @ x.T).astype(np.int64), other


def _histogram(rows: pa.Table, queries: pa.Table) -> pa.Table:
    """Counts per bin of each query's current range, as far down as the block can matter."""
    schema = pa.schema([("query_id", pa.int64()), ("bin", pa.int64()), ("rows", pa.int64())])
    if not rows.num_rows or not queries.num_rows:
        return schema.empty_table()
    scores, counted = _scores(rows, queries)
    low, width, need = (queries[name].to_numpy()[:, None] for name in ("low", "width", "need"))
    bins = (scores - low) // width
    counted &= (bins >= 0) & (bins < BINS)
    owner = np.broadcast_to(np.arange(len(scores))[:, None], scores.shape)[counted]
    counts = np.bincount(owner * BINS + bins[counted], minlength=len(scores) * BINS).reshape(-1, BINS)
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
    query, place = np.nonzero((counts > 0) & (above < need))
    columns = [queries["query_id"].to_numpy()[query], place, counts[query, place]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], schema)


def _reaching(rows: pa.Table, queries: pa.Table) -> pa.Table:
    """A block's rows that reach their query's k-th score; of equal ones, the smallest ids."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    if not rows.num_rows or not queries.num_rows:
        return schema.empty_table()
    scores, counted = _scores(rows, queries)
    counted &= scores >= queries["low"].to_numpy()[:, None]
    ids = rows["vec_id"].to_numpy()
    query, column = best_rows(np.where(counted, scores, -np.inf), ids, queries["most"][0].as_py())
    columns = [queries["query_id"].to_numpy()[query], ids[column], scores[query, column]]
    return pa.table([pa.array(c, pa.int64()) for c in columns], schema)


def highest(rows: DataFrame, queries: DataFrame, most: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` highest scoring rows of each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the same two columns, of integer components. A query is
    never scored against rows with its own id.
    """

    def usable(df: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_col)
        return df.select(F.col(id_col).cast("bigint").alias(name), vector.cast("array<double>").alias("vector")).where(
            F.col(name).isNotNull() & complete(vector)
        )

    kept = usable(rows, "vec_id")
    largest = F.array_max(F.transform("vector", F.abs))
    size, count, bound = kept.agg(F.max(F.size("vector")), F.count("*"), F.max(largest)).first()
    whole = F.size("vector") == F.lit(size or 0)
    asked = usable(queries, "query_id").where(whole).groupBy("query_id").agg(F.min("vector").alias("vector"))
    asked = stage(asked, "queries")
    asking, query_bound = asked.agg(F.count("*"), F.max(largest)).first()
    reach = int((size or 0) * (bound or 0) * (query_bound or 0)) + 1
    passes = 1
    while BINS**passes < 2 * reach:
        passes += 1

    row_blocks, query_blocks = blocks(count), blocks(asking)
    cell = ["row_block", "query_block"]
    left = stage(kept.where(whole).withColumn("row_block", block_of(F.col("vec_id"), row_blocks)), "rows")
    left = left.withColumn("query_block", every(query_blocks)).groupBy(*cell)

    def over_all(wanted: DataFrame, step: Callable, schema: str) -> DataFrame:
        dealt = (
            asked.join(wanted, "query_id")
            .withColumn("query_block", block_of(F.col("query_id"), query_blocks))
            .withColumn("row_block", every(row_blocks))
        )
        return left.cogroup(dealt.groupBy(*cell)).applyInArrow(step, schema)

    wanted = asked.select("query_id").distinct().select(
        "query_id",
        F.lit(-reach).cast("bigint").alias("low"),
        F.lit(BINS ** (passes - 1)).cast("bigint").alias("width"),
        F.lit(most).cast("bigint").alias("need"),
    )
    down = Window.partitionBy("query_id").orderBy(F.col("bin").desc())
    for _ in range(passes):
        counts = over_all(wanted, _histogram, "query_id bigint, bin bigint, rows bigint")
        total = counts.groupBy("query_id", "bin").agg(F.sum("rows").alias("rows"))
        above = total.withColumn("above", F.sum("rows").over(down) - F.col("rows"))
        # The lowest bin that still has rows wanted; a query with too few rows ends at its last one.
        at = (
            wanted.join(above, "query_id")
            .where("above < need")
            .groupBy("query_id")
            .agg(F.min(F.struct("bin", "above", "low", "width", "need")).alias("at"))
            .select("query_id", "at.*")
        )
        wanted = stage(
            at.select(
                "query_id",
                (F.col("low") + F.col("bin") * F.col("width")).alias("low"),
                F.greatest(F.floor(F.col("width") / BINS), F.lit(1)).cast("bigint").alias("width"),
                (F.col("need") - F.col("above")).alias("need"),
            ),
            "kth-score",
        )
    found = over_all(
        wanted.withColumn("most", F.lit(most)), _reaching, "query_id bigint, vec_id bigint, score bigint"
    )
    return ranked(found, most)
