"""Whitening of embeddings: projections on the leading components, each of unit variance.

Vectors hold integers (embeddings in fixed point), so sums and products are
exact and do not depend on the order in which tasks finish. One pass sums the
vectors, a second sums products of what is left after taking off the nearest
integer mean, and the covariance follows from both without rounding until the
end. Its leading eigenvalues come from :mod:`claimsieve.llm.spectrum`. What
reaches the driver are sums over all rows: as many as the square of the
vectors' length, however many rows there are.

Vectors that are null or hold nulls, or entries beyond 2^30 either way, take no
part, nor do vectors shorter than the longest. Rows that repeat count and come
back repeatedly. Where vectors vary in fewer directions than components are
wanted, only those directions are returned; equal vectors have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.spectrum import leading
from claimsieve.llm.tables import stage
from claimsieve.llm.vectors import as_matrix, fits

COMPONENTS = 8
LARGEST = 2**30
#: Sums of products travel in two parts, so that no sum outgrows a long.
_LOW_BITS = 32


def _integers(batch: pa.RecordBatch) -> np.ndarray:
    return as_matrix(batch.column("vector")).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = 0, 0
    for batch in batches:
        if batch.num_rows:
            total, rows = total + _integers(batch).sum(0), rows + batch.num_rows
    if rows:
        yield pa.RecordBatch.from_pydict({"rows": [rows], "sums": [total.tolist()]})


def _product(rows: np.ndarray) -> np.ndarray:
    """Exact sum of the rows' outer products; by floating point where that is exact."""
    largest = int(np.abs(rows).max()) ** 2
    kind = np.float64 if largest * len(rows) < 2**53 else np.int64
    return (rows.T.astype(kind) @ rows.astype(kind)).astype(np.int64)


def _co_moments(centre: np.ndarray):
    """Sums of products of a partition's centred rows, one line per dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        high, low = np.zeros((size, size), np.int64), np.zeros((size, size), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _integers(batch) - centre
            most = max(1, 2**62 // max(1, int(np.abs(rows).max()) ** 2))
            for at in range(0, len(rows), most):
                part = _product(rows[at : at + most])
                high += part >> _LOW_BITS
                low += part & (2**_LOW_BITS - 1)
        if low.any() or high.any():
            columns = {"i": np.arange(size), "high": list(high), "low": list(low)}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums per dimension and their covariance."""
    partial = vectors.mapInArrow(_sums, "rows bigint, sums array<bigint>")
    rows = partial.agg(F.sum("rows")).first()[0] or 0
    per_dimension = partial.select(F.posexplode("sums").alias("i", "x")).groupBy("i")
    sums = [int(r.x) for r in per_dimension.agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).orderBy("i").collect()]
    size = len(sums)
    centre = np.array([round(s / rows) for s in sums], np.int64)
    products = np.zeros((size, size), object)
    partial = vectors.mapInArrow(_co_moments(centre), "i bigint, high array<bigint>, low array<bigint>") if rows else None
    if partial is not None:
        cells = partial.select("i", F.posexplode(F.arrays_zip("high", "low")).alias("j", "v")).groupBy("i", "j")
        for cell in cells.agg(F.sum("v.high").alias("high"), F.sum("v.low").alias("low")).toLocalIterator():
            products[cell.i, cell.j] = (cell.high << _LOW_BITS) + cell.low
    rest = np.array([s - rows * int(c) for s, c in zip(sums, centre)], object)
    covariance = (rows * products - np.outer(rest, rest)) / (rows * rows) if size else products
    return rows, sums, covariance.astype(float)


def _deviations(rows: np.ndarray, count: int, rest: list[int]) -> list[int | None]:
    """Squared distance of each row from the mean, times ``count`` squared; null beyond a long."""
    size, largest = rows.shape[1], int(np.abs(rows).max())
    kind = np.int64 if size * largest * max(largest, count) < 2**62 else object
    exact = rows.astype(kind)
    squares, products = (exact * exact).sum(1), exact @ np.array(rest, kind)
    constant = sum(r * r for r in rest)
    found = (count * count * int(s) - 2 * count * int(p) + constant for s, p in zip(squares, products))
    return [x if x < 2**63 else None for x in found]


def _project(id_col: str, count: int, sums: list[int], projection: np.ndarray):
    """Rows on the components, beside their exact deviation from the mean."""
    centre = np.array([round(s / count) for s in sums], np.int64)
    rest = [s - count * int(c) for s, c in zip(sums, centre)]
    mean = np.array([r / count for r in rest])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _integers(batch) - centre
                whitened = (rows - mean) @ projection.T
                columns = [
                    batch.column(id_col),
                    pa.array(_deviations(rows, count, rest), pa.int64()),
                    pa.array(list(whitened), pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "deviation", "whitened"])

    return run


def _products_of_whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = products = 0.0
    for batch in batches:
        if batch.num_rows:
            rows = as_matrix(batch.column("whitened"))
            sums, products = sums + rows.sum(0), products + rows.T @ rows
    if np.ndim(sums):
        yield pa.RecordBatch.from_pydict({"values": [np.concatenate((sums, products.ravel()))]})


def _identity_error(whitened: DataFrame, count: int, size: int) -> float:
    """Largest entry, either way, of the whitened rows' covariance minus the identity."""
    values = whitened.mapInArrow(_products_of_whitened, "values array<double>").select(F.posexplode("values").alias("i", "x"))
    found = np.array([r.x for r in values.groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()]) / count
    mean, products = found[:size], found[size:].reshape(size, size)
    return float(np.abs(products - np.outer(mean, mean) - np.eye(size)).max())


def whiten(rows: DataFrame, most: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each row on each of the ``most`` leading components of all rows.

    Returns ``id_col, component, n, deviation, whitened, explained,
    identity_error``: the number of rows, the sum over dimensions of the squares
    of n times the entry less the dimension's sum (null where a long can't hold
    it), the whitened value, the component's share of all variance, and how far
    the covariance of the whitened rows is from the identity.
    """
    kept = rows.select(id_col, F.col(vector_col).cast("array<bigint>").alias("vector")).where(fits(F.col("vector"), LARGEST))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    kept = kept.where(F.size("vector") == longest)
    count, sums, covariance = _covariance(kept.select("vector"))
    values, vectors = leading(covariance, most)
    kind = kept.schema[id_col].dataType.simpleString()
    if not len(values):
        return rows.sparkSession.createDataFrame(
            [],
            f"`{id_col}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double",
        )
    project = _project(id_col, count, sums, vectors / np.sqrt(values)[:, None])
    whitened = stage(kept.mapInArrow(project, f"`{id_col}` {kind}, deviation bigint, whitened array<double>"), "whitened")
    error = _identity_error(whitened, count, len(values))
    shares = F.array(*[F.lit(float(v / np.trace(covariance))) for v in values])
    return whitened.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
