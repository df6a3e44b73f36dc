"""Intermediate tables that survive lost executors, and batches cut to a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimsieve.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it from there.

    What follows starts from the stored files, so nothing before them is
    computed twice or again after an executor is lost.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_prefix(df: DataFrame) -> str:
    """A start of column names that no column of ``df`` has, for columns that are joined to it for a while."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


#: Rows that Spark hands to a Python worker at a time. Texts are long, so its default of 10,000 is too many.
BATCH_ROWS = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_batches(spark: SparkSession) -> None:
    """Bound the rows per batch of this session to what suits whole texts."""
    if not 0 < int(spark.conf.get(_BATCH_CONF)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_CONF, str(BATCH_ROWS))


_in_use: dict[Hashable, Any] = {}


def worker_state(key: Hashable, build: Callable[[], Any]) -> Any:
    """What an operator keeps in a worker process between its tasks.

    Only the state of the operator that ran last is kept, so workers that
    serve one operator after another do not fill their memory.
    """
    if key not in _in_use:
        _in_use.clear()
        _in_use[key] = build()
    return _in_use[key]


def text_slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``chars`` characters; a longer text stands alone."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        length = len(text or "")
        if part and size + length > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += length
    if part:
        yield part


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key))
        last = keys[-1]
        cut = batch.num_rows
        while cut and keys[cut - 1] == last:
            cut -= 1
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(held[-1].schema.get_field_index(key))[-1] != last:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
