"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Equal texts are joined first and stand for one another from then on. The
others get MinHash values; texts that agree in a band of them are candidates.
A candidate pair is compared a few values at a time and dropped as soon as
the posterior probability that it reaches the threshold is below a tolerance.
Pairs that remain put their texts into one group, and inside the groups every
pair is verified exactly on the n-grams themselves.

Buckets and groups of any size are dealt out as pairs of blocks, so no task
holds more than two blocks. Linked texts are reported as a class and a number
of links per text, never as all pairs.

A word is a run of characters other than ASCII white space. A text of fewer
words than an n-gram counts as one n-gram. Null texts and texts without words
have no n-grams and link to nothing. Ids must be integers; rows with a null id
are left out. Repeated rows count as copies; an id with several texts is
compared by one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage, whole_runs
from claimsieve.operators.components import connected_components

NGRAM = 5
THRESHOLD = 0.8
#: Bands of MinHash values and values per band: at similarity 0.8 a pair shares none with probability 5e-5.
BANDS, BAND_ROWS = 25, 5
#: Values compared between two looks at the posterior.
STEP = 25
#: Pairs whose probability of reaching the threshold falls below this are dropped.
TOLERANCE = 1e-4
#: Texts per block of a large bucket or group.
BLOCK_ROWS = 256

_VALUES = BANDS * BAND_ROWS
_POWER = 0x100000001B3


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: pa.Array, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of the texts in a row, and how many each text has."""
    texts = pa.array(texts.fill_null(""), pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    if not len(texts) or ends[-1] == ends[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = ends[:-1][ends[:-1] < len(raw)]
    begins[cuts] = solid[cuts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A word's hash is a polynomial of its bytes by their place in the word.
    owner = np.maximum(np.cumsum(begins) - 1, 0)
    place = np.where(solid, np.arange(len(raw)) - first[owner], 0)
    powers = np.cumprod(np.full(int(place.max()) + 1, _POWER, np.uint64))
    terms = np.where(solid, (raw + np.uint64(1)) * powers[place], np.uint64(0))
    words = _mix(np.add.reduceat(terms, first))

    per_text = np.searchsorted(first, ends[1:]) - np.searchsorted(first, ends[:-1])
    counts = np.where(per_text >= size, per_text - size + 1, np.minimum(per_text, 1))
    starts = np.cumsum(per_text) - per_text
    offsets = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    last = np.repeat(starts + per_text, counts)
    grams = np.zeros(len(offsets), np.uint64)
    for k in range(size):
        at = offsets + k
        inside = at < last
        value = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        grams = _mix(grams * np.uint64(_POWER) + value)
    return grams, counts


def _sketch(texts: pa.Array) -> pa.Array:
    """Fingerprint of the n-gram sequence and MinHash values of each text; null without n-grams."""
    grams, counts = ngram_hashes(texts)
    full = np.flatnonzero(counts)
    values = np.zeros((len(texts), _VALUES), np.uint16)
    prints = np.zeros((2, len(texts)), np.uint64)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        place = np.arange(len(grams)) - np.repeat(starts, counts[full])
        rotated = _mix(grams + place.astype(np.uint64) * np.uint64(_POWER))
        prints[0, full] = np.add.reduceat(rotated, starts)
        prints[1, full] = np.add.reduceat(_mix(rotated), starts)
        factors = _mix(np.arange(1, _VALUES + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            least = np.minimum.reduceat(grams * factor, starts)
            values[full, k] = (_mix(least) & np.uint64(0xFFFF)).astype(np.uint16)
    empty = pa.array(counts == 0)
    return pa.StructArray.from_arrays(
        [
            pa.array(prints[0].view(np.int64)),
            pa.array(prints[1].view(np.int64)),
            pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(2 * _VALUES), len(texts), [None, pa.py_buffer(values)]
            ).cast(pa.binary()),
        ],
        names=["print", "check", "sketch"],
        mask=empty,
    )


def sketch(text: Column) -> Column:
    @F.arrow_udf("print bigint, check bigint, sketch binary")
    def run(texts: pa.Array) -> pa.Array:
        parts = [_sketch(texts.slice(at, 500)) for at in range(0, len(texts), 500)]
        return pa.concat_arrays(parts) if parts else _sketch(texts)

    return run(text)


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Fewest equal values, after each step, that leave a pair a chance.

    With a uniform prior, the similarity of a pair with m of n equal values is
    distributed as Beta(m + 1, n - m + 1).
    """
    result = []
    for seen in range(STEP, _VALUES + 1, STEP):
        chance, matches = 0.0, -1
        while chance < tolerance:
            matches += 1
            chance += comb(seen + 1, matches) * threshold**matches * (1 - threshold) ** (seen + 1 - matches)
        result.append(matches)
    return result


def likely_pairs(cells: np.ndarray, sketches: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one cell that survive the step-by-step comparison; rows are sorted by cell."""
    left, right = [], []
    apart = 1
    while apart < len(cells):
        a = np.flatnonzero(cells[:-apart] == cells[apart:])
        if not len(a):
            break
        matches = np.zeros(len(a), np.int64)
        for step, needed in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (sketches[a, part] == sketches[a + apart, part]).sum(1)
            keep = matches >= needed
            a, matches = a[keep], matches[keep]
        left.append(a)
        right.append(a + apart)
        apart += 1
    nothing = np.zeros(0, np.int64)
    return np.concatenate([nothing, *left]), np.concatenate([nothing, *right])


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _deal_out(rows: DataFrame, bucket: str, count: str) -> DataFrame:
    """Send each row of a bucket to the pairs of blocks it takes part in, as ``cell``, with its ``block``."""
    blocks = F.ceil(F.col(count) / BLOCK_ROWS)
    return (
        rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .withColumn("cell", F.xxhash64(bucket, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("same", F.col("block") == F.col("other"))
        .drop("other")
    )


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell", "id")


def _distinct_rows(table: pa.Table) -> pa.Table:
    """Rows sorted by cell and id, without repeated ids of a cell."""
    cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = (cells[1:] != cells[:-1]) | (ids[1:] != ids[:-1])
    return table.filter(pa.array(new))


def _candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    least = least_matches()
    for table in map(_distinct_rows, whole_runs(batches, "cell")):
        ids = table["id"].to_numpy()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(-1, _VALUES)
        root = _roots(len(ids), *likely_pairs(table["cell"].to_numpy(), sketches, least))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])


def _shared(grams: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    values, gram, times = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times > 1)
    result = np.zeros((len(grams), len(grams)), np.float32)
    order = np.argsort(gram, kind="stable")
    ends = np.cumsum(times)
    for first in range(0, len(common), 4096):
        part = common[first : first + 4096]
        member = np.zeros((len(grams), len(part)), np.float32)
        for column, g in enumerate(part):
            member[owner[order[ends[g] - times[g] : ends[g]]], column] = 1
        result += member @ member.T
    return result


def _verified_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(_distinct_rows, whole_runs(batches, "cell")):
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        same = table["same"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
        out: list[list[np.ndarray]] = [[], [], []]
        for start, end in zip(cuts, np.append(cuts[1:], len(cells))):
            grams = [np.unique(np.frombuffer(g, np.uint64)) for g in table["grams"][start:end].to_pylist()]
            sizes = np.array([len(g) for g in grams])
            shared = _shared(grams)
            linked = shared >= THRESHOLD * (sizes[:, None] + sizes - shared) - 1e-6
            np.fill_diagonal(linked, False)
            if not same[start]:
                linked &= blocks[start:end, None] != blocks[start:end]
            own = ids[start:end]
            out[0].append(own)
            out[1].append(linked @ copies[start:end])
            out[2].append(own[_roots(len(own), *np.nonzero(linked))])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["id", "links", "root"])


def _gram_bytes(text: Column) -> Column:
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 500):
            grams, counts = ngram_hashes(texts.slice(at, 500))
            ends = np.concatenate(([0], np.cumsum(counts))) * 8
            parts.append(
                pa.Array.from_buffers(
                    pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(grams)]
                )
            )
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return run(text)


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of texts linked by a similarity of 0.8 or more of their five-word n-grams.

    Returns ``id, class_id, links`` for every row: the smallest id of all texts
    connected to it by links, and the number of other rows it links to.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = stage(texts.select("id", sketch(F.col("text")).alias("s")).select("id", "s.*"), "sketches")
    same = ["print", "check"]
    first = stage(
        sketches.where("sketch is not null")
        .groupBy(*same)
        .agg(F.min(F.struct("id", "sketch")).alias("first"), F.count("*").alias("copies"))
        .select(*same, "first.*", "copies"),
        "distinct-texts",
    )

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    width = 2 * BAND_ROWS
    bands = first.select("id", "sketch", band.alias("band")).select(
        "id", F.xxhash64("band", F.substring("sketch", F.col("band") * width + 1, F.lit(width))).alias("bucket")
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    candidates = _deal_out(bands.join(shared, "bucket"), "bucket", "rows").select("id", "cell")
    compared = _by_cell(candidates.join(first.select("id", "sketch"), "id"))
    groups = connected_components(compared.mapInArrow(_candidate_links, "a bigint, b bigint"))

    sizes = groups.groupBy("component").agg(F.count("*").alias("rows"))
    members = (
        groups.withColumnRenamed("node", "id").join(sizes, "component").join(first.select("id", "copies"), "id")
    )
    held = texts.join(members.hint("shuffle_hash"), "id").withColumn("grams", _gram_bytes(F.col("text"))).drop("text")
    cells = _by_cell(_deal_out(held, "component", "rows").select("cell", "id", "block", "same", "copies", "grams"))
    verified = stage(cells.mapInArrow(_verified_links, "id bigint, links bigint, root bigint"), "links")

    classes = connected_components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    per_text = (
        first.join(links, "id", "left")
        .join(classes.withColumnRenamed("node", "id"), "id", "left")
        .select(
            *same,
            F.coalesce("component", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    return sketches.join(per_text, same, "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )
