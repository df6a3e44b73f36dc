"""Near copies by SimHash: fingerprints that differ in few bits are linked.

A text's fingerprint has 64 bits. Each is set if it is set in over half the
hashes of the text's word shingles, repeats included.

Fingerprints are joined with one another by walking a binary trie over their
bits in pairs of nodes, from the top bit down. A pair adds up the bits in which
its nodes differ and is dropped once they exceed what a link may differ by. The
upper part of the walk is a table of node pairs in Spark: pairs that hold many
fingerprints are divided by their next bits, whatever share of all texts one
node may hold. Each pair left is small and walked to its end in one task, which
returns links enough to connect what belongs together, not every pair of it.

A pair of nodes that already differ in as many bits as a link may can hold only
links between fingerprints whose other bits are equal. There are many such
pairs, so they are not walked one by one: fingerprints are grouped once by those
other bits, and each group is walked over the bits above.

Texts with equal fingerprints are joined once. Texts that are null or have no
word have the fingerprint zero and are linked like any other. A row without an
id gets the component of its fingerprint, which it never names or extends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage
from claimsieve.operators.components import connected_components

BITS = 64
#: Bits in which linked fingerprints may differ.
MOST_BITS = 2
SHINGLE_WORDS = 3
#: Seed of the shingle hashes, the one that Spark's own xxhash64 uses.
SEED = 42
#: Fingerprints that are joined at a time, and bits by which larger node pairs are divided.
PAIR_ROWS = 8_192
STEP_BITS = 2
#: Levels at which spent node pairs are left to groups of equal other bits. No group has more than 2 to this power rows.
SHARED_BITS = 16
#: Node pairs held at a time while a task walks the trie, and bytes of a text that are read at a time.
HELD_PAIRS = 1_000_000
TEXT_BYTES = 1_000_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes) -> Iterator[list[bytes]]:
    """The text's shingles in lists of bounded size; words are what ASCII white space divides."""
    held: list[bytes] = []
    at, short = 0, True
    while at < len(text):
        cut = _SPACE.search(text, at + TEXT_BYTES)
        end = cut.start() if cut else len(text)
        words = held + text[at:end].lower().split()  # of bytes, only A to Z have a lower case
        at = end
        if len(words) >= SHINGLE_WORDS:
            short = False
            yield list(map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))))
            words = words[1 - SHINGLE_WORDS :]
        held = words
    if short and held:
        yield [b" ".join(held)]


def fingerprint_of(text: bytes | None) -> int:
    counts, total = np.zeros(BITS, np.int64), 0
    for shingles in _shingles(text or b""):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles))
        for at in range(0, len(hashes), 65_536):
            bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, BITS)
            counts += bits.sum(0, dtype=np.int64)
        total += len(shingles)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), signed=True)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text, its 64 bits as a long."""

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint_of(t.as_py()) for t in texts), pa.int64(), size=len(texts))

    return run(text.cast("binary"))


def _node_bounds(prints: np.ndarray) -> list[np.ndarray]:
    """For each level of a trie over sorted fingerprints, where its nodes start, and the end of the last."""
    differ = prints[1:] ^ prints[:-1]
    same_bits = np.zeros(len(differ), np.int64)  # leading bits that a fingerprint shares with the one before it
    for bits in (32, 16, 8, 4, 2, 1):
        same = differ >> np.uint64(BITS - bits) == 0
        same_bits += bits * same
        differ = np.where(same, differ << np.uint64(bits), differ)
    shared = np.concatenate(([-1], same_bits, [-1]))
    return [np.flatnonzero(shared < level) for level in range(BITS + 1)]


def _links(
    prints: np.ndarray, bounds: list[np.ndarray], level: int, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of linked fingerprints among sorted different ones, by a walk from node pairs at ``level``.

    ``bounds`` are those of :func:`_node_bounds`. A node is named by the place of its first fingerprint.
    """
    above = np.bitwise_count((prints[left] ^ prints[right]) >> np.uint64(BITS - level)) if level else np.zeros(len(left))
    held = [(level, left, right, above.astype(np.int8))]
    while held:
        level, left, right, differ = held.pop()
        if len(left) > HELD_PAIRS:
            half = len(left) // 2
            held += [(level, left[:half], right[:half], differ[:half]), (level, left[half:], right[half:], differ[half:])]
            continue
        ends = bounds[level]
        single = (ends[np.searchsorted(ends, left) + 1] == left + 1) & (ends[np.searchsorted(ends, right) + 1] == right + 1)
        if single.any():
            a, b = left[single], right[single]
            near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= MOST_BITS)
            yield a[near], b[near]
            left, right, differ = left[~single], right[~single], differ[~single]
        if not len(left):
            continue
        # The children of a node: it starts where the node does, and perhaps again inside it.
        below = bounds[level + 1]
        sides = []
        for nodes in (left, right):
            second = below[np.searchsorted(below, nodes) + 1]
            has_second = second < ends[np.searchsorted(ends, nodes) + 1]
            sides.append([(nodes, np.ones(len(nodes), bool)), (second, has_second)])
        bit = np.uint64(BITS - 1 - level)
        found = []
        for i, (a, has_a) in enumerate(sides[0]):
            for j, (b, has_b) in enumerate(sides[1]):
                # A node with itself has only one pair of different children.
                kept = has_a & has_b & ((left != right) | (i <= j))
                a_kept, b_kept = a[kept], b[kept]
                errors = differ[kept] + ((prints[a_kept] ^ prints[b_kept]) >> bit & np.uint64(1)).astype(np.int8)
                near = errors <= MOST_BITS
                found.append((a_kept[near], b_kept[near], errors[near]))
        held.append((level + 1, *(np.concatenate(parts) for parts in zip(*found))))


def _connect(names: np.ndarray, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each place the smallest name it is connected to by the links."""
    order = np.argsort(names)
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    root = np.arange(len(names))
    for a, b in links:
        a, b = rank[a], rank[b]
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while True:
                above = root[root]
                if np.array_equal(above, root):
                    break
                root = above
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    return names[order[root[rank]]]


def _joined(rows: pa.Table, level: int, same: bool) -> pa.Table:
    """Links enough to connect the fingerprints of a table (``print, id``): ``a, b``.

    Nodes at ``level`` are walked each with itself, or where they are not the ``same``, the only two with one another.
    """
    order = np.argsort(rows["print"].to_numpy().view(np.uint64))
    prints, names = rows["print"].to_numpy().view(np.uint64)[order], rows["id"].to_numpy()[order]
    bounds = _node_bounds(prints)
    starts, ends = bounds[level][:-1], bounds[level][1:]
    several = starts[ends - starts > 1]
    left, right = (several, several) if same else (starts[:1], starts[1:])
    roots = _connect(names, _links(prints, bounds, level, left, right))
    linked = roots != names
    return pa.table({"a": names[linked], "b": roots[linked]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _join_pair(rows: pa.Table) -> pa.Table:
    return _joined(rows, rows["level"][0].as_py(), rows["left"][0] == rows["right"][0])


def _links_of_equal_rests(prints: DataFrame, level: int) -> DataFrame:
    """Links between fingerprints that differ in their first ``level`` bits only: ``a, b``."""
    rest = F.shiftleft("print", level)
    turned = prints.select((rest.bitwiseOR(_node(F.lit(level)))).alias("print"), "id", F.xxhash64(rest).alias("part"))
    parts = prints.count() // PAIR_ROWS + 1

    def join(rows: pa.Table) -> pa.Table:
        return _joined(rows, BITS - level, same=True)

    return turned.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("part").applyInArrow(join, "a bigint, b bigint")


def _node(level: Column) -> Column:
    """The first ``level`` bits of a fingerprint."""
    return F.when(level == 0, F.lit(0)).otherwise(F.call_function("shiftrightunsigned", F.col("print"), F.lit(BITS) - level))


def _node_pairs(prints: DataFrame) -> tuple[DataFrame, list[int]]:
    """Pairs of trie nodes (``level, left, right``), each of a bounded size, and their levels.

    They hold all links but some between fingerprints that differ in no bit below the last level or ``SHARED_BITS``.
    """
    pairs = prints.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("left"), F.lit(0).cast("bigint").alias("right"))
    same = F.col("left") == F.col("right")
    ended, levels = [], []
    for level in range(0, BITS + 1, STEP_BITS):
        sizes = prints.groupBy(_node(F.lit(level)).alias("left")).agg(F.count("*").alias("left_rows"))
        sized = pairs.join(sizes, "left").join(sizes.toDF("right", "right_rows"), "right")
        rows = F.when(same, F.col("left_rows")).otherwise(F.col("left_rows") + F.col("right_rows"))
        small = (rows <= PAIR_ROWS) | F.lit(level == BITS)
        sized = stage(sized.select(F.lit(level).alias("level"), "left", "right", small.alias("small")), "node-pairs")
        ended.append(sized.where("small").drop("small"))
        levels.append(level)
        pairs = sized.where("not small")
        if pairs.isEmpty():
            break
        below = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(2**STEP_BITS - 1).cast("bigint")))
        pairs = pairs.select("left", "right", same.alias("same"))
        for side in ("left", "right"):
            child = F.shiftleft(side, STEP_BITS).bitwiseOR(F.col("below"))
            pairs = pairs.withColumn("below", below).withColumn(side, child)
        most = MOST_BITS - 1 if level + STEP_BITS <= SHARED_BITS else MOST_BITS
        near = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= most
        pairs = pairs.where(near & (~F.col("same") | (F.col("left") <= F.col("right"))))
        pairs = pairs.select("left", "right")
    return reduce(DataFrame.unionByName, ended), levels


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, print, component`` for every row: its fingerprint, and the smallest id connected to it by links."""
    prints = stage(docs.select(F.col(id_col).cast("bigint").alias("id"), fingerprint(F.col(text_col)).alias("print")), "prints")
    first = stage(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-prints")
    joined = first.where("id is not null")
    pairs, levels = _node_pairs(joined)
    nodes = pairs.select("level", F.explode(F.array_distinct(F.array("left", "right"))).alias("node"), "left", "right")
    walked = F.explode(F.array(*map(F.lit, levels)))
    dealt = joined.withColumn("level", walked).withColumn("node", _node(F.col("level")))
    links = (
        dealt.join(nodes, ["level", "node"])
        .select("level", "left", "right", "print", "id")
        .groupBy("level", "left", "right")
        .applyInArrow(_join_pair, "a bigint, b bigint")
    )
    if levels[-1]:
        links = links.unionByName(_links_of_equal_rests(joined, min(levels[-1], SHARED_BITS)))
    components = connected_components(links).withColumnRenamed("node", "id")
    named = first.join(components, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "print", "left").select("id", "print", "component")
