import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimsieve.llm import jobs, simhash


def plain_print(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Union of everything that differs in two bits or fewer, pair by pair."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, value in zip(ids, values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 2):
            a, b = sorted((find(i), find(ids[j])))
            root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "ONE two", "a b c", "É x y z\x85 w\x1cv A B", "A b C d " * 40])
def test_fingerprints(text, monkeypatch):
    monkeypatch.setattr(simhash, "TEXT_BYTES", 7)
    data = None if text is None else text.encode()
    assert simhash.fingerprint_of(data) % 2**64 == plain_print(text)


def near(rng, value, bits):
    for bit in rng.choice(64, bits, replace=False):
        value ^= 1 << int(bit)
    return value


@pytest.mark.parametrize("pair_rows", [65_536, 50])
def test_the_trie_join_loses_no_link(spark, monkeypatch, pair_rows):
    """Scattered fingerprints, chains of near ones, and a third of all within few bits of one."""
    rng = np.random.default_rng(3)
    prints = [int(rng.integers(2**63)) * 2 for _ in range(300)]
    prints += [near(rng, p, k) for p in prints[:200] for k in (1, 2, 3)]
    crowd = int(rng.integers(2**63))
    prints += [near(rng, crowd, int(rng.integers(0, 5))) for _ in range(450)] + [0, 1, 2**64 - 1, 2**64 - 2]
    ids = rng.permutation(len(prints)).tolist()
    monkeypatch.setattr(simhash, "PAIR_ROWS", pair_rows)
    monkeypatch.setattr(simhash, "HELD_PAIRS", 1_000)
    monkeypatch.setattr(simhash, "fingerprint", lambda text: text.cast("bigint"))
    signed = [(i, str(p - 2**64 if p >= 2**63 else p)) for i, p in zip(ids, prints)]
    docs = spark.createDataFrame(signed, "doc_id long, text string")
    found = {r.id: r.component for r in simhash.near_copies(docs).collect()}
    assert found == plain_components(dict(zip(ids, prints)))


def test_odd_tables(spark):
    rows = [(5, None), (3, " "), (None, "one two three"), (9, "One two THREE"), (9, "one two three"), (7, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit(1), "print": F.lit(2)})
    found = sorted(((r.id, r.component) for r in simhash.near_copies(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (None, 9), (9, 9), (9, 9), (7, 7)], key=str)
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_stored_documents(spark, data_root):
    root = str(data_root / "sf0.001")
    prints = {r.doc_id: plain_print(r.text) for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    component = plain_components(prints)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_copies(spark, root).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
