"""The runnable jobs over stored tables, against the libraries and plain computations."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from claimsieve.llm import jobs


@pytest.fixture(scope="module")
def root(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def sha256(value):
    return hashlib.sha256(value if isinstance(value, bytes) else value.encode()).hexdigest()


def split_pattern():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), encoding="utf-8") as readme:
        return re.search('PATTERN = r"""(.*)"""', readme.read())[1]


def test_token_ids(spark, root, texts):
    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=split_pattern(), mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: tuple(r)[1:4] for r in jobs.bpe_round_trip(spark, root).collect()}
    ids = {i: plain.encode_ordinary(t) for i, t in texts.items()}
    assert found == {i: (len(ids[i]), sha256(" ".join(map(str, ids[i]))), sha256(t)) for i, t in texts.items()}


def test_token_counts(spark, root, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.no_truncation()
    count = {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    found = {r.doc_id: tuple(r)[1:4] for r in jobs.document_token_counts(spark, root).collect()}
    assert found == {i: (len(t.encode()), count[i], count[i] > 1024) for i, t in texts.items()}


def test_secrets(spark, root, texts):
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    kinds = [("assign", assign, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 16), ("hex", re.compile("[0-9a-f]+"), 32)]
    for r in jobs.document_secrets(spark, root).collect():
        spans = []
        for order, (kind, pattern, least) in enumerate(kinds):
            for m in pattern.finditer(texts[r.doc_id]):
                if len(m[1] if kind == "assign" else m[0]) >= least:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        counts = [sum(s[1] == k for s in spans) for k in range(3)]
        assert [r.n_assign, r.n_access, r.n_hex] == counts
        assert r.base_sha256 == sha256(",".join(s[2] for s in sorted(spans)))


def test_languages(spark, root):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = jobs.document_languages(spark, root).collect()
    held = [r for r in found if r.held_out and labels[r.doc_id]]
    assert len(found) == len(labels) and sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_source_mix(spark, root, texts):
    found = jobs.source_mix(spark, root).collect()
    taken = defaultdict(int)
    for r in found:
        assert r.size == len(re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id])) and r.taken <= 3 * r.size
        taken[r.source, r.target] += r.taken
    assert len(found) == len(texts)
    for (_, target), words in taken.items():
        assert words == pytest.approx(target, abs=max(r.size for r in found))


def embeddings(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


def test_top_scores(spark, root):
    ids, x = embeddings(spark, root)
    x = np.floor(256 * x).astype(int)
    want = set()
    for k in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[k]
        order = [i for i in np.lexsort((ids, -scores)) if i != k][:5]
        want |= {(int(ids[k]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in jobs.embedding_top_scores(spark, root).collect()} == want


def test_neighbours(spark, root):
    ids, x = embeddings(spark, root)
    found = jobs.embedding_neighbours(spark, root).collect()
    want = set()
    for k in np.flatnonzero(ids % 20 == 0):
        order = [i for i in np.lexsort((ids, -(x @ x[k]))) if i != k][:20]
        want |= {(int(ids[k]), int(ids[i])) for i in order}
    assert len(found) == len(want) and len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_similar_documents(spark, root, texts):
    def grams(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: grams(t) for i, t in texts.items()}
    links = defaultdict(set)
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b]) > 0:
                links[a].add(b)
    group = {r.doc_id: r.class_id for r in jobs.similar_documents(spark, root).collect()}
    pairs = [(a, b) for a in links for b in links[a]]
    assert pairs and sum(group[a] == group[b] for a, b in pairs) >= 0.95 * len(pairs)
    assert all(group[i] <= i for i in group)
