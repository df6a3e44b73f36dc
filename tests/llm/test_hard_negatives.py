import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import hard_negatives, jobs
from claimsieve.llm.cover_tree import CoverTree

ODD = [(9_001, None, 1), (9_002, [None] * 6, 1), (9_003, [], 1), (9_004, [1, 2], 1), (None, [1] * 6, 1), (9_005, [1] * 6, None),
       (9_006, [2**40] * 6, 1)]


def expected(rows, is_anchor):
    ids, labels = np.array([r[0] for r in rows]), [r[2] for r in rows]
    x = np.array([r[1] for r in rows])
    found = set()
    for k in [k for k, i in enumerate(ids) if is_anchor(i)]:
        scores = x @ x[k]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[k] and ids[j] != ids[k]][:5]:
            low, high = 30 * scores[p], 90 * scores[p]
            window = [j for j in order if labels[j] != labels[k] and low <= 100 * scores[j] <= high][:10]
            found |= {(int(ids[k]), int(ids[p]), r, int(ids[j]), int(scores[p]), int(scores[j])) for r, j in enumerate(window, 1)}
    return found


def clustered(seed, count):
    """Vectors around a few centres and of different lengths; a third are equal to one another."""
    rng = np.random.default_rng(seed)
    centres, common = rng.normal(size=(12, 6)) * 60, rng.integers(-60, 60, 6).tolist()
    for i in range(count):
        vector = centres[i % 12] * rng.uniform(0.2, 1.5) + rng.normal(size=6) * 8
        yield i, common if i % 3 == 0 else np.floor(vector).astype(int).tolist(), int(rng.integers(4))


@pytest.mark.parametrize("cell_rows", [8_192, 60])
def test_negatives_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "FIRST_CELLS", 2)
    rows = list(clustered(1, 1_500))
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<long>, label int").withColumn("score", F.lit(0))
    found = hard_negatives.mine(df, df.where("vec_id % 50 in (0, 7) or vec_id > 9000")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 50 in (0, 7))


def test_text_labels_and_small_tables(spark):
    rows = [(1, [10], "a"), (2, [9], "a"), (3, [8], "b"), (4, [0], "c"), (5, [3], "c")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, label string")
    found = hard_negatives.mine(df, df.where("vec_id = 1").union(df.where("vec_id = 1")))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 1, 3, 90, 80), (1, 2, 2, 5, 90, 30)}
    assert hard_negatives.mine(df.limit(0), df.limit(0)).count() == 0
    assert hard_negatives.mine(df.where("label = 'a'"), df.where("label = 'a'")).count() == 0


def test_a_search_skips_nodes_outside_its_window():
    rows = np.array([v for _, v, _ in clustered(2, 6_000)])
    tree = CoverTree(rows)
    scored = []
    exact = tree.scores
    tree.scores = lambda query, part: scored.append(len(part)) or exact(query, part)
    scores = rows @ rows[1]
    high = int(np.sort(scores)[-100])
    ids = np.arange(len(rows))
    [(found, reached)] = tree.search(rows[1], np.array([high // 2]), np.array([high]), 10, ids, np.ones(len(rows), bool))
    order = [i for i in np.lexsort((ids, -scores)) if scores[i] <= high][:10]
    assert found.tolist() == order and reached.tolist() == scores[order].tolist()
    assert sum(scored) < len(rows) / 3


def test_stored_embeddings(spark, data_root):
    root = str(data_root / "sf0.001")
    rows = [(r.vec_id, np.floor(256 * np.array(r.embedding, float)).astype(int), (r.label + (r.vec_id % 7 == 0)) % 10)
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    found = jobs.embedding_hard_negatives(spark, root).collect()
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 100 == 0)
