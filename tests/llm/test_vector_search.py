import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import neighbours, top_scores, vectors

ODD = [(9_001, None), (9_002, [0.0] * 12), (9_003, [float("nan")] * 12), (9_004, [float("inf")] * 12), (9_005, []),
       (9_006, [1.0] * 5), (None, [1.0] * 12), (9_007, [None] * 12)]


def rows_with_a_crowd(seed, count=3_000):
    """Random vectors, a third of them equal to one another."""
    rng = np.random.default_rng(seed)
    common = rng.normal(size=12)
    return [(i, (common if i % 3 == 0 else rng.normal(size=12) * rng.uniform(0.5, 2)).round(3).tolist()) for i in range(count)]


def expected(rows, queries, most, exact=float):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows])
    result = {}
    for i, q in queries:
        scores = np.zeros(len(x))
        for k in range(x.shape[1]):
            scores += q[k] * x[:, k]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:most]
        result[i] = [(int(ids[j]), exact(scores[j])) for j in order]
    return result


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_neighbours_are_found_with_exact_scores_and_ties_by_id(spark):
    rows = rows_with_a_crowd(1)
    df = spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    asked = [r for r in rows if r[0] % 60 in (0, 7)]
    got = by_query(neighbours.nearest(df, df.where("vec_id % 60 in (0, 7)")))
    want = expected(rows, asked, neighbours.NEIGHBOURS)
    assert got.keys() == want.keys()
    hits = sum(len(set(got[i]) & set(want[i])) for i in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_a_few_long_vectors_hide_no_others(spark):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=12) * (1_000 if i % 1_000 == 1 else 1)).tolist()) for i in range(6_000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(neighbours.nearest(df, df.where("vec_id % 60 = 0")))
    want = expected(rows, [r for r in rows if r[0] % 60 == 0], neighbours.NEIGHBOURS)
    assert {i: len(found) for i, found in got.items()} == dict.fromkeys(want, neighbours.NEIGHBOURS)
    assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.9 * sum(map(len, want.values()))


def test_every_query_finds_enough_rows(spark):
    rng = np.random.default_rng(6)
    common = rng.normal(size=12).tolist()
    rows = [(i, common) for i in range(3_000)]
    asked = [(10_000 + i, rng.normal(size=12).tolist()) for i in range(40)]
    few, many, queries = (spark.createDataFrame(r, "vec_id long, embedding array<double>") for r in (asked[:15], rows, asked))
    assert by_query(neighbours.nearest(few, few)) == expected(asked[:15], asked[:15], neighbours.NEIGHBOURS)
    assert by_query(neighbours.nearest(many, queries)) == expected(rows, asked, neighbours.NEIGHBOURS)


def test_fewer_rows_than_wanted(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<float>")
    got = by_query(neighbours.nearest(df, df))
    assert [i for i, _ in got[0]] == [2, 1] or [i for i, _ in got[0]] == [1, 2]
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", [1, 50, 10**6])
def test_top_scores_are_exact(spark, scale):
    rows = [(i, [round(x * scale) for x in v]) for i, v in rows_with_a_crowd(2, 5_000)]
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows] + ODD[:1] + ODD[2:], "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 100 = 3 or vec_id % 600 = 0")
    asked = [r for r in rows if r[0] % 100 == 3 or r[0] % 600 == 0]
    assert by_query(top_scores.highest(df, queries, 5)) == expected(rows, asked, 5, int)


def test_top_scores_of_small_tables(spark):
    df = spark.createDataFrame([(0, [3]), (1, [3]), (2, [-4])], "vec_id long, embedding array<int>")
    assert by_query(top_scores.highest(df, df, 5)) == {0: [(1, 9), (2, -12)], 1: [(0, 9), (2, -12)], 2: [(0, -12), (1, -12)]}
    assert top_scores.highest(df.limit(0), df.limit(0), 5).count() == 0


def test_best_rows_breaks_ties_by_id():
    row, column = vectors.best_rows(np.array([[1.0, 5.0, 5.0, 5.0, -np.inf]]), np.array([1, 9, 3, 4, 0]), 2)
    assert row.tolist() == [0, 0] and column.tolist() == [2, 3]


def test_hashed_neighbours_of_random_vectors(spark, monkeypatch):
    """Random unit vectors of 64 components: recall holds while the share of buckets that a query looks into falls."""
    shares = []
    buckets = neighbours._buckets

    def noted(vector, longest, parts, most):
        shares.append(most / neighbours.AXES**parts)
        return buckets(vector, longest, parts, most)

    monkeypatch.setattr(neighbours, "_buckets", noted)
    used = []
    for count in (500, 8_000):
        x = np.random.default_rng(count).normal(size=(count, 64))
        rows = list(enumerate((x / np.linalg.norm(x, axis=1)[:, None]).tolist()))
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        got = by_query(neighbours.nearest(df, df.where("vec_id % 40 = 0").unionAll(df.where("vec_id = 40"))))
        want = expected(rows, rows[::40], neighbours.NEIGHBOURS)
        assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.9 * sum(map(len, want.values()))
        used.append(shares[-1])
    assert used[1] < 0.8 * used[0]


def test_keys_of_several_axes(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_key_parts", lambda rows: 2)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.1).tolist()) for i in range(3_000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = by_query(neighbours.nearest(df, df.where("vec_id % 60 = 7")))
    want = expected(rows, rows[7::60], neighbours.NEIGHBOURS)
    assert sum(len(set(got[i]) & set(want[i])) for i in want) >= 0.9 * sum(map(len, want.values()))
    keys = neighbours.nearest_keys(np.array([v for _, v in rows[:5]]), 3, 2, 64)
    assert all(len(set(k)) == 64 and max(k) < neighbours.AXES**2 for k in keys.tolist())
