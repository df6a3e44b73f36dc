import random
from collections import defaultdict

from claimsieve.llm import mixing


def expected_targets(sizes, weights=mixing.WEIGHTS, most=mixing.MAX_REPEATS):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, capped = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        live = [s for s in names if s not in capped]
        total = sum(weight[s] for s in live)
        target = {s: most * sizes[s] for s in capped} | {s: rest * weight[s] / total for s in live}
        over = {s for s in live if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        capped |= over


def corpus(rng):
    rows = [(i, "w " * rng.randrange(1, 200), "a" if i % 3 else f"s{i % 17}") for i in range(6_000)]
    return rows + [(7_000, "x y", None), (7_001, None, "a"), (7_002, "", None), (None, "n n", "b"), (7_003, "q", "tiny")]


def test_sources_meet_their_targets(spark):
    rows = corpus(random.Random(2))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.copy_counts(df).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
        longest[source] = max(longest[source], len((text or "").split()))
    target = expected_targets(sizes)
    for r in got:
        assert 0 <= r.copies <= mixing.MAX_REPEATS
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * max(1, r.target)
        taken[r.source] += r.copies * r.size
    for source in sizes:
        assert abs(taken[source] - target[source]) <= longest[source] + 1e-6


def test_reruns_and_other_partitions_agree_and_rows_repeat(spark):
    df = spark.createDataFrame(corpus(random.Random(3))[-1500:], "doc_id long, text string, source string")
    first = {tuple(r) for r in mixing.copy_counts(df).collect()}
    assert first == {tuple(r) for r in mixing.copy_counts(df.repartition(13)).collect()}
    mixed = mixing.mix(df)
    assert mixed.columns == df.columns
    assert mixed.count() == sum(r[-1] for r in first)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copy_counts(df).count() == 0
