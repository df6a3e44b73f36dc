import numpy as np
import pytest

from claimsieve.llm import jobs, whitening
from claimsieve.llm.spectrum import Spectrum, leading

RNG = np.random.default_rng(11)


def rotated(values):
    turn = np.linalg.qr(RNG.normal(size=(len(values), len(values))))[0]
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(RNG.normal(size=(400, 30)).T) * 1e6,
        np.eye(9),
        np.diag([5.0, 5, 5, 5, 1, 1, 0, 0]),
        rotated(np.r_[5, 5 + 1e-10, 5 - 1e-10, np.ones(20)]),
        rotated(np.logspace(0, -12, 20)),
        np.array([[3.0]]),
    ],
)
def test_leading_components_match_a_full_solution(matrix):
    values, vectors = leading(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(values)]
    np.testing.assert_allclose(values, expected, atol=1e-13 * expected[0])
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * expected[0])


def test_counts_tell_how_many_eigenvalues_lie_above():
    spectrum = Spectrum(rotated([4.0, 3, 3, 1, -2]))
    assert [spectrum.above(s) for s in (5, 3.5, 2, 0, -3)] == [0, 1, 3, 4, 5]


def test_no_variance_has_no_components():
    assert len(leading(np.zeros((3, 3)), 8)[0]) == 0


def check_against_numpy(found, rows, most):
    x = np.array([v for _, v in rows], object)
    count, sums = len(x), x.sum(0)
    rest = (count * x - sums).astype(float) / count
    covariance = rest.T @ rest / count
    values, vectors = (a[..., ::-1][..., :most] for a in np.linalg.eigh(covariance))
    expected = {i: v for (i, _), v in zip(rows, rest @ vectors / np.sqrt(values))}
    deviations = dict(zip((i for i, _ in rows), ((count * x - sums) ** 2).sum(1)))
    assert len(found) == count * most
    signs = {}
    for r in found:
        want = expected[r.vec_id][r.component - 1]
        if abs(want) > 0.1:
            assert signs.setdefault(r.component, np.sign(want * r.whitened)) == np.sign(want * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-7)
        assert r.deviation == (deviations[r.vec_id] if deviations[r.vec_id] < 2**63 else None) and r.n == count
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-6)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-6


@pytest.mark.parametrize("offset,spread", [(100_000, 100), (2**29, 2**28), (0, 3)])
def test_whitened_rows_match_numpy(spark, offset, spread):
    rows = [(i, (offset + RNG.integers(-spread, spread, 6) * [5, 4, 3, 2, 1, 1] // 5).tolist()) for i in range(700)]
    odd = [(9_001, None), (9_002, []), (9_003, [None] * 6), (9_004, [2**40] * 6), (9_005, [1, 2])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").selectExpr("*", "'x' as whitened")
    check_against_numpy(whitening.whiten(df.repartition(5), 3).collect(), rows, 3)


def test_tables_without_variance(spark):
    df = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "vec_id long, embedding array<long>")
    for table in (df, df.limit(0), df.limit(1)):
        assert whitening.whiten(table).collect() == []
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2]), (None, [4, 4])], "vec_id long, embedding array<long>")
    assert {(r.vec_id, round(abs(r.whitened), 6)) for r in whitening.whiten(line).collect()} == {
        (1, 1.224745), (2, 0.0), (None, 1.224745)}


def test_whitening_of_the_stored_embeddings(spark, data_root):
    root = str(data_root / "sf0.001")
    rows = [(r.vec_id, [int(np.floor(1024 * x)) + 100_000 for x in r.embedding])
            for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    check_against_numpy(jobs.whitened_embeddings(spark, root).collect(), rows, 8)
