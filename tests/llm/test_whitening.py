"""Whitening against numpy's eigenvectors, on small invented vectors."""

import numpy as np
import pytest

from tidemark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def fitted(spark, scratch, vectors):
    rows = whitening.on_grid(table(spark, vectors), "embedding", "vec_id")
    rows.select("steps").distinct().write.parquet(f"{scratch}/fit")
    return rows, whitening.fit_whitening(spark.read.parquet(f"{scratch}/fit")), spark.read.parquet(f"{scratch}/fit")


def test_whitened_vectors(spark, scratch):
    """Scales from 1 to 1000, a dimension that depends on others, one without variance, and a vector held many times."""
    chosen = np.random.default_rng(1)
    vectors = chosen.normal(size=(400, 6)) * [1000, 100, 30, 10, 3, 1]
    vectors = np.column_stack([vectors, vectors[:, 0] - vectors[:, 1], np.full(400, 7.5)]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 300, axis=0)])
    rows, model, fit = fitted(spark, scratch, vectors.tolist())
    steps = np.floor(vectors.astype(float) * whitening.STEPS)
    different = np.unique(steps, axis=0)
    count, sums = len(different), different.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    wanted = (steps - sums / count) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = {row.vec_id: row for row in whitening.whiten(rows, model, "vec_id").collect()}
    got = np.array([found[i].whitened for i in range(len(vectors))])
    assert model.count == 400 and np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-9)
    assert [int(found[i].deviation) for i in range(5)] == [sum(int(d) ** 2 for d in count * row - sums) for row in steps[:5]]
    assert whitening.identity_error(fit, model) < 1e-9
    assert np.allclose(model.variances / model.total_variance, variances[::-1][:4] / variances.sum())


def test_large_entries_stay_exact():
    vectors = np.array([[1 << 51, -(1 << 51)], [3, 4]], dtype=np.int64)
    rows = whitening.spread(vectors, 1 << 30, np.array([5, 6], dtype=object))
    assert whitening.squared_lengths(rows)[0] == ((1 << 81) - 5) ** 2 + ((1 << 81) + 6) ** 2


def test_unusable_vectors_are_left_out(spark, scratch):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1, None], [nan, 1], [inf, 1], [1e30, 1], [1, 2, 3], [0, 1], [1, 1], [4, 0], [4, 0]]
    rows, model, _ = fitted(spark, scratch, vectors)
    assert sorted(row.vec_id for row in whitening.whiten(rows, model, "vec_id").collect()) == [7, 8, 9, 10]
    assert model.count == 3 and len(model.variances) == 2


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2]], [[1, 2]] * 5])
def test_nothing_to_fit(spark, scratch, vectors):
    assert fitted(spark, scratch, vectors)[1] is None


def test_report(spark, sf0001):
    found = whitening.whitening_report(spark, sf0001).toPandas()
    assert set(found.component) == {1, 2, 3, 4} and found.identity_error.iloc[0] < 1e-9
    assert found.explained.is_monotonic_decreasing or found.groupby("component").explained.first().is_monotonic_decreasing
