"""Whitened components against numpy's eigenvectors."""

import numpy as np
import pytest

from harvestlake.llm import whitening


def factors():
    random = np.random.default_rng(0)
    for size in (1, 2, 3, 8, 30):
        plain = random.normal(size=(size, size))
        yield from (plain, np.round(plain), plain @ np.diag(10.0 ** random.integers(-8, 3, size)), np.ones((size, size)),
                    np.zeros((size, size)), np.diag(random.integers(0, 3, size)).astype(float), np.eye(size))


@pytest.mark.parametrize("rows", list(factors()))
def test_directions_are_eigenvectors(rows):
    directions, values = whitening.principal_components(np.linalg.qr(rows, "r"), 4)
    product, most = rows.T @ rows, min(4, len(rows))
    largest = max(values[0], 1e-9)
    assert np.allclose(values, np.linalg.eigvalsh(product)[::-1], atol=1e-11 * largest)
    assert np.allclose(directions.T @ directions, np.eye(most), atol=1e-11)
    assert np.allclose(product @ directions, directions * values[:most], atol=1e-11 * largest)


def test_whitened_vectors(spark):
    random = np.random.default_rng(1)
    vectors = np.round(random.normal(size=(300, 6)) @ random.normal(size=(6, 6)), 3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[0].tolist()) for i in range(300, 400)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("-inf")] * 6)]
    table = spark.createDataFrame([(*r, 1.5, 2) for r in rows + odd], "vec_id long, embedding array<double>, whitened double, x int").repartition(5)
    got = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    wanted = (x - sums / n) @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    assert got.vec_id.tolist() == np.repeat(np.arange(400), 4).tolist() and set(got.n) == {n}
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 4)), np.abs(wanted), atol=1e-9)
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 4).tolist()
    assert np.allclose(got.explained[:4], values[:1:-1] / values.sum()) and got.identity_error.max() < 1e-9


def test_vectors_without_variance_and_of_different_lengths(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in whitening.whiten(same).orderBy("component").collect()] == [
        (1, c, 1, 0, None, None, None) for c in (1, 1, 2, 2)]
    uneven = spark.createDataFrame([(1, [1.0]), (2, [0.0, 1.0]), (3, [])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.n) for r in whitening.whiten(uneven).collect()} == {(1, 3), (2, 3), (3, 3)}
    assert whitening.whiten(same.limit(0)).collect() == []


def test_many_partitions_and_wide_sums(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", 2)
    rows = spark.range(4000, numPartitions=40).selectExpr("id AS vec_id", "array(1e6 * sin(id), 1e6 * cos(3 * id), id % 7) AS embedding")
    got = whitening.whiten(rows)
    assert got.where("identity_error < 1e-9").count() == 12000
    assert got.where("deviation IS NULL").count() > 0
