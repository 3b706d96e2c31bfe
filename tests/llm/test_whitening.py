"""Whitening against a direct decomposition of the covariance, on made-up vectors."""

import numpy as np
import pytest

from tariffline.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _by_id(found):
    return {r["vec_id"]: r for r in found}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    made = rng.standard_normal((400, 40)) * np.linspace(2.0, 0.3, 40)
    made[100:230] = made[100]  # a third are copies of one vector
    return made.astype(np.float32)


def test_coordinates_match_a_direct_decomposition(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [None] * 40, None), (902, [float("nan")] * 40, None),
           (903, [float("inf")] + [0.0] * 39, None), (904, [], None), (905, [1.0], None), (906, [1e30] * 40, None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).drop("n").repartition(5), 8).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    rows = _by_id(found)
    assert sorted(rows) == list(range(n))
    got = np.array([rows[i]["whitened"] for i in range(n)])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [int(rows[i]["deviation"]) for i in range(n)] == np.square(n * x - sums).sum(axis=1).tolist()
    assert np.allclose(rows[0]["explained"], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["n"] == n


def test_vectors_that_hardly_vary(spark):
    flat = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<float>")
    assert {len(r["whitened"]) for r in whiten(flat).collect()} == {1}
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(int(r["deviation"]), r["whitened"]) for r in whiten(same).collect()] == [(0, [])] * 3
    assert whiten(flat.limit(0)).count() == 0


@pytest.mark.parametrize("spectrum", [
    np.linspace(1.2, 1.0, 200), np.r_[1e6, 1e3, np.linspace(1.2, 1.0, 198)], np.r_[np.linspace(9, 5, 20), np.zeros(180)]])
def test_components_of_flat_steep_and_short_spectra(spectrum):
    axes = np.linalg.qr(np.random.default_rng(1).standard_normal((200, 200)))[0]
    values, found = leading_components(lambda block: axes @ (spectrum[:, None] * (axes.T @ block)), 200, 6)
    assert np.allclose(values, spectrum[:6], rtol=1e-10)
    assert np.abs(np.abs((axes[:, :6] * found).sum(axis=0)) - 1).max() < 1e-9
