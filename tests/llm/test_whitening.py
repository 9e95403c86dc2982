"""Spectra and whitened vectors against a plain eigendecomposition."""

import numpy as np
from ordercube.llm import whitening
from ordercube.llm.whitening import Spectrum


def check(spectrum, rows):
    scatter = np.cov(rows.T, bias=True) * len(rows)
    rebuilt = spectrum.vectors * spectrum.values @ spectrum.vectors.T
    assert np.allclose(rebuilt, scatter, atol=1e-9 * max(np.abs(scatter).max(), 1))
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(rows.shape[1]), atol=1e-10)


def test_updates_row_by_row():
    """Random rows, equal rows, rows in a plane and rows along the axes (equal eigenvalues)."""
    draw = np.random.default_rng(3)
    random, plane = draw.normal(size=(60, 7)), draw.normal(size=(40, 2)) @ draw.normal(size=(2, 7))
    axes = np.vstack([np.eye(7), -np.eye(7)] * 3)
    for rows in (random, random * 1e6 + 1e7, plane, axes, np.ones((9, 7)), np.vstack([axes, random, plane])):
        one = Spectrum.empty(7)
        for row in rows:
            one.absorb(1, row, np.zeros((0, 7)))
        check(one, rows)
        halves = Spectrum.empty(7), Spectrum.empty(7)
        for half, own in zip(halves, (rows[::2], rows[1::2])):
            half.absorb(len(own), own.mean(axis=0), np.linalg.qr(own - own.mean(axis=0), mode="r"))
        left, right = halves
        left.absorb(right.n, right.mean, np.sqrt(np.maximum(right.values, 0))[:, None] * right.vectors.T)
        check(left, rows)


def test_embeddings_against_one_decomposition(spark, tmp_path):
    """Rows with nulls, NaN, infinity or another length are left out; repeated rows count."""
    draw = np.random.default_rng(5)
    good = draw.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 0.5]
    odd = [None, [], [None] * 6, [1.0] * 5 + [float("nan")], [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, 0) for i, v in enumerate(good.tolist() + good[:50].tolist() + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    x = np.floor(1024 * np.vstack([good, good[:50]]).astype(np.float32).astype(float)) + 100000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    whitened = (x - x.mean(axis=0)) @ vectors[:, ::-1] / np.sqrt(values[::-1])

    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(got) == 450 * 6 and set(got["n"]) == {450} and got["identity_error"].max() < 1e-9
    for c, own in got.sort_values("vec_id").groupby("component"):
        column = own["whitened"].to_numpy()
        assert min(np.abs(column - s * whitened[:, c - 1]).max() for s in (1, -1)) < 1e-9
        assert np.allclose(own["explained"], values[::-1][c - 1] / values.sum(), rtol=1e-10)
        whole = x.astype(int)
        assert own["deviation"].tolist() == ((450 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_nothing_to_whiten(spark, tmp_path):
    kind = "vec_id long, embedding array<float>, label int"
    for name, rows in (("none", []), ("null", [(1, None, 2)]), ("equal", [(i, [0.3, 0.7], 1) for i in range(5)])):
        spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        found = whitening.whitened_embeddings(spark, f"{tmp_path}/{name}")
        assert found.count() == 0 and len(found.columns) == 7
