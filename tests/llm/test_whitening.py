"""Incremental spectra against direct decompositions, and whitened vectors against their definition."""

from __future__ import annotations

import numpy as np
import pytest

from retailpulse.llm import whitening
from retailpulse.llm.whitening import identity_error, usable_vectors, whiten, whitened_embeddings, with_direction, with_rows


def check(values: np.ndarray, vectors: np.ndarray, scatter: np.ndarray, error: float = 1e-12) -> None:
    size = max(np.abs(scatter).max(), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(scatter)).max() < error * size
    assert np.abs(vectors.T @ vectors - np.eye(len(scatter))).max() < 1e-12
    assert np.abs(scatter @ vectors - vectors * values).max() < error * size


@pytest.mark.parametrize("kind", ["plain", "equal eigenvalues", "no part in some", "tiny", "the same again", "zero"])
def test_one_more_direction(kind):
    draw = np.random.default_rng(2)
    basis = np.linalg.qr(draw.normal(size=(9, 9)))[0]
    values = np.sort(draw.random(9)) * 5
    if kind == "equal eigenvalues":
        values[2:6] = values[3]
        values[7:] = values[8]
    direction = basis @ draw.normal(size=9)
    if kind == "no part in some":
        direction = basis[:, 1] * 2 + basis[:, 7]
    elif kind == "tiny":
        direction *= 1e-7
    elif kind == "zero":
        direction *= 0
    scatter = basis * values @ basis.T
    for _ in range(5 if kind == "the same again" else 1):
        values, basis = with_direction(values, basis, direction)
        scatter = scatter + np.outer(direction, direction)
        check(values, basis, scatter)


def test_vectors_taken_in_one_by_one_and_in_combined_parts():
    draw = np.random.default_rng(4)
    rows = np.floor(draw.normal(size=(60, 7)) * 20) + 1_000_000
    rows[:, 4] = rows[:, 2]
    single = None
    for row in rows:
        single = with_rows(single, 1, row, np.zeros((0, 7)))
    centred = rows - rows.mean(0)
    check(single.values, single.vectors, centred.T @ centred, 1e-10)  # means near 1e6 are rounded
    assert single.n == 60 and np.abs(single.mean - rows.mean(0)).max() < 1e-8


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    draw = np.random.default_rng(6)
    return (draw.normal(size=(700, 10)) * np.linspace(0.2, 4, 10)) @ draw.normal(size=(10, 10)) + 50


def test_whitened_vectors_are_uncorrelated_and_match_a_direct_decomposition(spark, vectors, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK", 64)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    data = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(7)
    found, spectrum = whiten(data, 4)
    result = {r.vec_id: r.whitened for r in found.collect()}
    own = np.array([result[i] for i in range(len(vectors))])
    centred = vectors - vectors.mean(0)
    values, basis = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = centred @ basis[:, :-5:-1] / np.sqrt(values[:-5:-1])
    signs = np.sign((own * expected).sum(0))
    assert np.abs(own - expected * signs).max() < 1e-9
    assert np.abs(spectrum.values / len(vectors) - values).max() < 1e-10 * values.max()
    assert identity_error(found) < 1e-10


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], "a"), (2, [3.0, 5.0], "b"), (3, [0.0, 1.0], "c"), (3, [0.0, 1.0], "c"), (4, None, "d")]
    rows += [(5, [1.0, None], "e"), (6, [nan, 1.0], "f"), (7, [1.0, -inf], "g"), (8, [1.0], "h"), (9, [], "i"), (None, [2.0, 2.0], "j")]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    usable = usable_vectors(data)
    assert sorted((r.vec_id or 0) for r in usable.collect()) == [0, 1, 2, 3, 3]
    found, _ = whiten(usable)
    assert found.count() == 5 and identity_error(found) < 1e-10
    for few in (data.limit(0), data.where("vec_id = 1"), data.where("vec_id = 3")):
        found, _ = whiten(usable_vectors(few))
        assert all(len(r.whitened) == 0 for r in found.collect()) and identity_error(found) == 0


def test_embeddings_table(spark, sf_tiny):
    found = whitened_embeddings(spark, sf_tiny).toPandas()
    table = spark.read.parquet(f"{sf_tiny}/embeddings.parquet").orderBy("vec_id").toPandas()
    x = np.floor(64 * np.stack(table.embedding).astype(float)).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(0)
    away = dict(zip(table.vec_id, ((n * x - s) ** 2).sum(1)))
    assert len(found) == n * 32 and (found.n == n).all()
    assert (found.deviation == found.vec_id.map(away)).all()
    centred = x - s / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    own = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ basis[:, :-33:-1] / np.sqrt(values[:-33:-1])
    assert np.abs(own * np.sign((own * expected).sum(0)) - expected).max() < 1e-8
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.abs(explained - values[:-33:-1] / values.sum()).max() < 1e-12
    assert (found.identity_error < 1e-10).all()
