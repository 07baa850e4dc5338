"""Whitening of embeddings with an incremental eigendecomposition.

The spectrum of the vectors' scatter (its eigenvalues and eigenvectors) is kept up to date as vectors
come in.  Each change adds one centred direction: the new eigenvalues are the roots of a secular
equation, and the new eigenvectors follow from them.  Directions that cannot change an eigenvalue,
and equal eigenvalues, are set apart first (deflation).

1. Every partition takes its vectors in blocks.  A block is reduced to as many rows as it has
   dimensions, with the same scatter, and each row is one change.
2. Spectra are combined in two rounds: each eigenvector of one, scaled, is a change to the other, and
   so is the distance between their means.
3. One more pass measures all vectors' exact covariance in the basis found and turns the basis to its
   eigenvectors (Rayleigh-Ritz), which removes what rounding has added up.

Whitened vectors are centred, projected on the components with the largest variance and divided by
their standard deviation.

Edge cases: vectors that are NULL, or hold a NULL or non-finite entry, take no part, and neither do
those of another length than most (the shorter one on ties); components without variance are left
out, so fewer than asked for may be returned, and none for a single vector or equal ones; repeated rows
count as often as they occur; an empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored
from retailpulse.llm.sums import PARTS_SCHEMA, parts_of, salts_for, total

COMPONENTS = 32
#: variances below this share of the largest are rounding, not variance
_LEAST = 1e-11
_BLOCK = 4096


class Spectrum(NamedTuple):
    """``n`` vectors with their ``mean``, and the eigenvalues (ascending) and eigenvectors (columns) of the
    sum of their centred outer products."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - x)) = 0.

    Poles ascend and differ, weights are positive, and each pole is followed by one root.  Every root is
    kept as its distance to the nearer pole, so that no digits are lost where they almost meet.
    """
    k = len(poles)
    room = weights.sum()
    ends = np.append(poles[1:], poles[-1] + 2 * room)
    gap = ends - poles
    middle = poles + gap / 2
    right = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(0) < 0
    right[-1] = False
    origin = np.arange(k) + right
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
    distances = poles[:, None] - poles[origin]
    before = np.arange(k)[:, None] <= np.arange(k)
    to_first = np.where(right, -gap, 0.0)
    x = (low + high) / 2
    for _ in range(80):
        apart = distances - x
        terms = weights[:, None] / apart
        slopes = terms / apart
        value = 1 + terms.sum(0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # both sides' poles are stood for by one each, which has the same value and slope here
        one, two = to_first - x, to_first + gap - x
        first = (slopes * before).sum(0)
        second = slopes.sum(0) - first
        c = value - first * one - second * two
        a = (one + two) * value - one * two * (first + second)
        b = one * two * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = one[-1] + first[-1] * one[-1] ** 2 / (value[-1] - first[-1] * one[-1])
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - x) <= 4e-15 * np.abs(x)
        x = new
        if done.all():
            break
    return distances - x


def with_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues and eigenvectors after adding the outer product of ``direction`` with itself."""
    z = direction @ vectors
    size = max(abs(values[-1]), z @ z)
    if size == 0:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # deflation: of equal eigenvalues, only one meets the new direction
    edges = np.flatnonzero(np.concatenate([[True], np.diff(values) > 1e-15 * size, [True]]))
    for first in np.flatnonzero(np.diff(edges) > 1):
        some = slice(edges[first], edges[first + 1])
        length = np.linalg.norm(z[some])
        if length:
            mirror = z[some].copy()
            mirror[0] += np.copysign(length, mirror[0])
            own = vectors[:, some]
            vectors[:, some] = own - np.outer(own @ mirror, mirror) * (2 / (mirror @ mirror))
            z[some] = 0
            z[edges[first]] = -np.copysign(length, mirror[0])
            values[some] = values[some].mean()
    active = np.flatnonzero(z * z > 1e-17 * size)
    if not len(active):
        return values, vectors
    poles, own = values[active], z[active]
    apart = _secular_roots(poles, own * own)
    # the direction for which these roots are exact, so that the new vectors are orthogonal
    others = poles[:, None] - poles
    np.fill_diagonal(others, 1)
    ratio = apart / others
    exact = np.sqrt(np.abs(ratio.prod(1)))
    turned = np.copysign(exact, own)[:, None] / apart
    turned /= np.linalg.norm(turned, axis=0)
    vectors[:, active] = vectors[:, active] @ turned
    values[active] = poles - np.diagonal(apart)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def with_rows(found: Spectrum | None, n: int, mean: np.ndarray, rows: np.ndarray) -> Spectrum:
    """``found`` with ``n`` more vectors, which have this mean; their centred scatter is that of ``rows``."""
    if found is None:
        found = Spectrum(0, mean, np.zeros(len(mean)), np.eye(len(mean)))
    values, vectors = found.values, found.vectors
    both = found.n + n
    offset = mean - found.mean
    for row in [*rows, offset * np.sqrt(found.n * n / both)]:
        values, vectors = with_direction(values, vectors, row)
    return Spectrum(both, found.mean + offset * (n / both), values, vectors)


_SPECTRA = "salt int, n long, mean binary, found_values binary, found_vectors binary"


def _row(found: Spectrum, salt: int) -> dict:
    return {
        "salt": pa.array([salt], pa.int32()),
        "n": pa.array([found.n], pa.int64()),
        "mean": pa.array([found.mean.tobytes()]),
        "found_values": pa.array([found.values.tobytes()]),
        "found_vectors": pa.array([found.vectors.tobytes()]),
    }


def _spectrum(n: int, mean, values, vectors) -> Spectrum:
    mean = np.frombuffer(mean)
    return Spectrum(n, mean, np.frombuffer(values), np.frombuffer(vectors).reshape(len(mean), -1))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def incremental_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all ``vector`` arrays, which have one length; None without any."""
    salts = salts_for(vectors)

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            every = _matrix(batch["vector"])
            for at in range(0, len(every), _BLOCK):
                some = every[at : at + _BLOCK]
                mean = some[0] + (some - some[0]).mean(0)
                found = with_rows(found, len(some), mean, np.linalg.qr(some - mean, "r"))
        if found is not None:
            yield pa.record_batch(_row(found, TaskContext.get().partitionId() % salts))

    def combine(table: pa.Table) -> pa.Table:
        found = None
        for row in table.to_pylist():
            more = _spectrum(row["n"], row["mean"], row["found_values"], row["found_vectors"])
            if found is None:
                found = more
            else:
                rows = (more.vectors * np.sqrt(np.maximum(more.values, 0))).T
                found = with_rows(found, more.n, more.mean, rows)
        return pa.table(_row(found, 0))

    once = vectors.select("vector").mapInArrow(take, _SPECTRA).groupBy("salt").applyInArrow(combine, _SPECTRA)
    rows = once.groupBy("salt").applyInArrow(combine, _SPECTRA).drop("salt").collect()
    return _spectrum(*rows[0]) if rows else None


def refined(vectors: DataFrame, found: Spectrum) -> Spectrum:
    """``found`` with its mean, eigenvalues and eigenvectors measured on all vectors once more."""
    salts, d = salts_for(vectors), len(found.mean)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((d + 1, d))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch["vector"]) - found.mean
                turned = centred @ found.vectors
                sums[:d] += turned.T @ turned
                sums[d] += centred.sum(0)
        yield parts_of(sums, salts)

    sums = total(vectors.select("vector").mapInArrow(measure, PARTS_SCHEMA), (d + 1, d), np.float64)
    offset = sums[d] / found.n
    shift = offset @ found.vectors
    values, turn = np.linalg.eigh(sums[:d] - found.n * np.outer(shift, shift))
    return Spectrum(found.n, found.mean + offset, values, found.vectors @ turn)


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(``vec_id``, ``vector``) of the rows whose ``column`` has the usual length and only finite entries."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    rows = rows.select(F.col("vec_id").cast("long"), F.col(column).alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("vector") == (usual.d if usual else 0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Spectrum | None]:
    """``vectors`` (``vec_id``, ``vector`` of one length) with a column ``whitened``, and their spectrum.

    ``whitened`` has one number per component, that with the largest variance first; over all rows,
    each has mean 0 and variance 1, and no two are correlated.
    """
    vectors = vectors.select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
    found = incremental_spectrum(vectors)
    if found is None:
        return vectors.withColumn("whitened", F.col("vector")), None
    found = refined(vectors, found)
    # rounding leaves about this much of the mean's own size, however small the variance
    least = max(_LEAST * found.values[-1], found.n * 1e-28 * (found.mean @ found.mean))
    kept = np.flatnonzero(found.values > least)[::-1][:components]
    scaled = found.vectors[:, kept] / np.sqrt(found.values[kept] / found.n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = (_matrix(batch["vector"]) - found.mean) @ scaled
                edges = pa.array(np.arange(0, len(out) + 1, dtype=np.int32) * out.shape[1])
                lists = pa.ListArray.from_arrays(edges, pa.array(out.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "whitened"])

    return vectors.mapInArrow(project, "vec_id long, vector array<double>, whitened array<double>"), found


def identity_error(whitened: DataFrame) -> float:
    """The largest difference between the covariance of all ``whitened`` arrays and the identity."""
    first = whitened.select(F.size("whitened").alias("k")).first()
    if first is None or not first.k:
        return 0.0
    salts, k = salts_for(whitened), first.k

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 2, k))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch["whitened"])
                sums[:k] += rows.T @ rows
                sums[k] += rows.sum(0)
                sums[k + 1] += len(rows)
        yield parts_of(sums, salts)

    sums = total(whitened.select("whitened").mapInArrow(measure, PARTS_SCHEMA), (k + 2, k), np.float64)
    mean = sums[k] / sums[k + 1]
    return float(np.abs(sums[:k] / sums[k + 1] - np.outer(mean, mean) - np.eye(k)).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on a grid of 1/64, whitened, one row per component, with how far the vector is
    from the mean and how much of the variance the component explains."""
    vectors = usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    grid = F.transform("vector", lambda x: F.floor(F.lit(64.0) * x.cast("double")) + 1000000)
    vectors = stored(vectors.select("vec_id", grid.alias("vector")), "grid_vectors")
    rows, found = whiten(vectors)
    d = len(found.mean) if found else 0
    # whole numbers, so that the distance to the mean is exact at any number of rows
    wide = "decimal(38,0)"
    sums = vectors.agg(F.count("*"), *[F.sum(F.col("vector")[i].cast("decimal(20,0)")) for i in range(d)]).first()
    n, means = sums[0], F.lit([int(x) for x in sums[1:]]) if d else F.array().cast("array<bigint>")
    away = F.zip_with("vector", means, lambda x, s: (x.cast("long") * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast(wide), lambda t, x: (t + x * x).cast(wide)).try_cast("long")
    rows = stored(rows.select("vec_id", "whitened", deviation.alias("deviation")), "whitened_vectors")
    share = (found.values[::-1] / max(found.values.sum(), 1e-300)).tolist() if found else []
    error = identity_error(rows)
    explained = F.lit(share) if share else F.array().cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
