"""Exact top-k search by inner product, with the three-phase uniform threshold method.

A vector's components are cut into slices, and each slice gives every candidate a partial score.

1. Each block of candidates lists, per query and slice, its best partial scores.  The totals of
   the vectors listed give a score that a query's k-th best result reaches at least.
2. That cutoff, divided by the number of slices, goes to all blocks: a vector whose total reaches
   the cutoff must reach this much in one slice at least.
3. Only such vectors are added up over all slices, and the best k of those that reach the cutoff
   are kept.

Queries and candidates meet block by block, so memory does not depend on the size of either.

Edge cases: vectors that are NULL, or hold a NULL or non-finite component, take no part; missing
components at a vector's end count as zero; a query never finds a row with its own id; ties go to
the smaller id; repeated rows each take a rank; with fewer than k candidates all are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored

_SLICES = 4
_FOUND = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, steps: int = 1024) -> DataFrame:
    """(``vec_id``, ``vector``): every component x as floor(steps * x)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(steps)) * x.cast("double")))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products as integers; in floating point where that is exact."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    if largest < 1 << 53:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(np.int64)
    return queries @ candidates.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, columns) of each row's k best valid scores, ties to the smaller id; ids ascend."""
    rows, columns = [], []
    for row in range(len(scores)):
        at = np.flatnonzero(valid[row])
        if len(at) > k:
            own = scores[row, at]
            cut = np.partition(own, -k)[-k]
            above, level = at[own > cut], at[own == cut]
            at = np.concatenate([above, level[: k - len(above)]])
        rows.append(np.full(len(at), row))
        columns.append(at)
    return np.concatenate(rows), np.concatenate(columns)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096, query_block: int = 1024) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): the k vectors with the largest inner product
    with each query.  Both tables hold ``vec_id`` and ``vector``, an array of integers."""
    across = max(1, -(-queries.count() // query_block))
    down = max(1, -(-vectors.count() // block))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    candidates = vectors.select("vec_id", "vector", own(down).alias("i"), every(across).alias("j"))
    asked = stored(queries.select("vec_id", "vector", own(across).alias("j")), "queries")

    def blocks(left: pa.Table, right: pa.Table):
        right = right.sort_by("vec_id")
        width = max((t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0) for t in (left, right)), default=0)
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        return ids, others, _matrix(left["vector"], width), _matrix(right["vector"], width), ids[:, None] != others[None, :]

    def slices(width: int) -> list[slice]:
        edges = np.linspace(0, width, _SLICES + 1).astype(int)
        return [slice(a, b) for a, b in zip(edges, edges[1:])]

    def result(ids, others, scores, rows, columns) -> pa.Table:
        return pa.table({"query_id": pa.array(ids[rows]), "vec_id": pa.array(others[columns]), "score": pa.array(scores)})

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, others, a, b, valid = blocks(left, right)
        listed = np.zeros(valid.shape, bool)
        for part in slices(a.shape[1]):
            listed[_best(_products(a[:, part], b[:, part]), others, k, valid)] = True
        rows, columns = np.nonzero(listed)
        return result(ids, others, (a[rows] * b[columns]).sum(1), rows, columns)

    def resolve(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, others, a, b, valid = blocks(left, right)
        cutoff = left["cutoff"].to_numpy()[:, None]
        enough = np.zeros(valid.shape, bool)
        for part in slices(a.shape[1]):
            enough |= _products(a[:, part], b[:, part]) >= -(-cutoff // _SLICES)
        rows, columns = np.nonzero(enough & valid)
        scores = np.full(valid.shape, np.iinfo(np.int64).min)
        for at in range(0, len(rows), 1 << 16):
            some = slice(at, at + (1 << 16))
            scores[rows[some], columns[some]] = (a[rows[some]] * b[columns[some]]).sum(1)
        rows, columns = _best(scores, others, k, enough & valid & (scores >= cutoff))
        return result(ids, others, scores[rows, columns], rows, columns)

    def meet(left: DataFrame, phase) -> DataFrame:
        left = left.withColumn("i", every(down))
        return left.groupBy("i", "j").cogroup(candidates.groupBy("i", "j")).applyInArrow(phase, _FOUND)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    lists = meet(asked, gather).withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    cutoffs = stored(lists.select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff")).distinct(), "cutoffs")
    lowest = F.lit(-(1 << 62))  # fewer than k candidates: all are results
    asked = asked.join(cutoffs, "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    found = meet(asked, resolve).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = quantized(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
