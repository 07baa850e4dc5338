"""Mixing documents to target shares of tokens by iterative proportional fitting.

Token counts are summed per cell of source, language and topic.  Raking then scales the cells to
the target shares of the sources, of the languages and of the topics in turn, until all three
hold together.  A document is kept with a probability proportional to its cell's scaling, drawn
from a hash of its id, so that the same documents are chosen in every run.

No document can be kept more than once.  Cells that would need it are kept whole, and others are
scaled until the shares hold again.  Where that is impossible, because a value has too few tokens
for its target, less is kept of everything: the sample has the target shares in any case.

Without given targets, every margin is flattened: a value's target share is its own share to the
power ``flatten``, made to add up to one, so that small sources and languages gain on large ones.

Edge cases: NULL sources and languages form cells of their own; a document without text has no
tokens, weighs nothing in the margins, and is kept like others of its cell; repeated rows count
each; rows with the same id are kept or left together; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored

MARGINS = ("source", "lang", "topic")
_SAVED = "mix_"


def topic(text: Column) -> Column:
    """A coarse topic by tell-tale marks: legal notices, contact data, tables, or prose."""
    legal = text.contains("rights reserved") | text.contains("icense") | text.contains("opyright")
    return F.when(legal, "legal").when(text.contains("@"), "contact").when(text.contains(" | "), "table").otherwise("prose")


def tokens(text: Column) -> Column:
    """Tokens of a text, estimated as its words: the spaces and line breaks between them, plus one."""
    return F.when(F.length(text) > 0, F.length(text) - F.length(F.translate(text, " \n", "")) + 1).otherwise(0).cast("long")


def _bounded(share: np.ndarray, margins: list[tuple[np.ndarray, np.ndarray]], keep: float, rounds: int) -> tuple[np.ndarray, float]:
    """Raked shares of which none is above ``share / keep``, and by how much a target is missed at
    most.  ``margins`` has each cell's value, as a number, and the values' targets."""
    most = share / keep if keep else np.full(len(share), np.inf)
    free = share.copy()  # as it would be without the bound

    def step(value: np.ndarray, target: np.ndarray) -> np.ndarray:
        full = free >= most
        now = np.bincount(value, np.minimum(free, most), len(target))
        rest = target - np.bincount(value[full], most[full], len(target))
        loose = np.bincount(value[~full], free[~full], len(target))
        some = (rest > 0) & (loose > 0)
        factor = np.where(some, rest / np.where(some, loose, 1), target / np.where(now > 0, now, 1))
        return np.clip(free * factor[value], 0, 1e6)

    for _ in range(rounds):
        for value, target in margins:
            free = step(value, target)
    weight = np.minimum(free, most)
    return weight, max(np.abs(np.bincount(v, weight, len(t)) - t).max() for v, t in margins)


def rake(cells: DataFrame, flatten: float = 0.7, rounds: int = 200, targets: dict[str, dict] | None = None, keep: float = 0.0) -> DataFrame:
    """Add ``scaling`` to ``cells`` (``source``, ``lang``, ``topic``, ``n_tokens``): the calibrated
    share of tokens over the present one; and ``probability``, with which to keep a cell's documents
    so that about the share ``keep`` of all tokens stays, or as much as the targets allow.

    ``targets`` may give shares per margin and value; values it leaves out get a share of zero.
    There is one row per cell, whatever the number of documents.
    """
    rows = cells.select(*MARGINS, "n_tokens").collect()
    count = np.array([r.n_tokens for r in rows], np.float64)
    share = count / max(count.sum(), 1)
    margins = []
    for margin in MARGINS:
        place = {v: i for i, v in enumerate(dict.fromkeys(r[margin] for r in rows))}
        value = np.array([place[r[margin]] for r in rows], np.int64)
        own = np.bincount(value, share, len(place))
        given = (targets or {}).get(margin)
        target = own**flatten if given is None else np.array([given.get(v, 0.0) for v in place], np.float64)
        target = np.where(own > 0, target, 0.0)
        margins.append((value, target / max(target.sum(), 1e-300)))
    weight, kept = share, keep
    if share.any():
        weight, missed = _bounded(share, margins, 0.0, rounds)
        if keep:
            # targets that contradict each other are missed by as much without a bound
            good, bad = 0.0, keep
            bounded, more = _bounded(share, margins, keep, rounds)
            if more > missed + 1e-3:
                good = min(keep, float((share[share > 0] / np.maximum(weight[share > 0], 1e-300)).min()))
                bounded = weight
                for _ in range(12):
                    middle = (good + bad) / 2
                    trial, more = _bounded(share, margins, middle, rounds)
                    if more > missed + 1e-3:
                        bad = middle
                    else:
                        good, bounded = middle, trial
                kept = good
            weight = bounded
    scaling = np.where(share > 0, weight / np.where(share > 0, share, 1), 1.0)
    columns = {m: pa.array([r[m] for r in rows], pa.string()) for m in MARGINS} | {"n_tokens": pa.array(count.astype(np.int64))}
    columns |= {"scaling": pa.array(scaling), "probability": pa.array(np.minimum(1.0, kept * scaling))}
    return cells.sparkSession.createDataFrame(pa.table(columns))


def mixed(docs: DataFrame, keep: float = 0.7, flatten: float = 0.7, targets: dict[str, dict] | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``chosen``.

    The probabilities keep about the share ``keep`` of all tokens, or less where the targets cannot
    hold otherwise; none is above one.
    """
    names = [c for c in docs.columns if c not in ("topic", "n_tokens", "probability", "chosen")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`") for c in names], topic(text).alias("topic"), tokens(text).alias("n_tokens"))
    cells = stored(rake(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")), flatten, targets=targets, keep=keep), "cells")
    cells = cells.select(*[F.col(m).alias(_SAVED + m) for m in MARGINS], "probability")
    same = [F.col(m).eqNullSafe(F.col(_SAVED + m)) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    joined = rows.join(cells, same[0] & same[1] & same[2]).drop(*[_SAVED + m for m in MARGINS])
    return joined.withColumn("chosen", draw < F.col("probability"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its probability in the mix and whether it is chosen."""
    return mixed(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text", "n_chars")


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents chosen for the mix, in the columns of ``docs``."""
    return mixed(docs).where("chosen").select(*[F.col(f"`{c}`") for c in docs.columns])
