"""Stretches of text that repeat one group of words over and over.

A run is a stretch of words that repeats with a smallest period: words that far apart are equal
throughout, and neither neighbour of the stretch goes on with it.  Runs of at least four periods and
six words are found in each text with its dictionary of basic factors: names for all stretches of
1, 2, 4, 8, ... words, where equal stretches share a name.  A stretch whose successive occurrences
lie the same distance apart, at most twice its length, proposes that distance as a period.  The
proposal is extended to both sides by comparing names, longest first, and those that turn out to
be the same run are merged.

Names of one length are made from pairs of names of half that length, and only stretches that
occur again are carried on, so ordinary prose is done after a few lengths.

Edge cases: a text that is NULL, empty or shorter than six words has no runs, and collapses to its
own words; runs may overlap, and a word goes if any run repeats it; rows are neither dropped nor
merged, so NULL and repeated ids are answered like others; an empty table gives an empty result;
other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.words import portions, split_words, starts_of

SHORTEST = 6
REPEATS = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def basic_factors(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The names of all stretches of 1, 2, 4, ... words, and the periods that they propose.

    ``keys`` holds one number per word, and texts share none.  A list entry has the name of the
    stretch that begins at each word, or -1 if it occurs once; the last entry has no names.  The
    proposals are a place and a period each.
    """
    n, length = len(keys), 1
    places = np.arange(n)
    levels, proposed, periods = [], [], []
    while len(places):
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        again = keys[1:] == keys[:-1]
        ahead = np.where(again, np.diff(places), 0)
        steady = np.flatnonzero((ahead[1:] == ahead[:-1]) & (ahead[1:] > 0) & (ahead[1:] <= 2 * length))
        # neighbouring places with one period are one proposal
        at, period = places[steady], ahead[steady]
        by_period = np.lexsort((at, period))
        at, period = at[by_period], period[by_period]
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 1) | (np.diff(period) != 0)
        proposed.append(at[fresh])
        periods.append(period[fresh])

        repeated = np.zeros(len(keys), bool)
        repeated[1:] |= again
        repeated[:-1] |= again
        name = np.concatenate([[0], np.cumsum(~again)])
        names = np.full(n, -1, np.int32)
        names[places[repeated]] = name[repeated]
        levels.append(names)
        places = np.flatnonzero((names[: n - length] >= 0) & (names[length:] >= 0)) if length < n else places[:0]
        keys = names[places].astype(np.int64) * (int(name[-1]) + 1) + names[places + length]
        length *= 2
    if not levels:
        return [], places, places
    return levels, np.concatenate(proposed), np.concatenate(periods)


def find_runs(counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of the runs of all texts, by start and period.

    The texts follow each other in ``codes``, with ``counts`` words each; starts are places there.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    levels, at, period = basic_factors(owner * (int(codes.max(initial=0)) + 1) + codes)
    first, ahead = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        names, step = levels[k], 1 << k
        back = first - step
        same = (back >= 0) & (names[back] >= 0) & (names[back] == names[back + period])
        first = np.where(same, back, first)
        other = ahead + period
        inside = other < len(codes)
        other = np.where(inside, other, 0)
        same = inside & (names[np.where(inside, ahead, 0)] >= 0) & (names[np.where(inside, ahead, 0)] == names[other])
        ahead = np.where(same, ahead + step, ahead)
    length = ahead + period - first
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    runs = np.unique(np.stack([first[long], period[long], length[long]], 1), axis=0)
    return runs[:, 0], runs[:, 2], runs[:, 1]


def repeated_words(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``runs`` (start as a word number
    from 0, length and period in words; by start and period) and ``collapsed``, the text's words
    with one period of each run left, joined by single spaces."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(batch["text"])
            at = starts_of(words.counts)
            start, length, period = find_runs(words.counts, words.codes)
            text = np.searchsorted(at, start, side="right") - 1
            edges = starts_of(np.bincount(text, minlength=batch.num_rows))
            fields = [pa.array(x.astype(np.int64)) for x in (start - at[text], length, period)]
            runs = pa.ListArray.from_arrays(
                pa.array(edges, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type))
            )
            cover = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, start + length, -1)
            kept = np.cumsum(cover[:-1]) == 0
            left = pa.array(starts_of(kept)[at], pa.int32())
            lists = pa.ListArray.from_arrays(left, words.distinct.take(pa.array(words.codes[kept])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], runs, pc.binary_join(lists, " ")], names=["doc_id", "runs", "collapsed"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(search, schema)


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of :func:`repeated_words`, the number of runs, the longest one (the first of equally
    long ones) with its exponent in thousandths, and digests that tell whether the runs or the
    collapsed text have changed."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
