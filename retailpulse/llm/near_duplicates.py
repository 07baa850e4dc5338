"""Near-duplicate documents by improved consistent weighted sampling.

A document is the weighted set of its shingles (runs of five words), each weighing its count times
its inverse document frequency, so that passages which many documents share count for little.
Frequencies are counted over one document of each group of likely copies: otherwise the more copies
a text has, the less it would weigh against their small differences.
Consistent weighted sampling draws from each set in such a way that two documents draw the same
with a probability equal to their weighted Jaccard similarity.  Several draws make a band, and
documents that agree in a band are compared exactly.

Exact copies are grouped first and represented by their smallest ``doc_id``.  Within a band's
bucket, each member is compared with one pivot, another one in every band, which connects most
groups of copies at a cost in proportion to their size.  Buckets whose members are still apart are
then compared in full, block by block within tasks, which return one link per text at most.  So no
two similar texts of a bucket are missed, and their pairs are never written out.

Edge cases: texts of one to four words are one shingle; a text that is NULL or without words is
never a duplicate; a NULL ``doc_id`` gets a NULL class and is kept; rows that share a ``doc_id``
share its class; an empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.components import components
from retailpulse.llm.stored import stored
from retailpulse.llm.sums import PARTS_SCHEMA, parts_of, salts_for, total
from retailpulse.llm.words import portions, split_words, starts_of, word_hashes

SIMILARITY = 0.8
WORDS = 5
BANDS, ROWS = 12, 3

_COUNTERS = 1 << 20
#: shingles in a smaller share of the documents than this all count as equally rare
_RARE = 1 / 500
_VARIATES = 1 << 16
_BLOCK = 512
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„’«»…"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct shingles per text, their 50-bit hashes in ascending order, their counts), words
    compared in lower case and without punctuation around them.  At most 16,384 texts."""
    words = split_words(texts, pc.utf8_lower)
    n = len(words.counts)
    hashes = word_hashes(pc.utf8_trim(words.distinct, characters=_PUNCTUATION))[words.codes]
    at = starts_of(words.counts)
    mixed = np.zeros(len(hashes), np.uint64)
    for j in range(min(WORDS, len(hashes))):
        mixed[: len(hashes) - j] = mixed[: len(hashes) - j] * np.uint64(0x9E3779B97F4A7C15) + hashes[j:]
    left = np.repeat(at[1:], words.counts) - np.arange(len(hashes))
    short = np.flatnonzero((words.counts > 0) & (words.counts < WORDS))
    for text in short.tolist():
        whole = np.uint64(int(words.counts[text]))
        for value in hashes[at[text] : at[text + 1]]:
            whole = np.uint64((int(whole) * 0x9E3779B97F4A7C15 + int(value)) & 0xFFFFFFFFFFFFFFFF)
        mixed[at[text]] = whole
    kept = left >= WORDS
    kept[at[short]] = True
    mixed = mixed[kept]
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    owner = np.repeat(np.arange(n, dtype=np.uint64), words.counts)[kept]
    packed = (owner << np.uint64(50)) | (mixed >> np.uint64(14))
    packed.sort()
    first = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    times = np.diff(np.concatenate([first, [len(packed)]]))
    packed = packed[first]
    counts = np.bincount((packed >> np.uint64(50)).astype(np.int64), minlength=n)
    return counts, packed & np.uint64((1 << 50) - 1), times


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all ``docs``, in a table of fixed size that shingles
    address by their hash."""
    salts = salts_for(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_COUNTERS + 1, np.int64)
        for batch in portions(batches):
            _, hashes, _ = shingles(batch["text"])
            seen[:-1] += np.bincount((hashes % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
            seen[-1] += batch.num_rows
        yield parts_of(seen, salts)

    seen = total(docs.select("text").mapInArrow(count, PARTS_SCHEMA), (_COUNTERS + 1,), np.int64)
    found, n = np.maximum(seen[:-1], 1), max(seen[-1], 1)
    return np.log1p(n / np.maximum(found, n * _RARE)).astype(np.float32)


class Sampler:
    """Consistent weighted samples (Ioffe's method), ``BANDS`` x ``ROWS`` for each document.

    The random variates of a shingle come from one table, looked up at another hash for each
    sample.
    """

    def __init__(self, idf: np.ndarray):
        random = np.random.default_rng(11)
        self.idf = idf
        self.scale = random.gamma(2, 1, _VARIATES).astype(np.float32)
        self.height = np.log(random.gamma(2, 1, _VARIATES)).astype(np.float32)
        self.shift = random.random(_VARIATES, np.float32)
        self.multipliers = (random.integers(1 << 63, size=BANDS * ROWS, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        self.usual = np.float32(np.log1p(1 / _RARE))
        self.usual_keys = self._keys(np.full(_VARIATES, np.log(self.usual)), np.arange(_VARIATES))

    def _keys(self, log_weight: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The sampling heights of shingles as integers of the same order, in the upper 32 bits."""
        steps = np.floor(log_weight / self.scale[at] + self.shift[at])
        value = self.height[at] - self.scale[at] * (steps - self.shift[at]) - self.scale[at]
        return (np.clip((value.astype(np.float64) + 64) * (1 << 25), 0, (1 << 32) - 1)).astype(np.uint64) << np.uint64(32)

    def weights(self, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
        return self.idf[(hashes % np.uint64(_COUNTERS)).astype(np.int64)] * times

    def bands(self, counts: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """One 64-bit key per text and band; texts without shingles must be left out before."""
        out = np.zeros((len(counts), BANDS), np.uint64)
        at = starts_of(counts)
        edges = np.searchsorted(at, np.arange(0, at[-1], 1 << 16), side="right") - 1
        edges = np.unique(np.concatenate([[0], edges, [len(counts)]]))
        for first, stop in zip(edges, edges[1:]):
            own = slice(at[first], at[stop])
            weight = self.weights(hashes[own], times[own])
            odd = np.flatnonzero(np.abs(weight - self.usual) > 1e-4)
            log_odd = np.log(weight[odd])
            low = hashes[own] & np.uint64(0xFFFFFFFF)
            starts = at[first:stop] - at[first]
            for k, multiplier in enumerate(self.multipliers):
                place = ((hashes[own] * multiplier) >> np.uint64(48)).astype(np.int64)
                keys = self.usual_keys[place]
                if len(odd):
                    keys[odd] = self._keys(log_odd, place[odd])
                keys |= low
                least = np.minimum.reduceat(keys, starts)
                band = out[first:stop, k // ROWS]
                band *= np.uint64(0x9E3779B97F4A7C15)
                band += least ^ (least >> np.uint64(33))
        return out


def _signatures(docs: DataFrame, idf) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(idf.value)
        for batch in portions(batches):
            counts, hashes, times = shingles(batch["text"])
            some = counts > 0
            keys = np.zeros((len(counts), BANDS), np.int64)
            if some.any():
                keys[some] = sampler.bands(counts[some], hashes, times).view(np.int64)
            offsets = pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))
            lists = pc.if_else(pa.array(some), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], lists], names=["doc_id", "digest", "bands"])

    rows = docs.select("doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"), "text")
    return rows.mapInArrow(sample, "doc_id long, digest binary, bands array<bigint>")


def without_likely_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without those that agree in a band with another text, when all shingles weigh the
    same; of each group of such texts, at least one stays."""
    even = docs.sparkSession.sparkContext.broadcast(np.full(_COUNTERS, np.log1p(1 / _RARE), np.float32))
    texts = _signatures(docs, even).where("bands IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
    texts = stored(texts.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "evenly_weighted_texts")
    entries = texts.select("doc_id", F.posexplode("bands").alias("band", "key"))
    first = entries.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = entries.join(first, ["band", "key"]).where("doc_id != first").select("doc_id").distinct()
    return docs.join(texts.select("doc_id").join(copies, "doc_id", "left_anti"), "doc_id", "left_semi")


def compare(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the weighted Jaccard ``similarity`` of their whole texts."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(idf.value)
        for batch in portions(portions(batches, "text_a", 4 << 20), "text_b", 4 << 20):
            sides = []
            for side in ("text_a", "text_b"):
                counts, hashes, times = shingles(batch[side])
                owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
                sides.append(((owner << np.uint64(50)) | hashes, owner.astype(np.int64), sampler.weights(hashes, times)))
            (keys, rows, weight), (others, _, other_weight) = sides
            sums = np.bincount(rows, weight, batch.num_rows) + np.bincount(sides[1][1], other_weight, batch.num_rows)
            place = np.minimum(np.searchsorted(others, keys), max(len(others) - 1, 0))
            both = others[place] == keys if len(others) else np.zeros(len(keys), bool)
            common = np.bincount(rows[both], np.minimum(weight[both], other_weight[place[both]]), batch.num_rows)
            similarity = common / np.maximum(sums - common, 1e-9)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(similarity)], names=["a", "b", "similarity"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(rate, "a long, b long, similarity double")


def _links_within(placed: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Links that keep every two similar members of a bucket connected (``a``, ``b``), for buckets
    whose members (``band``, ``key``, ``id``) are still in more than one ``class``.

    Members are dealt into blocks, and every two blocks meet in one task, which compares all their
    texts and returns one link per text at most.
    """
    apart = placed.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    apart = apart.where("n > 2 AND low != high").select("band", "key", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = placed.join(apart, ["band", "key"]).withColumn("own", own).withColumn("other", F.explode(every))
    rows = rows.where("own != other OR blocks = 1").select(
        "band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), F.col("id").alias("doc_id")
    )

    def link(table: pa.Table) -> pa.Table:
        sampler = Sampler(idf.value)
        table = table.sort_by("doc_id")
        counts, hashes, times = shingles(table["text"])
        n = len(counts)
        owner = np.repeat(np.arange(n), counts)
        weight = sampler.weights(hashes, times)
        totals = np.bincount(owner, weight, n)
        # a shingle that occurs t times is t items, so that common items weigh the smaller count
        level = np.arange(int(times.sum())) - np.repeat(starts_of(times)[:-1], times)
        item = np.repeat(hashes, times) * np.uint64(0x9E3779B97F4A7C15) + level.astype(np.uint64)
        root = np.sqrt(np.repeat(weight / times, times))
        distinct, column, seen = np.unique(item, return_inverse=True, return_counts=True)
        order = np.argsort(column, kind="stable")
        column, rows_of, root = column[order], np.repeat(owner, times)[order], root[order]
        common = np.zeros((n, n))
        shared = np.flatnonzero(seen > 1)
        at = starts_of(seen)
        for first in range(0, len(shared), 4096):
            some = shared[first : first + 4096]
            part = slice(at[some[0]], at[some[-1] + 1])
            matrix = np.zeros((n, some[-1] + 1 - some[0]), np.float32)
            matrix[rows_of[part], column[part] - some[0]] = root[part]
            matrix = matrix[:, some - some[0]]
            common += matrix @ matrix.T
        linked = common >= (SIMILARITY - 1e-6) * (totals[:, None] + totals[None, :] - common)
        label = np.arange(n)
        while True:
            near = np.minimum(label, np.where(linked, label[None, :], n).min(1))
            if (near == label).all():
                break
            label = near
        ids, moved = table["doc_id"].to_numpy(), np.flatnonzero(label != np.arange(n))
        return pa.table({"a": pa.array(ids[label[moved]], pa.int64()), "b": pa.array(ids[moved], pa.int64())})

    return rows.join(texts, "doc_id").groupBy("band", "key", "i", "j").applyInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``class_id``, the smallest id among the texts
    that it is linked to, directly or through others, by a similarity of 0.8 or more."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    idf = docs.sparkSession.sparkContext.broadcast(rarity(stored(without_likely_copies(docs), "single_texts")))  # of fixed size
    signed = stored(_signatures(docs, idf), "signatures")
    texts = signed.where("bands IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
    texts = stored(texts.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct_texts")

    entries = texts.select("id", F.posexplode("bands").alias("band", "key"))
    # another pivot in each band, so that members far from one are near to others
    pivots = entries.groupBy("band", "key").agg(F.min_by("id", F.xxhash64("id", "band")).alias("pivot"), F.count("*").alias("n"))
    members = stored(entries.join(pivots.where("n > 1"), ["band", "key"]).select("band", "key", "pivot", "id"), "band_members")
    pairs = members.where("id != pivot").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    needed = members.select(F.col("id").alias("doc_id")).distinct()
    candidates = docs.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    candidates = stored(candidates, "candidate_texts")
    rated = stored(compare(pairs, candidates, idf), "similarities")
    classes = components(rated.where(F.col("similarity") >= SIMILARITY))

    placed = members.join(classes, "id", "left").select("band", "key", "id", F.coalesce("component", "id").alias("class"))
    more = stored(_links_within(placed, candidates, idf), "remaining_links")
    if not more.isEmpty():
        classes = components(more.union(rated.where(F.col("similarity") >= SIMILARITY).select("a", "b")))
    texts = texts.join(classes, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id"))
    kept = F.when(F.col("bands").isNotNull() & F.col("doc_id").isNotNull(), F.col("class_id")).otherwise(F.col("doc_id"))
    return signed.join(texts, "digest", "left").select("doc_id", kept.alias("class_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the smallest id."""
    copies = stored(near_duplicates(docs).where("class_id != doc_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
