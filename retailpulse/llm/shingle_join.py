"""Exact Jaccard self-join of texts on their n-grams, with prefix filtering.

A text is the set of its distinct runs of five words.  All sets are sorted by one order that puts
rare n-grams first, so two sets as similar as asked for share one of their first few (the prefix).
Texts are therefore joined on prefix n-grams only.  The order needs no exact counts: a sketch of fixed
size, in which rare n-grams cancel each other out, tells frequent ones from the rest.

Texts that share a prefix n-gram meet through the smallest id among them, their lead, and all
n-grams with one lead make one group.  Then

1. each member is compared with its lead;
2. members that these links leave in different classes are compared with each other.

Before texts are read, pairs go that differ too much in their number of n-grams (length filter), in the
places of the shared one (positional filter), or in bitmaps that tell for each part of the hash range
whether a set has an odd number of n-grams there (suffix filter): two bitmaps differ in no more places
than their sets have n-grams that the other lacks.

So a group of copies costs as much as it has members, no two texts that could be similar are passed
over, and a pair that has been compared with a lead is not compared again.  Large groups are dealt
into blocks that meet two at a time, which bounds each task by texts and by n-grams.

Edge cases: a text of one to four words is one n-gram; a text that is NULL or without words has none
and is linked with nothing; a NULL ``doc_id`` is its own (NULL) class; rows with equal sets share a
class, and rows that repeat an id are taken to repeat its text; an empty table gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.components import components
from retailpulse.llm.stored import stored
from retailpulse.llm.sums import PARTS_SCHEMA, parts_of, salts_for, total
from retailpulse.llm.words import portions, split_words, starts_of, word_hashes

WORDS = 5
#: texts are linked when 100 x common n-grams >= PERCENT x all n-grams of both
PERCENT = 80

_COUNTERS = 1 << 20
_BLOCK_TEXTS, _BLOCK_GRAMS = 512, 1 << 19
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(n-grams per text, repeats included, and their 64-bit hashes in text order)"""
    words = split_words(texts, pc.ascii_lower)
    hashes = word_hashes(words.distinct)[words.codes]
    at = starts_of(words.counts)
    mixed = np.zeros(len(hashes), np.uint64)
    for j in range(min(WORDS, len(hashes))):
        mixed[: len(hashes) - j] = mixed[: len(hashes) - j] * _MIX + hashes[j:]
    kept = np.repeat(at[1:], words.counts) - np.arange(len(hashes)) >= WORDS
    short = np.flatnonzero((words.counts > 0) & (words.counts < WORDS))
    for size in range(1, WORDS):
        first = at[short[words.counts[short] == size]]
        whole = np.full(len(first), size, np.uint64)
        for j in range(size):
            whole = whole * _MIX + hashes[first + j]
        mixed[first] = whole
        kept[first] = True
    counts = np.where(words.counts < WORDS, words.counts > 0, words.counts - WORDS + 1)
    mixed = mixed[kept]
    return counts.astype(np.int64), (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def gram_frequencies(docs: DataFrame) -> np.ndarray:
    """Estimated frequencies in steps of half a power of two, in a table of fixed size addressed by hash.

    Half of all n-grams count up and half count down, so those that share a counter by chance
    mostly cancel out.
    """
    salts = salts_for(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_COUNTERS, np.int64)
        for batch in portions(batches):
            _, hashes = _grams(batch["text"])
            place = (hashes % np.uint64(2 * _COUNTERS)).astype(np.int64)
            both = np.bincount(place, minlength=2 * _COUNTERS)
            seen += both[:_COUNTERS] - both[_COUNTERS:]
        yield parts_of(seen, salts)

    seen = total(docs.select("text").mapInArrow(count, PARTS_SCHEMA), (_COUNTERS,), np.int64)
    steps = [np.minimum(2 * np.log2(np.maximum(x, 1)), 63) for x in (seen, -seen)]
    return np.concatenate(steps).astype(np.uint8)


def gram_sets(texts: pa.Array, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct n-grams per text, the n-grams of each text from rare to frequent)

    An n-gram is its frequency step in the upper 6 bits and 58 bits of its hash.
    """
    counts, hashes = _grams(texts)
    step = frequencies[(hashes % np.uint64(2 * _COUNTERS)).astype(np.int64)].astype(np.uint64)
    grams = (step << np.uint64(58)) | (hashes >> np.uint64(6))
    at = starts_of(counts).tolist()
    for first, stop in zip(at, at[1:]):
        grams[first:stop].sort()
    owner = np.repeat(np.arange(len(counts)), counts)
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[fresh], minlength=len(counts)), grams[fresh]


def _prefix(size):
    """How many of a set's first n-grams it must share one of with any similar set."""
    return size - (PERCENT * size + 99) // 100 + 1


def _bitmaps(counts: np.ndarray, grams: np.ndarray) -> list[bytes]:
    """Per set, one bit for each part of the hash range: whether it has an odd number of n-grams there.

    There is at least one part per n-gram, which tells sets apart that share up to two thirds, and a power
    of two of them, so that folding the longer of two bitmaps makes it comparable with the shorter.
    """
    sizes = 64 << np.ceil(np.log2(np.maximum(counts / 64, 1))).astype(np.int64)
    at = starts_of(sizes)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = at[owner] + (grams & (sizes[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(place, minlength=at[-1]) & 1).astype(np.uint8)).tobytes()
    return [bits[first:stop] for first, stop in zip((at[:-1] // 8).tolist(), (at[1:] // 8).tolist())]


def _signed(docs: DataFrame, frequencies) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            counts, grams = gram_sets(batch["text"], frequencies.value)
            at = starts_of(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            digest = np.zeros((len(counts), 2), np.uint64)
            some = np.flatnonzero(counts)
            if len(some):
                mixed = (grams ^ (grams >> np.uint64(29))) * _MIX
                digest[some, 0] = np.add.reduceat(grams, at[some])
                digest[some, 1] = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), at[some])
            first = np.arange(len(grams)) - at[owner] < _prefix(counts)[owner]
            edges = starts_of(np.where(counts > 0, _prefix(counts), 0))
            columns = [
                batch["doc_id"],
                pa.array(counts.astype(np.int64)),
                pa.array([x.tobytes() for x in digest], pa.binary()),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(grams[first].view(np.int64))),
                pa.array(_bitmaps(counts, grams), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "digest", "prefix", "bits"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, prefix array<bigint>, bits binary")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every set of ``left`` with every set of ``right``."""
    sides = []
    for sets in (left, right):
        sides.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)))
    shared = np.intersect1d(sides[0][1], sides[1][1])
    common = np.zeros((len(left), len(right)), np.float32)
    places = []
    for owner, grams in sides:
        place = np.searchsorted(shared, grams)
        known = shared[np.minimum(place, max(len(shared) - 1, 0))] == grams if len(shared) else np.zeros(len(grams), bool)
        order = np.argsort(place[known], kind="stable")
        places.append((owner[known][order], place[known][order]))
    for first in range(0, len(shared), 4096):
        matrices = []
        for (owner, place), sets in zip(places, (left, right)):
            some = slice(*np.searchsorted(place, [first, first + 4096]))
            matrix = np.zeros((len(sets), min(4096, len(shared) - first)), np.float32)
            matrix[owner[some], place[some] - first] = 1
            matrices.append(matrix)
        common += matrices[0] @ matrices[1].T
    return common


def _links(rows: DataFrame, texts: DataFrame, frequencies) -> DataFrame:
    """Links (``a``, ``b``) that connect every two similar texts on different sides of a task.

    ``rows`` has the task's keys ``lead``, ``i`` and ``j``, the ``side`` and the text's ``id`` and ``class``;
    texts of one class need no link.  At most one link per text and task is returned.
    """

    def link(table: pa.Table) -> pa.Table:
        counts, grams = gram_sets(table["text"], frequencies.value)
        sets = np.split(grams, starts_of(counts)[1:-1])
        ids, kind = table["id"].to_numpy(), table["class"].to_numpy()
        side = table["side"].to_numpy()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common = _common([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        every = counts[left][:, None] + counts[right][None, :] - common
        linked = (100 * common >= PERCENT * every) & (kind[left][:, None] != kind[right][None, :])
        # the smallest id reached by links within the task stands for all that are connected
        own, other = ids[left].copy(), ids[right].copy()
        highest = np.iinfo(np.int64).max
        while True:
            near = np.minimum(other, np.where(linked, own[:, None], highest).min(0))
            back = np.minimum(own, np.where(linked, near[None, :], highest).min(1))
            if (near == other).all() and (back == own).all():
                break
            own, other = back, near
        pairs = np.unique(np.stack([np.concatenate([own, other]), np.concatenate([ids[left], ids[right]])], 1), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        return pa.table({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return rows.join(texts, "id").groupBy("lead", "i", "j").applyInArrow(link, "a long, b long")


def _differences(row: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many places a bitmap differs from others, which are all as long, or half or twice so."""
    if len(row) > others.shape[1]:
        row = row[: len(row) // 2] ^ row[len(row) // 2 :]
    elif len(row) < others.shape[1]:
        others = others[:, : len(row)] ^ others[:, len(row) :]
    return np.bitwise_count(others ^ row).sum(1, dtype=np.int64)


def _possible(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``rows`` (as for :func:`_links`) for which the other side of their task has a text of another
    class that passes the length and suffix filters, going by ``sets`` (``id``, ``size``, ``bits``)."""
    columns = ["lead", "i", "j", "side", "id", "class"]

    def sift(table: pa.Table) -> pa.Table:
        side, kind, size = (table[c].to_numpy() for c in ("side", "class", "size"))
        bits = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["bits"].combine_chunks()]
        lengths = np.array([len(x) for x in bits])
        left, right, kept = np.flatnonzero(side == 0), np.flatnonzero(side == 1), np.zeros(len(side), bool)
        for length in np.unique(lengths[right]):
            some = right[lengths[right] == length]
            others = np.stack([bits[i] for i in some])
            for row in left[(lengths[left] <= 2 * length) & (length <= 2 * lengths[left])]:
                both = size[row] + size[some]
                fits = (100 + PERCENT) * np.minimum(size[row], size[some]) >= PERCENT * both
                fits &= kind[row] != kind[some]
                if fits.any():
                    apart = _differences(bits[row], others[fits])
                    fits[fits] = (100 + PERCENT) * apart <= (100 - PERCENT) * both[fits]
                    kept[row] |= fits.any()
                    kept[some[fits]] = True
        return table.select(columns).filter(pa.array(kept))

    schema = "lead long, i int, j int, side int, id long, class long"
    return rows.join(sets, "id").select(*columns, "size", "bits").groupBy("lead", "i", "j").applyInArrow(sift, schema)


def _blocks(n: str, grams: str):
    """Blocks for ``n`` texts with so many n-grams in all."""
    return F.greatest(F.lit(1), F.ceil(F.col(n) / _BLOCK_TEXTS), F.ceil(F.col(grams) / _BLOCK_GRAMS)).cast("int")


def _own(blocks: str):
    return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")


def _every(blocks: str):
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _members(sets: DataFrame) -> DataFrame:
    """The texts that share a prefix n-gram with their ``lead``, the smallest id that has it: ``lead``, ``id``,
    ``size`` and whether they are ``close`` enough to it for the positional filter.

    Prefixes are most of what the join moves, and most of their n-grams occur in one text only.  They are
    dealt out once, and only what is shared goes on from there.
    """
    entries = sets.select("id", "size", F.posexplode("prefix").alias("place", "gram"))
    so_far = Window.partitionBy("gram").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = entries.withColumn("lead", F.first(F.struct("id", "size", "place")).over(so_far)).where("id != lead.id")
    # what the shared n-gram's places leave room for: those before it, itself, and those after it
    most = F.least("place", "lead.place") + F.least(F.col("size") - F.col("place"), F.col("lead.size") - F.col("lead.place"))
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("size") + F.col("lead.size"))
    return met.groupBy(F.col("lead.id").alias("lead"), "id").agg(F.first("size").alias("size"), F.min(enough).alias("close"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id among the texts linked to it, directly or through others."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    frequencies = docs.sparkSession.sparkContext.broadcast(gram_frequencies(docs))  # of fixed size
    signed = stored(_signed(docs, frequencies), "prefixes")
    same = ["n_shingles", "digest"]
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    owners = usable.select("doc_id", *same).join(usable.groupBy(*same).agg(F.min("doc_id").alias("id")), same)
    owners = stored(owners.select("doc_id", "n_shingles", "id").distinct(), "owners")
    sets = usable.withColumnsRenamed({"doc_id": "id", "n_shingles": "size"})

    # a lead has the smallest id of its copies, so copies are left out here, where rows are few and narrow
    copies = owners.where("doc_id != id").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    members = stored(_members(sets).join(copies, ["id", "size"], "left_anti"), "members")
    wanted = members.select("id").union(members.select("lead")).distinct()
    bitmaps = stored(sets.select("id", "size", "bits").join(wanted, "id", "left_semi"), "bitmaps")

    def links(rows: DataFrame) -> DataFrame:
        possible = stored(_possible(rows, bitmaps), "possible")
        texts = docs.withColumnRenamed("doc_id", "id").join(possible.select("id").distinct(), "id", "left_semi")
        return stored(_links(possible, texts, frequencies), "links")

    first = links(_with_leads(members))
    classes = components(first)
    placed = members.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id")).drop("component")
    lead_classes = classes.select(F.col("id").alias("lead"), F.col("component").alias("lead_class"))
    placed = placed.join(lead_classes, "lead", "left").withColumn("lead_class", F.coalesce("lead_class", "lead"))
    more = links(_remaining(placed))
    if not more.isEmpty():
        classes = components(first.union(more))
    found = owners.join(classes, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles").join(found, ["doc_id", "n_shingles"], "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _with_leads(members: DataFrame) -> DataFrame:
    """The comparisons of each group's lead with those members that are ``close`` enough to it."""
    others = members.where("close")
    blocks = others.groupBy("lead").agg(F.count("*").alias("n"), F.sum("size").alias("grams"))
    blocks = blocks.select("lead", _blocks("n", "grams").alias("blocks"))
    left = blocks.select("lead", F.lit(0).alias("i"), _every("blocks").alias("j"), F.lit(0).alias("side"), F.col("lead").alias("id"))
    right = others.join(blocks, "lead").select("lead", F.lit(0).alias("i"), _own("blocks").alias("j"), F.lit(1).alias("side"), "id")
    return left.union(right).withColumn("class", F.col("id"))


def _remaining(placed: DataFrame) -> DataFrame:
    """The comparisons left within groups (``lead``, ``id``, ``size``, ``class``, ``lead_class``) that hold several classes.

    The lead has met every member, so those outside its class (the rest) are compared with all
    members but the lead: few with many, where a few strays share n-grams with many copies.
    """
    others = placed.withColumn("rest", F.col("class") != F.col("lead_class"))
    groups = others.groupBy("lead").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("grams"),
        F.count(F.when(F.col("rest"), 1)).alias("n_rest"),
        F.coalesce(F.sum(F.when(F.col("rest"), F.col("size"))), F.lit(0)).alias("rest_grams"),
        F.min("class").alias("low"),
        F.max("class").alias("high"),
    )
    groups = groups.where("n > 1 AND low != high")
    groups = groups.select("lead", _blocks("n_rest", "rest_grams").alias("down"), _blocks("n", "grams").alias("across"))
    others = others.join(groups, "lead")
    left = others.where("rest").select("lead", _own("down").alias("i"), _every("across").alias("j"), F.lit(0).alias("side"), "id", "class")
    right = others.select("lead", _every("down").alias("i"), _own("across").alias("j"), F.lit(1).alias("side"), "id", "class")
    return left.union(right)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of every document among those that share four fifths of their word 5-grams."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
