"""Finding benchmark passages in documents, rated by latent semantic similarity.

Documents are cut into overlapping passages of 32 words.  Every passage from which on enough of an
item's words occur is checked word by word: a document holds an item if the longest common
subsequence covers most of it, or a good part of it including its answer (the item's last words,
unless a column ``answer`` names it), as in a paraphrase.  The words must lie within a stretch of
twice the item's length, since common words are found in order in any longer text.  Only passages
that cannot pass this check are left out before it.

Passages are also TF-IDF vectors over the words of the benchmark.  A randomised singular value
decomposition of all passages, worked out by all tasks together, gives a latent space of few
dimensions.  The cosine there says how much a passage found is like the item as a whole, and
chooses among passages that hold as much of it.

Items are searched in blocks of at most ``item_block``, so that a block's vocabulary, and all that
is sent to tasks, has a bounded size.

Edge cases: texts and items that are NULL or have no words match nothing; an item found several
times in a document gives one row, with its best match; repeated documents each give their own
rows; an empty benchmark, or no documents, gives an empty result; other columns are not looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored
from retailpulse.llm.sums import PARTS_SCHEMA, parts_of, salts_for, total
from retailpulse.llm.words import portions, split_words, starts_of

_STEP = 16  # a passage is two steps long
_LATENT = 64
_EXTRA = 8
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_FOUND = "doc_id long, item_id long, position long, cosine double, overlap double"


class Items:
    """A block of benchmark items and their vocabulary."""

    def __init__(self, rows: list):
        self.ids = [r["item_id"] for r in rows]
        words = [self._words(r["text"]) for r in rows]
        answers = [self._words(r["answer"]) for r in rows]
        self.vocabulary = sorted({w for own in words + answers for w in own})
        place = {w: i for i, w in enumerate(self.vocabulary)}
        self.codes = [[place[w] for w in own] for own in words]
        self.answers = [[place[w] for w in answer] or own[-4:] for own, answer in zip(self.codes, answers)]
        self.masks = []
        for own in self.codes:
            masks: dict[int, int] = {}
            for i, code in enumerate(own):
                masks[code] = masks.get(code, 0) | 1 << i
            self.masks.append(masks)

    @staticmethod
    def _words(text: str | None) -> list[str]:
        return [w for w in (w.strip(_PUNCTUATION) for w in (text or "").lower().split()) if w]

    def common(self, item: int, codes: list[int]) -> int:
        """Length of the longest common subsequence of an item and these words (bit-parallel)."""
        masks, size = self.masks[item], len(self.codes[item])
        full = (1 << size) - 1
        row = full
        for code in codes:
            mask = masks.get(code)
            if mask:
                both = row & mask
                row = ((row + both) | (row - both)) & full
        return size - row.bit_count()

    def share(self, item: int, words: np.ndarray, overlap: float, with_answer: float) -> float:
        """The greatest share of the item found in a stretch that begins within the first step of
        these words and is twice as long as the item, or 0 if too little is."""
        size, most = len(self.codes[item]), 0.0
        for first in range(0, _STEP, max(1, size // 8)):
            own = words[first : first + 2 * size]
            own = own[own >= 0].tolist()
            share = self.common(item, own) / size
            if share > most and (share >= overlap or (share >= with_answer and set(self.answers[item]) <= set(own))):
                most = share
        return most


def _coded(docs: DataFrame, items: Items) -> DataFrame:
    """Documents as positions in the items' vocabulary, -1 for all other words."""
    vocabulary = pa.array(items.vocabulary, pa.string())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(batch["text"], pc.utf8_lower)
            known = pc.index_in(pc.utf8_trim(words.distinct, characters=_PUNCTUATION), value_set=vocabulary)
            codes = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int32)[words.codes]
            at = starts_of(words.counts)
            some = np.flatnonzero(np.diff(starts_of(codes >= 0)[at]))
            own = pa.array([codes[at[i] : at[i + 1]].tobytes() for i in some], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(some)), own], names=["doc_id", "codes"])

    return docs.mapInArrow(code, "doc_id long, codes binary")


def sums_of_runs(matrix: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of ``matrix[rows]`` over each of the runs into which ``counts`` cuts ``rows``.

    Runs are cut into pieces of at most one step, and a block of pieces adds up one row each at a time,
    so that all it works on stays in the processor's cache.  Longer runs then add up their pieces.
    """
    pieces = -(-counts // _STEP)
    place = np.arange(len(rows)) - np.repeat(starts_of(counts)[:-1] - _STEP * starts_of(pieces)[:-1], counts)
    slots = np.full(_STEP * int(pieces.sum()), len(matrix), np.int64)
    slots[place] = rows
    slots = np.ascontiguousarray(slots.reshape(-1, _STEP).T)
    matrix = np.concatenate([matrix, np.zeros((1, matrix.shape[1]), matrix.dtype)])
    sums = np.zeros((slots.shape[1], matrix.shape[1]), matrix.dtype)
    for first in range(0, len(sums), 512):
        for some in slots[:, first : first + 512]:
            sums[first : first + 512] += matrix.take(some, axis=0)
    if len(pieces) and pieces.max() > 1:
        return sums_of_runs(sums, np.arange(len(sums)), pieces)
    out = np.zeros((len(counts), matrix.shape[1]), matrix.dtype)
    out[pieces > 0] = sums
    return out


class Passages:
    """The passages of some coded documents.  Each document has one step more than its words fill,
    so that a passage (two steps in a row) never reaches into the next document."""

    def __init__(self, column: pa.Array):
        self.texts = [np.frombuffer(x.as_buffer(), np.int32) for x in column]
        sizes = np.array([len(x) for x in self.texts], np.int64)
        self.first = starts_of(-(-sizes // _STEP) + 1)
        codes = np.concatenate([*self.texts, np.zeros(0, np.int32)])
        own = np.arange(len(codes)) - np.repeat(starts_of(sizes)[:-1], sizes)
        step = np.repeat(self.first[:-1], sizes) + own // _STEP
        used = codes >= 0
        self.codes, self.step = codes[used], step[used]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product of the passages' word counts and a matrix with a row per word."""
        steps = sums_of_runs(matrix, self.codes, np.bincount(self.step, minlength=int(self.first[-1]) + 1))
        return steps[:-1] + steps[1:]

    def back(self, values: np.ndarray, words: int) -> np.ndarray:
        """The product of the transposed word counts and ``values``, which has a row per passage."""
        both = values.copy()
        both[1:] += values[:-1]
        return sums_of_runs(both, self.step[np.argsort(self.codes, kind="stable")], np.bincount(self.codes, minlength=words))


def latent_space(coded: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Words' coordinates in the latent space, times their inverse passage frequencies, and the
    number of times that each word occurs."""
    words, salts = len(items.vocabulary), salts_for(coded)
    width = min(_LATENT + _EXTRA, words)

    def summed(work, shape: tuple[int, ...]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = np.zeros(shape)
            for batch in portions(batches, "codes", 2 << 20):
                own += work(Passages(batch["codes"]))
            yield parts_of(own, salts)

        return total(coded.select("codes").mapInArrow(add, PARTS_SCHEMA), shape, np.float64)

    def count(passages: Passages) -> np.ndarray:
        return np.append(np.bincount(passages.codes, minlength=words), passages.first[-1]).astype(np.float64)

    seen = summed(count, (words + 1,))
    idf = np.log1p(seen[-1] / np.maximum(seen[:-1], 1)).astype(np.float32)[:, None]
    start = np.random.default_rng(5).standard_normal((words, width)).astype(np.float32)
    reached = idf * summed(lambda p: p.back(p.times(idf * start), words), (words, width))
    basis = np.linalg.qr(reached)[0].astype(np.float32)

    def gram(passages: Passages) -> np.ndarray:
        rows = passages.times(idf * basis).astype(np.float64)
        return rows.T @ rows

    order = np.linalg.eigh(summed(gram, (basis.shape[1],) * 2))[1][:, ::-1][:, :_LATENT]
    return idf * (basis @ order.astype(np.float32)), seen[:-1]


class Bound:
    """Rules out passages from which on too few of an item's words occur.

    A stretch that holds ``needed`` of an item's words lacks at most the rest, so it also holds some
    of the item's rarer words, of which few occur anywhere else.  Counting these alone, once for each
    step of a document, never gives less than what a stretch of steps holds.
    """

    def __init__(self, items: Items, seen: np.ndarray, least: float):
        sizes = np.array([len(own) for own in items.codes], np.int64)
        needed = np.ceil(least * sizes - 1e-6).astype(np.int64)
        common = np.maximum(needed - 1, 0) // 2
        self.least = np.maximum(needed - common, 1)
        self.steps = (2 * sizes + _STEP - 2) // _STEP + 1
        rare = [(code, i) for i, own in enumerate(items.codes) for code in sorted(own, key=lambda c: (-seen[c], c))[common[i] :]]
        held = sorted(Counter(rare).items())
        self.item = np.array([i for (_, i), _ in held], np.int64)
        self.times = np.array([n for _, n in held], np.int32)
        self.starts = starts_of(np.bincount([code for (code, _), _ in held], minlength=len(items.vocabulary)))

    def near(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """(item, passage) of all that the bound leaves, in ascending order."""
        steps, items, words = int(passages.first[-1]), len(self.least), len(self.starts) - 1
        once = np.unique(passages.step * words + passages.codes)
        step, code = once // words, once % words
        uses = self.starts[code + 1] - self.starts[code]
        entry = np.arange(int(uses.sum())) + np.repeat(self.starts[code] - starts_of(uses)[:-1], uses)
        place = self.item[entry] * steps + np.repeat(step, uses)
        held = np.zeros(items * steps, np.int32)
        np.add.at(held, place, self.times[entry])
        end = np.repeat(passages.first[1:], np.diff(passages.first))
        found = []
        for i, own in enumerate(held.reshape(items, steps)):
            wide, least = int(self.steps[i]), self.least[i]
            total = np.zeros(steps + 1 + wide, np.int32)
            np.cumsum(own, out=total[1 : steps + 1])
            total[steps + 1 :] = total[steps]
            # stretches that run on into the next document hold no less, so few are left to be cut at its start
            at = np.flatnonzero(total[wide : wide + steps] - total[:steps] >= least)
            ahead = total[np.minimum(at + wide, end[at])] - total[at]
            found.append((i, at[(ahead >= least) & (at < end[at] - 1)]))
        which = np.repeat([i for i, _ in found], [len(x) for _, x in found]).astype(np.int64)
        return which, np.concatenate([np.zeros(0, np.int64), *(x for _, x in found)])


def _covered(codes: np.ndarray, start: np.ndarray, stop: np.ndarray, item: list[int]) -> np.ndarray:
    """For each stretch of ``codes``, how many of the item's words occur in it."""
    out = np.zeros(len(start), np.int64)
    if not len(start) or not item:
        return out
    width = int((stop - start).max())
    rows = max(1, (1 << 19) // width)
    for part in (item[i : i + 64] for i in range(0, len(item), 64)):
        bits = np.zeros(int(max(codes.max(), *part, 0)) + 2, np.uint64)  # the last is for code -1
        np.bitwise_or.at(bits, part, np.uint64(1) << np.arange(len(part), dtype=np.uint64))
        for first in range(0, len(start), rows):
            index = start[first : first + rows, None] + np.arange(width)
            held = bits[codes[np.minimum(index, len(codes) - 1)]]
            held[index >= stop[first : first + rows, None]] = 0
            out[first : first + rows] += np.bitwise_count(np.bitwise_or.reduce(held, axis=1))
    return out


def _search(coded: DataFrame, items: Items, space: np.ndarray, seen: np.ndarray, overlap: float, with_answer: float) -> DataFrame:
    item_rows = np.stack([space[own].sum(0) if own else np.zeros(space.shape[1]) for own in items.codes])
    item_rows = (item_rows / np.maximum(np.linalg.norm(item_rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    least = min(overlap, with_answer)
    bound = Bound(items, seen, least)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "codes", 2 << 20):
            passages = Passages(batch["codes"])
            which, near = bound.near(passages)
            codes = np.concatenate(passages.texts)
            ends = starts_of([len(x) for x in passages.texts])
            found = []
            for i in np.unique(which).tolist():
                own, at = items.codes[i], near[which == i]
                doc = np.searchsorted(passages.first, at, side="right") - 1
                place = (at - passages.first[doc]) * _STEP
                start = ends[doc] + place
                stop = np.minimum(start + _STEP - 1 + 2 * len(own), ends[doc + 1])
                best: dict[int, tuple] = {}
                # no common subsequence is longer than the part of the item whose words occur there
                for k in np.flatnonzero(_covered(codes, start, stop, own) >= least * len(own) - 1e-6).tolist():
                    share = items.share(i, codes[start[k] : stop[k]], overlap, with_answer)
                    if share:
                        passage = codes[start[k] : min(start[k] + 2 * _STEP, ends[doc[k] + 1])]
                        row = space[passage[passage >= 0]].sum(0)
                        c = float(row @ item_rows[i] / max(np.linalg.norm(row), 1e-9))
                        if (share, c) > best.get(int(doc[k]), (0,))[:2]:
                            best[int(doc[k])] = (share, c, int(place[k]))
                found += [(batch["doc_id"][d].as_py(), items.ids[i], at_word, c, share) for d, (share, c, at_word) in best.items()]
            names = ["doc_id", "item_id", "position", "cosine", "overlap"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return coded.mapInArrow(find, _FOUND)


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, overlap: float = 0.75, with_answer: float = 0.6, item_block: int = 256
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``position``
    (the word at which the passage begins), ``cosine`` and ``overlap`` (the share of the item)."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.cast("string").alias("answer"))
    found, block = [], []

    def search() -> None:
        items = Items(block)
        if any(items.codes):
            coded = stored(_coded(docs, items), "coded_documents")
            found.append(_search(coded, items, *latent_space(coded, items), overlap, with_answer))
        block.clear()

    for row in rows.where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator():
        block.append(row)
        if len(block) == item_block:
            search()
    if block:
        search()
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], _FOUND)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark items found in documents."""
    return leaked_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaks = leaked_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaking_documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
