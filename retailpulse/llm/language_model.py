"""Scoring texts with a hashed maximum-entropy language model.

A word's probability has two factors: that of its class given the words before it, and its share
of its class.  The classes come from spelling alone (short words by the whole word, longer ones
by their last letters), so that they need no table.  The class factor is a softmax over summed
weights of hashed features: the word before, the one before that (a skip feature), and both together.

Training starts from what each preceding word says by itself, which is counted, and then takes gradient
steps over all training tokens: every task adds up how often it expects each class after each
feature, and the weights move towards what was found.  Weights, counts and gradients have a fixed
size; the table of words grows with the corpus.  Texts are scored in numpy batches that touch only the
features they hold.

A token is a word, or the end that every text has.  The model is compared with a smoothed table of
word counts, ``base_score``; without any context, both give the same.

Edge cases: a NULL or empty text is one end token; words never seen in training share the room
that smoothing leaves in their class; repeated rows are scored, and learned from, as often as
they occur; with nothing to learn from, every class is equally likely; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.language import held_out
from retailpulse.llm.stored import stored
from retailpulse.llm.sums import PARTS_SCHEMA, parts_of, salts_for, total
from retailpulse.llm.words import portions, split_words, starts_of

SHORT, ENDINGS = 32, 32
END = SHORT + ENDINGS
CLASSES = END + 1
_STEPS = 3
#: weights for the word before, the one before that, and both; the end is in slot 0 of each
_FEATURES = (1 << 12, 1 << 11, 1 << 11)
#: as many tokens as it takes for a feature to weigh as much as none
_PRIOR = 200.0
#: tokens scored together, few enough for the processor's cache
_TOGETHER = 1 << 11

_BLOCKS = (
    "block long, doc_ids array<bigint>, held array<boolean>, counts array<bigint>, codes binary,"
    " place int, word string, n long"
)


def word_class(word: Column) -> Column:
    """The class of a word by its spelling."""
    short = F.length(word) <= 3
    by_word = F.pmod(F.xxhash64(word), F.lit(SHORT))
    by_ending = F.pmod(F.xxhash64(F.substring(word, -3, 3)), F.lit(ENDINGS)) + SHORT
    return F.when(short, by_word).otherwise(by_ending).cast("int")


def word_slot(word: Column) -> Column:
    """The place of a word's own weights."""
    return (F.pmod(F.xxhash64(word), F.lit(_FEATURES[0] - 1)) + 1).cast("int")


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of some thousand documents as word codes, each with rows for its distinct words and
    how often its training documents use them."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(portions(batches, most=16 << 20)):
            words = split_words(batch["text"], pc.ascii_lower)
            held = batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            learned = words.codes[np.repeat(~held, words.counts)]
            seen = np.bincount(learned, minlength=len(words.distinct))
            n, block = len(words.distinct), (part << 24) + i
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int64()),
                    "doc_ids": pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "held": pa.array([held.tolist()], pa.list_(pa.bool_())),
                    "counts": pa.array([words.counts.tolist()], pa.list_(pa.int64())),
                    "codes": pa.array([words.codes.tobytes()], pa.binary()),
                    "place": pa.nulls(1, pa.int32()),
                    "word": pa.nulls(1, pa.string()),
                    "n": pa.nulls(1, pa.int64()),
                }
            )
            yield pa.record_batch(
                {
                    "block": pa.array(np.full(n, block)),
                    "doc_ids": pa.nulls(n, pa.list_(pa.int64())),
                    "held": pa.nulls(n, pa.list_(pa.bool_())),
                    "counts": pa.nulls(n, pa.list_(pa.int64())),
                    "codes": pa.nulls(n, pa.binary()),
                    "place": pa.array(np.arange(n, dtype=np.int32)),
                    "word": words.distinct,
                    "n": pa.array(seen.astype(np.int64)),
                }
            )

    return docs.select("doc_id", "held_out", "text").mapInArrow(code, _BLOCKS)


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, classes binary, slots binary"


def _room(classes: dict[int, tuple[int, int]]) -> np.ndarray:
    """Smoothed tokens per class; all classes together have one more word that was never seen."""
    size = np.array([classes.get(k, (0, 0)) for k in range(CLASSES)], np.float64)
    return size[:, 0] + 0.5 * size[:, 1] + 0.5 / CLASSES


def _with_counts(blocks: DataFrame, words: DataFrame, n: int, v: int, classes: dict[int, tuple[int, int]]) -> DataFrame:
    """Per document, what follows from its words' counts alone, and the classes of its words.

    ``words`` has the training count and class of every distinct word of each block; ``classes``
    has the tokens and distinct words of each class.
    """
    room = np.log10(_room(classes))
    all_room = np.log10(n + 0.5 * (v + 1))
    ends = classes.get(END, (0, 0))[0]

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        count, kind, slot = (np.zeros(known.num_rows, t) for t in (np.float64, np.uint8, np.uint16))
        place = known["place"].to_numpy()
        count[place], kind[place], slot[place] = (known[c].to_numpy() for c in ("c", "class", "slot"))
        logs = np.log10(count + 0.5)
        for row in range(docs.num_rows):
            codes = np.frombuffer(docs["codes"][row].as_buffer(), np.int32)
            sizes = np.array(docs["counts"][row].as_py(), np.int64)
            at = starts_of(sizes)

            def per_doc(values: np.ndarray) -> np.ndarray:
                """Sums over each document's words."""
                total = np.zeros(len(sizes))
                some = np.flatnonzero(sizes)
                if len(some):
                    total[some] = np.add.reduceat(values[codes], at[some], dtype=np.float64)
                return total

            end = np.log10(ends + 0.5)
            kinds, slots = kind[codes].tobytes(), slot[codes].tobytes()
            out.append(
                pa.table(
                    {
                        "doc_id": pa.array(docs["doc_ids"][row].as_py(), pa.int64()),
                        "held_out": pa.array(docs["held"][row].as_py(), pa.bool_()),
                        "n_tokens": pa.array(sizes + 1),
                        "n_known": pa.array((per_doc(count > 0) + (ends > 0)).astype(np.int64)),
                        "base_score": pa.array(per_doc(logs - all_room) + end - all_room),
                        "inside": pa.array(per_doc(logs - room[kind]) + end - room[END]),
                        "classes": pa.array([kinds[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                        "slots": pa.array([slots[2 * a : 2 * b] for a, b in zip(at, at[1:])], pa.binary()),
                    }
                )
            )
        return pa.concat_tables(out)

    own = blocks.where(F.col("codes").isNotNull()).select("block", "doc_ids", "held", "counts", "codes")
    return own.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(score, _SCORED)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, class, tokens per text) of all tokens of ``batch``; before a text there are only ends."""
    sizes = pc.binary_length(batch["classes"]).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    at = starts_of(sizes)
    kinds = np.frombuffer(b"".join(x + bytes([END]) for x in batch["classes"].to_pylist()), np.uint8)
    words = np.frombuffer(b"".join(x + b"\0\0" for x in batch["slots"].to_pylist()), np.uint16).astype(np.int64)
    last, before = np.zeros_like(words), np.zeros_like(words)
    last[1:], before[2:] = words[:-1], words[:-2]
    before[at[:-1][sizes > 1] + 1] = before[at[:-1]] = 0
    one, two, both = _FEATURES
    mixed = (last * 0x9E3779B1 + before * 0x85EBCA77 >> 9) % both
    return np.stack([last, one + before % two, one + two + mixed]), kinds, sizes


def _numbers(features: np.ndarray) -> np.ndarray:
    """One number for each context, ascending with its features."""
    one, two, both = _FEATURES
    return (features[0] * two + features[1] - one) * both + features[2] - one - two


def _distinct(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct contexts among ``features``, in order of their numbers, and how often each occurs."""
    one, two, both = _FEATURES
    context = np.sort(_numbers(features))
    first = np.flatnonzero(np.diff(context, prepend=-1))
    times = np.diff(first, append=len(context))
    context = context[first]
    return np.stack([context // (two * both), one + context // both % two, one + two + context % both]), times


def _evidence(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """What these features say for each class; the last row of weights is that of no feature.

    Weights are logarithms of ratios of counts, which single precision holds without scaling.
    """
    found = weights[features[0]]
    for places in features[1:]:
        found += weights[places]
    found += weights[-1]
    return found


def _likely(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probabilities of all classes after these features."""
    found = _evidence(weights, features)
    np.exp(found, out=found)
    found /= found.sum(1, keepdims=True)
    return found


def _log_likely(weights: np.ndarray, features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Logarithms of the probabilities of the classes ``kinds`` after these features."""
    likely = np.zeros(len(kinds))
    for at in range(0, len(kinds), _TOGETHER):
        some = slice(at, at + _TOGETHER)
        found = _evidence(weights, features[:, some])
        likely[some] = found[np.arange(len(found)), kinds[some]]
        likely[some] -= np.log(np.exp(found, out=found).sum(1))
    return likely


def _train(scored: DataFrame, room: np.ndarray) -> np.ndarray:
    """Weights that make the classes of all training tokens likely, one row per feature and one for none."""
    learned = scored.where(~F.col("held_out")).select("classes", "slots")
    salts, shape = salts_for(learned), (sum(_FEATURES), CLASSES)
    context = scored.sparkSession.sparkContext

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shape[0] * CLASSES, np.int64)
        for batch in batches:
            features, kinds, _ = _tokens(batch)
            for places in features:
                seen += np.bincount(places * CLASSES + kinds, minlength=len(seen))
        yield parts_of(seen, salts)

    found = total(learned.mapInArrow(count, PARTS_SCHEMA), shape, np.int64).astype(np.float64)
    usual = room / room.sum()
    weights = np.zeros((shape[0] + 1, CLASSES))
    weights[-1] = np.log(usual)
    own = found[: _FEATURES[0]]
    weights[: _FEATURES[0]] = np.log((own / usual + _PRIOR) / (own.sum(1, keepdims=True) + _PRIOR))
    for _ in range(_STEPS):
        current = context.broadcast(weights.astype(np.float32))  # of fixed size

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            expected = np.zeros(shape, np.float32)
            for batch in batches:
                features, _, _ = _tokens(batch)
                contexts, times = _distinct(features)
                for at in range(0, len(times), 1 << 13):
                    some = contexts[:, at : at + (1 << 13)]
                    likely = _likely(current.value, some)
                    likely *= times[at : at + (1 << 13), None].astype(np.float32)
                    # contexts are in order of their last word
                    edges = np.flatnonzero(np.diff(some[0], prepend=-1))
                    expected[some[0][edges]] += np.add.reduceat(likely, edges, axis=0)
                    for places in some[1:]:
                        order = np.argsort(places.astype(np.uint16), kind="stable")
                        ranked = places[order]
                        edges = np.flatnonzero(np.diff(ranked, prepend=-1))
                        expected[ranked[edges]] += np.add.reduceat(likely[order], edges, axis=0)
            yield parts_of(expected, salts)

        expected = total(learned.mapInArrow(expect, PARTS_SCHEMA), shape, np.float32).astype(np.float64)
        current.destroy()
        weights[:-1] += 0.5 * (found - expected) / (np.maximum(found, expected) + _PRIOR * usual + 1)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``, ``held_out``), learning from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, the last two as log10 probabilities.
    """
    blocks = stored(_blocks(docs), "text_blocks")
    by_word = Window.partitionBy("word")
    words = blocks.where(F.col("word").isNotNull()).select(
        "block",
        "place",
        F.sum("n").over(by_word).alias("c"),
        word_class(F.col("word")).alias("class"),
        word_slot(F.col("word")).alias("slot"),
        (F.min("block").over(by_word) == F.col("block")).alias("first"),
    )
    words = stored(words, "word_counts")
    ends = blocks.select(F.size(F.filter("held", lambda h: ~h)).alias("n")).where("n > 0").agg(F.sum("n")).first()[0] or 0
    classes = {
        row["class"]: (row.n, row.v)
        for row in words.where("first AND c > 0").groupBy("class").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect()
    }
    if ends:
        classes[END] = (ends, 1)
    n, v = (sum(x) for x in zip(*classes.values())) if classes else (0, 0)
    scored = stored(_with_counts(blocks, words.drop("first"), n, v, classes), "word_classes")
    weights = _train(scored, _room(classes)).astype(np.float32)
    weights = scored.sparkSession.sparkContext.broadcast(weights)  # of fixed size
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            features, kinds, sizes = _tokens(batch)
            likely = _log_likely(weights.value, features, kinds)
            scores = np.add.reduceat(likely, starts_of(sizes)[:-1]) / np.log(10) + batch["inside"].to_numpy()
            columns = [batch[c] for c in ("doc_id", "held_out", "n_tokens", "n_known")]
            columns += [pa.array(np.full(len(scores), n)), batch["base_score"], pa.array(scores)]
            names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return scored.mapInArrow(finish, schema)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", held_out(5, 1).alias("held_out")))
