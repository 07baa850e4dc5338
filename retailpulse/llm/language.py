"""Language identification by a linear-chain conditional random field over words.

Every word of a text gets a probability for each language: features of the word (its first and
last letters, letter n-grams, and whether a lexicon of frequent words knows it) say how well it
fits each language, and learned transitions say how likely the language is to stay or change
from one word to the next.  Forward-backward combines them, so a text that switches between
languages is labelled word by word.  A document's language is the one with the largest sum of
word probabilities, and its score is that language's share.

The model is fitted on a bounded, repeatable sample of labelled documents
(``docs_per_language``, none longer than ``longest``).  Predictions read whole texts of all rows.

Edge cases: a text that is NULL, empty or without letters is ``und`` with score 0; words without
letters are passed over; ties go to the language that comes first in the alphabet; without any
labelled document every row is ``und``; rows are never dropped, merged or reordered by key, so
repeated rows and NULL ids are answered like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailpulse.llm.words import portions, split_words, starts_of, word_hashes

UNDETERMINED = "und"
_SLOTS = 1 << 18
_LEXICON = 5000
_STAY = np.uint64(0x9E3779B97F4A7C15)


def held_out(divisor: int, remainder: int) -> Column:
    """True for the documents that no model learns from: crc32 of the id, modulo ``divisor``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def _letters() -> np.ndarray:
    table = np.fromiter((chr(i).isalpha() for i in range(0x30000)), bool, 0x30000)
    return table


_IS_LETTER = _letters()


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature slots of all words in a row, how many each word has, whether a word has letters)

    Features are hashed: prefixes and suffixes of one to three letters, all letter pairs and
    triples, and the whole word, in lower case and with the word's ends marked.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    text = "\n".join(pc.utf8_lower(words).to_numpy(zero_copy_only=False).tolist()) + "\n"
    chars = np.frombuffer(("\n" + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(chars == 10)
    size = np.diff(ends) - 1
    letter = _IS_LETTER[np.minimum(chars, 0x2FFFF).astype(np.int64)]
    has_letters = np.add.reduceat(letter, ends[:-1]) > 0

    def mixed(a: np.ndarray) -> np.ndarray:
        a = a * _STAY
        return ((a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(46)

    # pairs begin at a word's opening mark and go to its closing mark, triples likewise
    begin = ends[:-1]
    two = chars[:-1] * np.uint64(0x110000) + chars[1:]
    three = two[:-1] * np.uint64(0x110000) + chars[2:]
    first3 = np.where(size >= 3, three[np.minimum(begin + 1, len(three) - 1)], 0)
    last3 = np.where(size >= 3, three[np.maximum(ends[1:] - 3, 0)], 0)
    counts = (size + 1) + size + 3
    at = starts_of(counts)
    slots = np.empty(int(at[-1]), np.int64)

    def put(values: np.ndarray, sizes: np.ndarray, offset: np.ndarray, kind: int, source: np.ndarray) -> None:
        own = np.arange(int(sizes.sum())) - np.repeat(starts_of(sizes)[:-1], sizes)
        slots[np.repeat(at[:-1] + offset, sizes) + own] = mixed(values[np.repeat(source, sizes) + own] + np.uint64(kind << 61))

    zero = np.zeros(n, np.int64)
    put(two, size + 1, zero, 1, begin)
    put(three, size, size + 1, 2, begin)
    slots[at[1:] - 3] = mixed(first3.astype(np.uint64) + np.uint64(3 << 61))
    slots[at[1:] - 2] = mixed(last3.astype(np.uint64) + np.uint64(4 << 61))
    slots[at[1:] - 1] = mixed(word_hashes(words))
    return slots, counts, has_letters


class Model:
    """A fitted field: ``weights`` per feature slot and language, ``lexicon`` words with their
    language, and log ``transitions`` between the languages of neighbouring words."""

    def __init__(self, languages: list[str]):
        k = len(languages)
        self.languages = languages
        self.weights = np.zeros((_SLOTS + k, k), np.float32)
        self.transitions = np.zeros((k, k))
        self.lexicon = np.zeros(0, np.uint64)
        self.lexicon_language = np.zeros(0, np.int64)

    def features(self, words: pa.Array):
        """As :func:`word_features`, with one more for words in the lexicon."""
        slots, counts, letters = word_features(words)
        if not len(self.lexicon) or not len(words):
            return slots, counts, letters
        keys = word_hashes(words)
        at = np.minimum(np.searchsorted(self.lexicon, keys), len(self.lexicon) - 1)
        known = self.lexicon[at] == keys
        out = np.insert(slots, starts_of(counts)[1:][known], _SLOTS + self.lexicon_language[at[known]])
        return out, counts + known, letters

    def emissions(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How well each word fits each language: its features' mean weight, scaled."""
        if not len(counts):
            return np.zeros((0, len(self.languages)), np.float32)
        total = np.empty((len(counts), len(self.languages)), np.float32)
        at = starts_of(counts)
        for k in range(len(self.languages)):
            total[:, k] = np.add.reduceat(self.weights[:, k][slots], at[:-1])
        return total / np.sqrt(counts)[:, None]


def forward_backward(fit: np.ndarray, transitions: np.ndarray, counts: np.ndarray, pairs: bool = False):
    """Probability of each language for each word, texts of ``counts`` words following each other.

    All texts advance together, one word at a time, and drop out at their ends.  With ``pairs``,
    also the expected number of moves from each language to each.
    """
    order = np.argsort(-counts, kind="stable")
    begins, sizes = starts_of(counts)[:-1][order], counts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    fit = np.exp(fit - fit.max(1, keepdims=True)).astype(np.float32)
    ahead = np.empty_like(fit)
    state = None
    for t in range(longest):
        at = begins[: active[t]] + t
        state = fit[at] if t == 0 else (state[: active[t]] @ move) * fit[at]
        state /= state.sum(1, keepdims=True)
        ahead[at] = state
    moves = np.zeros_like(transitions)
    back = np.ones((0, fit.shape[1]), np.float32)
    for t in range(longest - 1, -1, -1):
        at = begins[: active[t]] + t
        if len(back) < len(at):  # texts that end here
            back = np.concatenate([back, np.ones((len(at) - len(back), fit.shape[1]), np.float32)])
        if pairs and t:
            before = ahead[at - 1]
            both = back * fit[at]
            total = ((before @ move) * both).sum(1, keepdims=True)
            moves += (before / total).T @ both * move
        step = (back * fit[at]) @ move.T if t else None
        ahead[at] *= back
        if t:
            back = step / step.sum(1, keepdims=True)
    if len(ahead):
        ahead /= ahead.sum(1, keepdims=True)
    return (ahead, moves) if pairs else ahead


def fit_model(texts: list[str], labels: list[str], steps: int = 30, run: int = 40, length: int = 80) -> Model:
    """Fit a field on labelled texts by gradient steps on the likelihood of their words' languages.

    The texts are cut into runs of ``run`` words and dealt into sequences of ``length``, so that
    neighbouring runs often differ in language and the transitions learn to switch.
    """
    model = Model(sorted(set(labels)))
    k = len(model.languages)
    words = split_words(pa.array(texts, pa.string()))
    _, _, letters = word_features(words.distinct)
    label = np.repeat([model.languages.index(x) for x in labels], words.counts)
    codes = words.codes[letters[words.codes]] if len(words.codes) else words.codes
    label = label[letters[words.codes]] if len(words.codes) else label
    if k < 2 or not len(codes):
        return model
    # the lexicon: frequent words that one language uses far more than the others
    seen = np.stack([np.bincount(codes[label == j], minlength=len(words.distinct)) for j in range(k)], 1)
    share = seen / np.maximum(1, np.bincount(label, minlength=k))
    typical = (seen.sum(1) >= 5) & (share.max(1) > 0.8 * share.sum(1))
    top = np.flatnonzero(typical)[np.argsort(-seen[typical].sum(1), kind="stable")[:_LEXICON]]
    keys = word_hashes(words.distinct.take(pa.array(top)))
    model.lexicon, model.lexicon_language = np.sort(keys), share[top].argmax(1)[np.argsort(keys)]
    slots, counts, _ = model.features(words.distinct)

    runs = np.array_split(np.arange(len(codes)), max(1, len(codes) // run))
    dealt = np.concatenate([runs[i] for i in np.random.default_rng(7).permutation(len(runs))])
    codes, label = codes[dealt], label[dealt]
    sizes = np.full(-(-len(codes) // length), length)
    sizes[-1] = len(codes) - length * (len(sizes) - 1)
    truth = np.zeros((len(codes), k), np.float32)
    truth[np.arange(len(codes)), label] = 1
    first = starts_of(sizes)[:-1]
    inner = np.ones(len(codes), bool)
    inner[first] = False
    at = np.flatnonzero(inner)
    true_moves = np.zeros((k, k))
    np.add.at(true_moves, (label[at - 1], label[at]), 1)
    scale = np.repeat(1 / np.sqrt(counts), counts)
    grown = np.full_like(model.weights, 1e-3)
    for _ in range(steps):
        marginals, moves = forward_backward(model.emissions(slots, counts)[codes], model.transitions, sizes, pairs=True)
        wrong = truth - marginals
        for j in range(k):
            per_word = np.bincount(codes, wrong[:, j], minlength=len(counts))
            step = np.bincount(slots, np.repeat(per_word, counts) * scale, minlength=_SLOTS + k) - 0.05 * model.weights[:, j]
            grown[:, j] += step**2
            model.weights[:, j] += 0.5 * step / np.sqrt(grown[:, j])
        model.transitions += 2 * (true_moves - moves) / len(codes) * k
    return model


def predict(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(language sums, words with letters) of each text."""
    words = split_words(texts)
    k = len(model.languages)
    slots, counts, letters = model.features(words.distinct)
    fit = model.emissions(slots, counts)
    kept = letters[words.codes] if len(words.codes) else np.zeros(0, bool)
    codes = words.codes[kept]
    before = starts_of(kept)
    sizes = np.diff(before[starts_of(words.counts)])
    sums = np.zeros((len(sizes), k))
    if not k:
        return sums, sizes
    at = starts_of(sizes)
    group = (at[:-1] // 500_000).astype(np.int64)  # whole texts, about so many words at a time
    for first, stop in _runs(group):
        own = codes[at[first] : at[stop]]
        if len(own):
            each = forward_backward(fit[own], model.transitions, sizes[first:stop])
            some = np.flatnonzero(sizes[first:stop])
            sums[first + some] = np.add.reduceat(each, (at[first:stop] - at[first])[some], dtype=np.float64)
    return sums, sizes


def _runs(group: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *edges.tolist(), len(group)] if len(group) else []
    return list(zip(edges, edges[1:]))


def train(docs: DataFrame, docs_per_language: int = 250, longest: int = 20_000) -> Model:
    """Fit a field on at most ``docs_per_language`` documents of each non-NULL ``lang``, those
    whose hashed ids come first, none longer than ``longest`` characters."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.length("text") <= longest))
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(first)).where(F.col("n") <= docs_per_language)
    chosen = [r.doc_id for r in ids.select("doc_id").collect()]
    rows = labelled.where(F.col("doc_id").isin(chosen)).select("doc_id", "text", "lang").collect() if chosen else []
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return fit_model([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``n_words`` (words with letters)."""
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "n_words")]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by the languages
    schema = StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double").add("n_words", "long")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array([*field.languages, UNDETERMINED], dtype=object)
        for batch in portions(batches):
            sums, sizes = predict(field, batch["text"])
            if not field.languages:
                best, score = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
            else:
                best = np.where(sizes > 0, sums.argmax(1), len(field.languages))
                score = np.where(sizes > 0, np.minimum(1, sums.max(1) / np.maximum(sizes, 1)), 0.0)
            columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score", "n_words"])

    return kept.mapInArrow(label, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", held_out(4, 2))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def identified_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be determined, in the columns of ``docs``; the others go."""
    model = train(docs.where(~held_out(4, 2)))
    return identify(docs, model).where(F.col("lang_pred") != UNDETERMINED).select(*[F.col(f"`{c}`") for c in docs.columns])
