"""Token-id files compressed with Re-Pair grammars.

Documents are encoded to token ids in ascending order of ``doc_id`` and written as Parquet
rows, one per shard of some thousand documents.  Within a shard, frequent pairs of neighbouring
ids are replaced by new ids again and again; the shard keeps the replacement rules, how many
token ids each new id stands for, and where each document starts, so that any document can be
decoded without its neighbours.

Edge cases: a NULL or empty text is encoded as the end id alone; a document with a NULL
``doc_id`` comes first; rows that share a ``doc_id`` are all kept, next to each other; an empty
table gives empty files.  Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailpulse.llm.words import portions, split_words, starts_of, whole, word_hashes
from retailpulse.sources.tables import new_run_folder

FILE_SCHEMA = (
    "part int, shard int, doc_ids array<bigint>, n_tokens array<bigint>, n_symbols array<bigint>,"
    " total bigint, first_rule int, rules binary, lengths binary, symbols binary"
)


class PieceTable:
    """Token ids of the pieces seen so far in this process, found by a 64-bit hash."""

    def __init__(self):
        self.keys = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        joined = np.concatenate([self.keys, keys])
        order = np.argsort(joined)
        self.keys = joined[order]
        self.begins = np.concatenate([self.begins, len(self.ids) + starts_of(sizes)[:-1]])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, ids])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(where each key is or would be, whether it is there)"""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


class WordEncoder:
    """Token ids of whitespace-separated words, as the tokenizer gives them inside a text.

    The tokenizer's first steps never look across white space, so a text's ids are its words'
    ids in a row and each distinct word is encoded once.  Plain words, of letters and
    punctuation below U+0100, skip the general normaliser and are cut into pieces of letters,
    digits and punctuation here; all other words go through the whole tokenizer.
    """

    _PLAIN = "^[\\x{21}-\\x{26}\\x{28}-\\x{3B}\\x{3D}-\\x{7B}\\x{7D}\\x{7E}\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{FF}]+$"

    _KEPT = 1 << 20

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.table = PieceTable()
        sample = "L'été, 42 ÀB-c (x)... naïve".replace("'", " ")
        words = pa.array(sample.split())
        #: other tokenizers may follow other rules than the quick way for plain words
        self.quick = True
        exact = self.tokenizer.encode(sample, add_special_tokens=False).ids
        self.quick = self.encode(words)[1].tolist() == exact

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece's ids begin in ``table.ids``, and how many there are."""
        keys = word_hashes(pieces)
        _, there = self.table.find(keys)
        if len(self.table.keys) + np.count_nonzero(~there) > self._KEPT:
            self.table, there = PieceTable(), np.zeros(len(keys), bool)
        ids, sizes = [], []
        for piece in pieces.filter(pa.array(~there)).to_numpy(zero_copy_only=False).tolist():
            text = piece if piece.isascii() else "".join(_BYTE_LETTERS[b] for b in piece.encode())
            found = self.tokenizer.model.tokenize(text)
            sizes.append(len(found))
            ids += [t.id for t in found]
        self.table.add(keys[~there], np.array(sizes, np.int64), np.array(ids, np.uint32))
        at, _ = self.table.find(keys)
        return self.table.begins[at], self.table.sizes[at]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids per word, all words' ids in a row)"""
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(0, np.uint32)
        plain = pc.match_substring_regex(words, self._PLAIN).to_numpy(zero_copy_only=False) & self.quick
        counts, begins = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        quick = np.zeros(0, np.uint32)
        if plain.any():
            lower = pc.utf8_lower(words.filter(pa.array(plain)))
            parts = split_words(pc.replace_substring_regex(lower, "([^\\p{L}\\p{N}]+|\\p{N})", " \\1 "))
            where, sizes = self._pieces(parts.distinct)
            quick = gather_runs(self.table.ids, where[parts.codes], sizes[parts.codes])
            ends = starts_of(sizes[parts.codes])[starts_of(parts.counts)]
            counts[plain], begins[plain] = np.diff(ends), ends[:-1]
        others = [
            self.tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.filter(pa.array(~plain)).to_pylist()
        ]
        counts[~plain] = [len(ids) for ids in others]
        begins[~plain] = len(quick) + starts_of(counts[~plain])[:-1]
        flat = np.concatenate([quick, np.array([i for ids in others for i in ids], np.uint32)])
        return counts, gather_runs(flat, begins, counts)


def _byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others for the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


_BYTE_LETTERS = _byte_letters()


def gather_runs(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that start at ``begins``, one after the other."""
    total = int(sizes.sum())
    shift = np.repeat(begins - starts_of(sizes)[:-1], sizes)
    shift += np.arange(total)
    return values[shift]


def compress(ids: np.ndarray, doc_sizes: np.ndarray, first_rule: int, rounds: int = 6, least: int = 16):
    """Re-Pair: replace frequent neighbours by new ids, no pair reaching over a document's end.

    Each round counts all pairs and replaces, from left to right, those found ``least`` times or
    more among the most frequent.  Returns the symbols left, symbols per document, the rules
    (two symbols each; the n-th makes id ``first_rule + n``) and how many ids each rule makes.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[starts_of(doc_sizes)[1:] - 1] = True
    rules = np.zeros((0, 2), np.uint32)
    lengths = np.zeros(0, np.int64)
    for _ in range(rounds):
        if len(symbols) < 2:
            break
        slot = (symbols[:-1] * np.uint32(0x9E3779B1) + symbols[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(12)
        slot[last[:-1]] = 1 << 20
        seen = np.bincount(slot, minlength=(1 << 20) + 1)
        seen[-1] = 0
        frequent = np.flatnonzero(seen >= max(least, int(np.partition(seen, -8192)[-8192])))
        heavy = np.full(len(seen), -1, np.int32)
        heavy[frequent] = np.arange(len(frequent))
        number = heavy[slot]
        places = np.flatnonzero(number >= 0)
        number = number[places]
        # of pairs that share a slot, one is replaced in this round
        left, right = symbols[places], symbols[places + 1]
        pairs = np.zeros((len(frequent), 2), np.uint32)
        pairs[number] = np.stack([left, right], 1)
        same = (pairs[number, 0] == left) & (pairs[number, 1] == right)
        good = np.bincount(number[same], minlength=len(frequent)) >= least
        if not good.any():
            break
        same &= good[number]
        new = first_rule + len(rules) + np.cumsum(good) - 1
        places, new = places[same], new[number[same]]
        # in a run of pairs that overlap, every second one is replaced
        order = np.arange(len(places))
        run = np.concatenate([[True], np.diff(places) != 1])
        odd = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 1
        places, new = places[~odd], new[~odd]
        size = np.concatenate([np.ones(first_rule, np.int64), lengths])
        rules = np.concatenate([rules, pairs[good]])
        lengths = np.concatenate([lengths, size[pairs[good]].sum(1)])
        symbols[places] = new
        last[places] = last[places + 1]
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, last = symbols[kept], last[kept]
    per_doc = np.diff(np.concatenate([[-1], np.flatnonzero(last)]))
    return symbols, per_doc, rules, lengths.astype(np.uint32)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token ids that these symbols stand for."""
    sizes = lengths.astype(np.int64)
    begins = starts_of(sizes)
    made = np.empty(int(begins[-1]), np.uint32)

    def write(at: int, symbol: int) -> int:
        if symbol < first_rule:
            made[at] = symbol
            return at + 1
        k = symbol - first_rule
        made[at : at + sizes[k]] = made[begins[k] : begins[k + 1]]
        return at + int(sizes[k])

    for k, (left, right) in enumerate(rules.tolist()):
        write(write(int(begins[k]), left), right)
    # plain ids follow the rules' ids in one table, so that a single lookup serves both
    table = np.concatenate([made, np.arange(first_rule, dtype=np.uint32)])
    rule = symbols >= first_rule
    index = np.where(rule, symbols.astype(np.int64) - first_rule, 0)
    if not len(rules):
        return symbols.astype(np.uint32)
    return gather_runs(
        table,
        np.where(rule, begins[index], len(made) + symbols.astype(np.int64)),
        np.where(rule, sizes[index], 1),
    )


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode the whole ``text`` of every document, add ``end_id`` to each, and write the files.

    ``tokenizer`` names a tokenizers-library file that every executor has.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = WordEncoder(tokenizer), TaskContext.get().partitionId()
        first_rule = max(coder.tokenizer.get_vocab_size(), end_id + 1)
        for shard, batch in enumerate(portions(batches)):
            words = split_words(batch["text"])
            sizes, flat = coder.encode(words.distinct)
            spans = sizes[words.codes]
            doc_sizes = np.diff(starts_of(spans)[starts_of(words.counts)]) + 1
            ids = np.full(int(doc_sizes.sum()), end_id, np.uint32)
            inner = np.ones(len(ids), bool)
            inner[starts_of(doc_sizes)[1:] - 1] = False
            ids[inner] = gather_runs(flat, starts_of(sizes)[:-1][words.codes], spans)
            symbols, per_doc, rules, lengths = compress(ids, doc_sizes, first_rule)
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": part,
                        "shard": shard,
                        "doc_ids": whole(batch["doc_id"]).to_pylist(),
                        "n_tokens": doc_sizes,
                        "n_symbols": per_doc,
                        "total": len(ids),
                        "first_rule": first_rule,
                        "rules": rules.tobytes(),
                        "lengths": lengths.tobytes(),
                        "symbols": symbols.tobytes(),
                    }
                ],
                schema=_FILE_ARROW,
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = max(1, rows.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


_FILE_ARROW = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "n_symbols": pa.list_(pa.int64()),
        "total": pa.int64(),
        "first_rule": pa.int32(),
        "rules": pa.binary(),
        "lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)


def decode_shard(row: dict, first: int = 0, count: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(ids per document, ids in a row) of ``count`` documents of a shard from the ``first`` on;
    only their symbols are expanded."""
    symbols = np.frombuffer(row["symbols"], np.uint32)
    rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
    lengths = np.frombuffer(row["lengths"], np.uint32)
    stop = len(row["n_tokens"]) if count is None else first + count
    begins = starts_of(np.asarray(row["n_symbols"]))
    ids = expand(symbols[begins[first] : begins[stop]], row["first_rule"], rules, lengths)
    return np.asarray(row["n_tokens"])[first:stop], ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    return _decoded(spark, path, "ids binary", lambda ids: pa.array([x.tobytes() for x in ids], pa.binary()))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_token_files`, with the ids' crc32 in place of the ids."""
    return _decoded(spark, path, "ids_crc32 long", lambda ids: pa.array([zlib.crc32(x) for x in ids], pa.int64()))


def _decoded(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("part", "shard", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("before"))
    schema = f"part int, shard int, doc_id long, inside long, n_tokens long, {column}"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch[c][k].as_py() for c in ("part", "shard", "doc_ids", "n_tokens", "n_symbols", "first_rule")}
                row |= {c: batch[c][k].as_buffer() for c in ("rules", "lengths", "symbols")}
                sizes, ids = decode_shard(row)
                begins = starts_of(sizes)
                n = len(sizes)
                yield pa.record_batch(
                    {
                        "part": pa.array([row["part"]] * n, pa.int32()),
                        "shard": pa.array([row["shard"]] * n, pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "inside": pa.array(begins[:-1]),
                        "n_tokens": pa.array(sizes),
                        column.split()[0]: value([ids[a:b] for a, b in zip(begins, begins[1:])]),
                    }
                )

    rows = files.mapInArrow(decode, schema).join(before, ["part", "shard"])
    return rows.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", column.split()[0])


def token_files_of(spark: SparkSession, docs: DataFrame, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and describe each document from them.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = f"{new_run_folder(spark, 'token_files')}/files"
    write_token_files(docs, tokenizer, path)
    return token_digests(spark, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the documents table, write its token files, and describe each document from them."""
    return token_files_of(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir)
