"""Removal of passages that repeat across documents.

Texts are cut into units: at line breaks, after the end of a sentence, and before a capital letter,
so that a passage pasted into other prose is cut in the same places everywhere.  Units are
normalised (lower case, single spaces) and their digests grouped over all documents.  The
occurrence in the smallest ``doc_id``, and there the first, stays.  In every other document, units
seen before that follow each other are removed together when they make up ``least_words`` words or
more; shorter repeats, such as common phrases, stay.  What is removed is reported by its place in
the original text.

Edge cases: a unit of fewer than three words is too common to be looked up and goes only with the
units on both sides; a NULL text stays NULL and an empty one empty; a text all of whose units
are repeats becomes empty; a NULL ``doc_id`` is neither changed nor a source for others; rows that
share a ``doc_id`` count as one document; other columns are passed on, except that columns named
``removed`` or ``removed_words`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from retailpulse.llm.stored import stored
from retailpulse.llm.words import portions

_CUT = regex.compile(r"\s*\n\s*|(?<=[.!?])\s+|\s+(?=\p{Lu})")
_FEWEST = 3


def units(text: str) -> list[tuple[int, int, int, str]]:
    """(start, end, words, normalised text) of each unit that has words."""
    out, start = [], 0
    for cut in [*((m.start(), m.end()) for m in _CUT.finditer(text)), (len(text), len(text))]:
        words = text[start : cut[0]].lower().split()
        if words:
            out.append((start, cut[0], len(words), " ".join(words)))
        start = cut[1]
    return out


def _digest(unit: str) -> int:
    return xxhash.xxh64_intdigest(unit) - (1 << 63)


def repeated_units(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``places``): the units of each document that occurred before, by their order
    number among its units."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids, places, digests = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for place, (_, _, words, unit) in enumerate(units(text)):
                    if words >= _FEWEST:
                        ids.append(doc_id)
                        places.append(place)
                        digests.append(_digest(unit))
            yield pa.record_batch(
                {"doc_id": pa.array(ids, pa.int64()), "place": pa.array(places, pa.int32()), "digest": pa.array(digests, pa.int64())}
            )

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    found = stored(rows.mapInArrow(cut, "doc_id long, place int, digest long"), "text_units")
    own = F.struct("doc_id", "place")
    first = found.groupBy("digest").agg(F.min(own).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = found.join(first, "digest").where(own != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def remove_repeats(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, ``removed`` (start, end and words of
    each, as places in the original text) and ``removed_words``."""
    names = [c for c in docs.columns if c not in ("removed", "removed_words", "places")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names]).withColumn("doc_id", F.col("doc_id").cast("long"))
    joined = docs.join(repeated_units(docs), "doc_id", "left").select(*[F.col(f"`{c}`") for c in names], "places")
    span = StructType().add("start", "integer").add("end", "integer").add("words", "integer")
    schema = StructType([*docs.select(*[F.col(f"`{c}`") for c in names]).schema.fields])
    schema = schema.add("removed", ArrayType(span)).add("removed_words", "long")
    at = names.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts, removed = batch["text"].to_pylist(), []
            for row, places in enumerate(batch["places"].to_pylist()):
                spans_here = repeats(units(texts[row]), set(places), least_words) if places else []
                removed.append(spans_here)
                if spans_here:
                    texts[row] = without(texts[row], spans_here)
            columns = batch.columns[: len(names)]
            columns[at] = pa.array(texts, pa.string())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))
            columns.append(pa.array([[dict(zip(("start", "end", "words"), s)) for s in x] for x in removed], kind))
            columns.append(pa.array([sum(s[2] for s in x) for x in removed], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "removed", "removed_words"])

    return joined.mapInArrow(clean, schema)


def repeats(found: list[tuple[int, int, int, str]], places: set[int], least_words: int) -> list[tuple[int, int, int]]:
    """(start, end, words) of the runs of repeated units that are long enough to remove."""
    out, run = [], []
    for place, unit in [*enumerate(found), (-1, (0, 0, _FEWEST, ""))]:
        if place in places or (run and unit[2] < _FEWEST):
            run.append(place)
            continue
        while run and run[-1] not in places:
            run.pop()
        words = sum(found[i][2] for i in run)
        if run and words >= least_words:
            out.append((found[run[0]][0], found[run[-1]][1], words))
        run = []
    return out


def without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` without these parts and the white space that preceded them."""
    kept, at = [], 0
    for start, end, _ in spans:
        kept.append(text[at:start].rstrip())
        at = end
    kept.append(text[at:])
    return "".join(kept).strip() if not kept[0] else "".join(kept)


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text"))
