"""Whitespace words of many texts at once, as integer codes into a table of distinct words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """``counts``: words per text; ``codes``: every word in order, as an index into ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def whole(column) -> pa.Array:
    """A column of a record batch or table as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def split_words(texts, lower=None) -> Words:
    """Split each text at runs of the ASCII white space bytes; a NULL text has no words.

    ``lower`` is an Arrow function applied to the texts first, such as ``pc.ascii_lower``.
    """
    texts = pc.fill_null(whole(texts), "")
    if lower is not None:
        texts = lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    distinct = coded.dictionary
    offsets = lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    empty = pc.index(distinct, "").as_py() if len(distinct) else -1
    if empty >= 0:  # text at either end of a text's white space
        kept = codes != empty
        before = np.concatenate([[0], np.cumsum(kept)])
        offsets = before[offsets]
        codes = codes[kept]
        codes = codes - (codes > empty)
        distinct = pa.concat_arrays([distinct.slice(0, empty), distinct.slice(empty + 1)])
    return Words(np.diff(offsets), codes.astype(np.int32, copy=False), distinct)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``most`` bytes, so that a task's memory
    does not depend on how long the texts are; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for first, stop in zip(edges, edges[1:]):
            if stop > first:
                yield batch.slice(first, stop - first)
                pa.default_memory_pool().release_unused()


def starts_of(counts: np.ndarray) -> np.ndarray:
    """Start of each run when runs of these lengths follow each other, and the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every process."""
    from pandas.util import hash_array

    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)
