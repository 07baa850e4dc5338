"""Element-wise sums of fixed-size arrays that many tasks have counted."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PARTS_SCHEMA = "chunk int, salt int, numbers binary"
_CHUNK = 1 << 14


def parts_of(array: np.ndarray, salts: int) -> pa.RecordBatch:
    """One task's array as rows of ``PARTS_SCHEMA``; rows of zeros are left out."""
    flat = array.reshape(-1)
    salt = TaskContext.get().partitionId() % salts
    chunks = [(i, flat[i * _CHUNK : (i + 1) * _CHUNK]) for i in range(-(-len(flat) // _CHUNK))]
    chunks = [(i, part.tobytes()) for i, part in chunks if part.any()]
    return pa.record_batch(
        {
            "chunk": pa.array([i for i, _ in chunks], pa.int32()),
            "salt": pa.array([salt] * len(chunks), pa.int32()),
            "numbers": pa.array([part for _, part in chunks], pa.binary()),
        }
    )


def salts_for(df: DataFrame) -> int:
    """Groups for the first of two rounds of sums, so that no task adds up more than about the
    square root of the number of partitions."""
    return max(1, math.isqrt(df.rdd.getNumPartitions()))


def total(parts: DataFrame, shape: tuple[int, ...], dtype) -> np.ndarray:
    """The sum of all tasks' arrays.  Its size is ``shape``, whatever the input's size."""

    def add(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x.as_buffer(), dtype) for x in table["numbers"]]
        first = table.slice(0, 1)
        return first.set_column(2, "numbers", pa.array([np.sum(rows, axis=0, dtype=dtype).tobytes()], pa.binary()))

    once = parts.groupBy("chunk", "salt").applyInArrow(add, PARTS_SCHEMA)
    twice = once.groupBy("chunk").applyInArrow(add, PARTS_SCHEMA)
    out = np.zeros(math.prod(shape), dtype)
    for row in twice.select("chunk", "numbers").toLocalIterator():
        part = np.frombuffer(row.numbers, dtype)
        out[row.chunk * _CHUNK : row.chunk * _CHUNK + len(part)] = part
    return out.reshape(shape)
