"""First row per group, and a counting weight for the first row of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` group: the first by ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the shuffle, so each
    map task already reduces a group to a single row; a hot key never reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_row_flag(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1 for the first row of each ``keys`` group by ``order``, 0 for the others."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.when(F.row_number().over(w) == 1, F.lit(1)).otherwise(F.lit(0)))


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]
