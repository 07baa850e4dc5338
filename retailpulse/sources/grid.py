"""Exported spreadsheet grids.

A grid table holds many sheets as ragged rows: ``sheet``, ``row_no`` (0 is the header row) and
``cells`` (text, left to right).  The header row is metadata, like a CSV header: it is read on
the driver (one small row) and turned into column positions; the data rows never leave the
executors and become columns through plain projections, with no join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.text import normalize_header_text


class SheetUnreadable(RuntimeError):
    """The sheet has no header row."""


def read_grid_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("sheet string, row_no bigint, cells array<string>").parquet(path)


def sheet_header(grid: DataFrame, sheet: str) -> list[str]:
    """The raw header cells of ``sheet``; raises :class:`SheetUnreadable` when it has none."""
    rows = grid.where((F.col("sheet") == sheet) & (F.col("row_no") == 0)).select("cells").limit(1).collect()
    if not rows or rows[0]["cells"] is None:
        raise SheetUnreadable(f"sheet {sheet!r} has no header row")
    return list(rows[0]["cells"])


def header_names(raw: Sequence[str], first_column: str | None = None) -> list[str]:
    """Normalised header names; with ``first_column``, the first name and every later name equal
    to it are renamed to ``first_column``."""
    names = [normalize_header_text(h or "") for h in raw]
    if first_column and names:
        first = names[0]
        names = [first_column if n == first else n for n in names]
    return names


def data_rows(grid: DataFrame, sheet: str) -> DataFrame:
    return grid.where((F.col("sheet") == sheet) & (F.col("row_no") > 0))


def read_grid(grid: DataFrame, sheet: str, first_column: str | None = None) -> DataFrame:
    """One row per (data row, header position): sheet, row_no, position, column and value.

    ``value`` is the cell at that position, NULL when the row is shorter; cells beyond the
    header are dropped; cell text is kept exactly.
    """
    names = header_names(sheet_header(grid, sheet), first_column)
    schema = "sheet string, row_no bigint, position int, column string, value string"
    if not names:
        return grid.sparkSession.createDataFrame([], schema)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(name).alias("column"),
                F.try_element_at("cells", F.lit(i + 1)).alias("value"),
            )
            for i, name in enumerate(names)
        ]
    )
    return data_rows(grid, sheet).select("sheet", "row_no", F.inline(entries))


def conform(
    grid: DataFrame, sheet: str, mapping: Sequence[tuple[str, str]], first_column: str | None = None
) -> DataFrame:
    """Data rows of ``sheet`` as a fixed all-string table, plus their ``row_no``.

    ``mapping`` lists (normalised header, output column) in output order.  Each output column
    takes the cell under the first header with that name; a missing header, or a row too short
    to reach it, gives NULL; unmapped headers are dropped.
    """
    names = header_names(sheet_header(grid, sheet), first_column)
    position = {}
    for i, n in enumerate(names):
        position.setdefault(n, i)
    cols = []
    for header, out in mapping:
        if header in position:
            cols.append(F.try_element_at("cells", F.lit(position[header] + 1)).cast("string").alias(out))
        else:
            cols.append(F.lit(None).cast("string").alias(out))
    return data_rows(grid, sheet).select("row_no", *cols)
