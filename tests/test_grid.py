"""Spreadsheet grids: named cells, padding of short rows, dropping of extra cells."""

from __future__ import annotations

from retailpulse.sources.grid import read_grid

SCHEMA = "sheet string, row_no bigint, cells array<string>"


def test_read_grid(spark):
    grid = spark.createDataFrame(
        [
            ("x", 0, [" Email Address ", "TSP-Secondary"]),
            ("x", 1, ["a@example.com"]),
            ("x", 2, ["", "t", "extra"]),
            ("y", 0, ["other"]),
        ],
        SCHEMA,
    )
    got = sorted(tuple(r) for r in read_grid(grid, "x").collect())
    assert got == [
        ("x", 1, 0, "emailaddress", "a@example.com"),
        ("x", 1, 1, "tsp_secondary", None),
        ("x", 2, 0, "emailaddress", ""),
        ("x", 2, 1, "tsp_secondary", "t"),
    ]


def test_header_only_sheet_gives_no_rows(spark):
    grid = spark.createDataFrame([("x", 0, ["a", "b"])], SCHEMA)
    assert read_grid(grid, "x").count() == 0
