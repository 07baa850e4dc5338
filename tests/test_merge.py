"""Upsert, replace-by-key, member and lookup refresh semantics on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from retailpulse.plans import lookups
from retailpulse.schemas import ORDER_STAGE_SCHEMA, ORDER_TABLE_SCHEMA, SHIPMENT_TABLE_SCHEMA
from retailpulse.sources.tables import VersionedTable, new_run_folder
from tests.helpers import item

RUN = dt.date(2025, 9, 25)


def table_row(**kw):
    base = {f.name: None for f in ORDER_TABLE_SCHEMA.fields}
    base.update(seller_np="s", network_order_id="ab1", provider_id="p", network_transaction_id="t",
                network_order_status="In Process", modified_date=dt.date(2025, 1, 1), no_key=1)
    base.update(kw)
    return tuple(base[f.name] for f in ORDER_TABLE_SCHEMA.fields)


def stage_row(**kw):
    base = {f.name: None for f in ORDER_STAGE_SCHEMA.fields}
    base.update(seller_np="s", network_order_id="AB1", provider_id="p", network_transaction_id="t",
                network_order_status="Delivered", no_key=1)
    base.update(kw)
    return tuple(base[f.name] for f in ORDER_STAGE_SCHEMA.fields)


def shipment(**kw):
    base = {f.name: None for f in SHIPMENT_TABLE_SCHEMA.fields}
    base.update(bpp_id="l", order_id="s1", transaction_id="t", order_created_at=dt.datetime(2025, 9, 1))
    base.update(kw)
    return tuple(base[f.name] for f in SHIPMENT_TABLE_SCHEMA.fields)


def test_lookup_refresh_keeps_table_when_sheet_is_empty(spark):
    grid_schema = "sheet string, row_no bigint, cells array<string>"
    full = spark.createDataFrame(
        [("pincode", 0, ["Pincode", "District Name"]), ("pincode", 1, ["560001", "Bengaluru"]), ("pincode", 2, ["560002"])],
        grid_schema,
    )
    header_only = spark.createDataFrame([("pincode", 0, ["Pincode"])], grid_schema)
    table = VersionedTable(spark, f"{new_run_folder(spark, 'test_lookup')}/pincode", lookups.PINCODE.schema)
    assert lookups.refresh_lookup(full, lookups.PINCODE, table) is not None
    before = sorted(tuple(r) for r in table.read().collect())
    assert before == [("560001", "Bengaluru", None, None, None), ("560002", None, None, None, None)]
    assert lookups.refresh_lookup(header_only, lookups.PINCODE, table) is None
    missing = spark.createDataFrame([], grid_schema)
    assert lookups.refresh_lookup(missing, lookups.PINCODE, table) is None
    assert sorted(tuple(r) for r in table.read().collect()) == before


def test_first_column_rename_and_empty_cells(spark):
    grid = spark.createDataFrame(
        [
            ("seller_master", 0, [" Seller NP Name", "Seller NP", "Seller NP Name", "SNP Mask"]),
            ("seller_master", 1, ["s1.example", "", "ignored", "M-1"]),
        ],
        "sheet string, row_no bigint, cells array<string>",
    )
    r = lookups.lookup_rows(grid, lookups.SELLER_MASTER).collect()[0]
    assert r["seller_np_name"] == "s1.example" and r["seller_np"] == "" and r["snp_mask"] == "M-1"
    assert r["spoc_email"] is None



def test_partial_version_replaces_only_named_partitions(spark):
    run = new_run_folder(spark, "test_partial")
    schema = "id int, date date"
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    table = VersionedTable(spark, f"{run}/t", spark.createDataFrame([], schema).schema, partition_by=("date",))
    first = table.write(spark.createDataFrame([(1, d1), (2, d2), (3, d3), (4, None)], schema))
    # d2 gets a new row, d3 empties, the NULL partition is rewritten, d1 is kept as stored
    table.write_partitions(spark.createDataFrame([(20, d2), (40, None)], schema), [d2, d3, None])
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted([(1, d1), (20, d2), (40, None)], key=str)
    assert sorted(r["id"] for r in table.read(first).collect()) == [1, 2, 3, 4]
    # a second partial version inherits folders of both earlier versions
    table.write_partitions(spark.createDataFrame([(10, d1), (30, d3)], schema), [d1, d3])
    assert sorted(r["id"] for r in table.read().collect()) == [10, 20, 30, 40]
    assert [r["id"] for r in table.read().where("date = DATE'2025-01-02'").collect()] == [20]
    assert len(table.versions()) == 3
    # a copy of the table folder reads the same rows from its own files
    import shutil

    local = table.root.removeprefix("file:")
    shutil.copytree(local, f"{local}_copy")
    copy = VersionedTable(spark, f"{local}_copy", table.schema, partition_by=("date",))
    assert sorted(r["id"] for r in copy.read().collect()) == [10, 20, 30, 40]
    assert all(f"{local}_copy/" in f for f in copy.partition_folders(copy.current()))
