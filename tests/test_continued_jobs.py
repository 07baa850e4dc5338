"""Jobs that build on their last run, writes that fail, and reports worked out by hand on rows made up
for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.times import validate_day
from retailpulse.plans import facts, reports
from retailpulse.schemas import ORDER_TABLE_SCHEMA
from retailpulse.sources.tables import OutdatedBaseError, VersionedTable, materialize
from tests.helpers import item, order_feed


def stored_order(**kw) -> tuple:
    base = {
        "buyer_np": "buyer",
        "seller_np": "seller",
        "network_order_id": "o",
        "provider_id": "p",
        "network_transaction_id": "t",
        "date": dt.date(2025, 9, 1),
        "no_key": 1,
    }
    base.update(kw)
    return tuple(base.get(f.name) for f in ORDER_TABLE_SCHEMA.fields)


@pytest.fixture
def data(spark, tmp_path):
    """A folder of small tables: three feed days of one order, and one stored order."""
    feed = [
        item(),
        item(row_updated_at="2025-09-25T08:00:00", order_status="Completed", o_completed_at="2025-09-25T07:00:00"),
        item(network_order_id="o2", row_updated_at="2025-09-25T09:00:00", seller_np_name="other"),
    ]
    order_feed(spark, feed).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([stored_order()], ORDER_TABLE_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
    return str(tmp_path)


def test_a_failed_write_does_not_block_the_next(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t", spark.range(1).schema)
    table.write(spark.range(3))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("lost"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="lost"):
        table.write(broken)
    assert table.read().count() == 3
    table.write(spark.range(7))
    assert table.read().count() == 7
    with pytest.raises(Exception, match="lost"):
        materialize(broken, f"{tmp_path}/stage")
    assert materialize(spark.range(5), f"{tmp_path}/stage").count() == 5
    assert materialize(spark.range(9), f"{tmp_path}/stage").count() == 5


def test_a_writer_whose_base_is_outdated_is_refused(spark, tmp_path):
    schema = "id long, day string"
    table = VersionedTable(spark, f"{tmp_path}/t", spark.createDataFrame([], schema).schema, partition_by=("day",))
    base = table.write(spark.createDataFrame([(1, "a"), (2, "b")], schema), base=None)
    first = table.read(base).union(spark.createDataFrame([(3, "a")], schema))
    second = table.read(base).union(spark.createDataFrame([(4, "b")], schema))
    newest = table.write(first, base=base)
    with pytest.raises(OutdatedBaseError):
        table.write(second, base=base)
    with pytest.raises(OutdatedBaseError):
        table.write_partitions(second.where("day = 'b'"), ["b"], base=base, unless_newer=True)
    assert table.current() == newest and {r.id for r in table.read().collect()} == {1, 2, 3}
    table.write_partitions(second.where("day = 'b'"), ["b"], base=newest, unless_newer=True)
    assert {r.id for r in table.read().collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("day", ["2025-9-4", "20250904", "2025-09-04 ", "2025-13-01", ""])
def test_days_are_written_in_full(day):
    with pytest.raises(ValueError):
        validate_day(day)


def test_parameters_are_only_data(spark, tmp_path):
    rows = [stored_order(), stored_order(seller_np="' OR '1'='1"), stored_order(date=None), stored_order(date=dt.date(2025, 7, 1))]
    spark.createDataFrame(rows, ORDER_TABLE_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
    assert reports.seller_orders_between(spark, str(tmp_path)).count() == 1
    assert reports.seller_orders_between(spark, str(tmp_path), "' OR '1'='1").count() == 1
    assert reports.seller_orders_between(spark, str(tmp_path), "%").count() == 0


def test_addresses_see_granted_rows_once(spark, tmp_path):
    done = {"network_order_status": "Delivered", "updated_at": dt.datetime(2025, 9, 2), "promised_time": dt.datetime(2025, 9, 3)}
    rows = [stored_order(category="x", **done), stored_order(seller_np="s2", network_order_status="Cancelled"), stored_order(buyer_np="b2", seller_np="s3")]
    spark.createDataFrame(rows, ORDER_TABLE_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
    grid = [
        ("seller_access", 0, ["BPP ID", "Email Address"]),
        ("seller_access", 1, ["seller", " A@x.example"]),
        ("seller_access", 2, ["seller", "a@x.example"]),
        ("seller_access", 3, ["s3", "c@x.example"]),
        ("buyer_access", 0, ["BAP ID", "Email Address"]),
        ("buyer_access", 1, ["buyer", "a@x.example"]),
        ("buyer_access", 2, ["buyer", ""]),
    ]
    spark.createDataFrame(grid, "sheet string, row_no long, cells array<string>").write.parquet(f"{tmp_path}/sheet_grid.parquet")
    found = {tuple(r) for r in reports.secured_status_report(spark, str(tmp_path)).collect()}
    day = dt.date(2025, 9, 1)
    assert found == {
        ("a@x.example", day, "x", 1, 1, 0, 0, 1),
        ("a@x.example", day, None, 1, 0, 1, 0, 0),
        ("c@x.example", day, None, 1, 0, 0, 0, 0),
    }
    assert {r.email_address for r in reports.secured_status_report(spark, str(tmp_path), email="C@X.example ").collect()} == {"c@x.example"}


def test_all_reports_of_an_address_cover_the_same_rows(spark, tmp_path):
    done = {"network_order_status": "Delivered", "category": "x", "updated_at": dt.datetime(2025, 9, 2)}
    rows = [stored_order(**done), stored_order(seller_np="s2", **done), stored_order(seller_np="s2", buyer_np="b2", **done)]
    rows += [stored_order(seller_np=None, buyer_np=None, **done), stored_order(buyer_np="b2", **done)]
    spark.createDataFrame(rows, ORDER_TABLE_SCHEMA).write.parquet(f"{tmp_path}/order_history.parquet")
    grid = [
        ("seller_access", 0, ["BPP ID", "Email Address"]),
        ("seller_access", 1, ["seller", "a@x.example"]),
        ("buyer_access", 0, ["BAP ID", "Email Address"]),
        ("buyer_access", 1, ["buyer", "A@x.example "]),
        ("buyer_access", 2, ["buyer", "a@x.example"]),
        ("seller_master", 0, ["Seller NP Name", "SNP Mask"]),
    ]
    spark.createDataFrame(grid, "sheet string, row_no long, cells array<string>").write.parquet(f"{tmp_path}/sheet_grid.parquet")
    data = str(tmp_path)

    def counts(email=None) -> list[int]:
        def run(report) -> DataFrame:
            return reports.run_as(email, report, spark, data) if email else report(spark, data)

        return [
            run(facts.order_status_fact_rows).count(),
            sum(r.confirmed for r in run(facts.category_delivery_kpis).collect()),
            sum(r.confirmed for r in run(facts.seller_scorecard).collect()),
            sum(r.orders for r in run(reports.orders_by_seller_mask).collect()),
        ]

    assert counts("a@X.example") == [3] * 4
    assert counts("nobody@x.example") == [0] * 4
    assert counts() == [5] * 4
