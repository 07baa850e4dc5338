"""Order figures at every level of detail at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.times import validate_day
from retailpulse.plans.facts import DEFAULT_SINCE
from retailpulse.sources.feeds import read_order_table, table_path

DIMENSIONS = ("date", "category", "seller_np")
# Size of the distinct-count sketches, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14
COUNTED = {"delivered": "Delivered", "cancelled": "Cancelled", "in_process": "In Process"}


def figures_by_level(orders: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Order counters, mean turnaround and distinct buyer apps for every subset of ``dimensions``.

    ``level`` names the subset, '' being the grand total; dimensions outside of it are NULL.  The rows are
    read once and summed at the finest level, with a sketch of their buyer apps; all other levels merge
    these sums.  Without any rows there are no levels.
    """
    weight, status = F.coalesce("no_key", F.lit(0)), F.col("network_order_status")
    tat = F.when(status == "Delivered", F.col("tat_time"))
    # sketches pass over empty text, its hash counts
    buyer = F.when(F.col("buyer_np").isNotNull(), F.xxhash64("buyer_np"))
    finest = orders.groupBy(*dimensions).agg(
        F.sum(weight).alias("confirmed"),
        *[F.sum(F.when(status == s, weight).otherwise(0)).alias(name) for name, s in COUNTED.items()],
        F.sum(tat).alias("tat"),
        F.count(tat).alias("timed"),
        F.hll_sketch_agg(buyer, SKETCH_SIZE).alias("buyers"),
    )
    levels = finest.cube(*dimensions).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dimensions]).alias("level"),
        *[F.sum(c).alias(c) for c in ("confirmed", *COUNTED)],
        F.try_divide(F.sum("tat"), F.sum("timed")).alias("avg_tat_mins"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("distinct_buyers"),
    )
    return levels.select("level", *dimensions, "confirmed", *COUNTED, "avg_tat_mins", "distinct_buyers")


def order_kpi_cube(
    spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Figures of the stored orders dated on or after ``since``, at every level of ``dimensions``."""
    orders = read_order_table(spark, table_path(data_dir, "order_history"))
    return figures_by_level(orders.where(F.col("date") >= F.lit(validate_day(since))), dimensions)
