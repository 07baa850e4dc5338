"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (``a``, ``b``): the smallest id it is
    connected to, over any number of links.

    In each round every id takes the smallest label around it, and then that label's own label,
    so that labels travel in growing steps.  Rounds end when none changes.  Links, labels and
    the rounds' results stay in Spark; an empty table of links has no components.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "id"), "labels")
    while True:
        around = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("near"))
        near = labels.join(around, labels.id == around.a).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        near = stored(near, "near_labels")
        jump = near.select(F.col("id").alias("label"), F.col("label").alias("far"))
        step = near.join(jump, "label").select("id", "old", F.least("label", "far").alias("label"))
        step = stored(step, "labels")
        labels = step.select("id", "label")
        if step.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")
