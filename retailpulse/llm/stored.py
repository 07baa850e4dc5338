"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailpulse.sources.tables import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder below ``spark.checkpoint.dir`` and read it from there.

    Later steps then start from files that outlive any executor.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
