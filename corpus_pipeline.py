"""From raw documents to token files for training.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps, in the columns it was
given; the last describes the token files it writes.  Every stage's result is written as Parquet
and read again, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.llm.decontamination import clean_of_benchmarks
from retailpulse.llm.language import identified_documents
from retailpulse.llm.mixing import mixed_documents
from retailpulse.llm.near_duplicates import distinct_documents
from retailpulse.llm.stored import stored
from retailpulse.llm.token_files import token_files_of

STAGES = [
    ("language", identified_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("mixing", mixed_documents),
    ("token_files", token_files_of),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
