"""Operators that prepare text corpora for training language models.

Each module holds one operator: DataFrames in, DataFrames out, with the work partitioned by
Spark.  ``words``, ``stored`` and ``sums`` are their shared helpers.
"""
