"""Joins for star-schema lookups.

Dimension joins are left joins on one key.  Two things matter at scale:

* Rows whose key is NULL can never match, yet a hash-partitioned join sends all
  of them to one task.  Their key is replaced by a unique value that matches
  nothing, so they spread over all partitions and still come out with NULL
  lookup columns.
* No side is broadcast on a guess: the planner broadcasts a side whose
  estimated size is under the broadcast threshold, and adaptive execution
  re-decides from the measured size at run time (splitting skewed
  partitions of a sort-merge join otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_null_keys(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: ``key``, or for a NULL key a unique text that matches nothing.

    The replacement starts with a NUL character, which no real id holds, and
    carries a hash of the whole row, so NULL-key rows spread over all join
    partitions instead of meeting on one.
    """
    salt = F.concat(F.lit("\u0000"), F.expr("xxhash64(struct(*))").cast("string"))
    return df.withColumn(out, F.when(F.col(key).isNull(), salt).otherwise(F.col(key).cast("string")))


def left_lookup(left: DataFrame, dim: DataFrame, left_key: str, dim_key: str,
                columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Left-join ``dim`` on ``left[left_key] == dim[dim_key]``, adding ``columns``.

    ``columns`` lists (dim column, output name).  With at most one ``dim`` row
    per key the row count of ``left`` is kept; otherwise each match gives a row.
    """
    picked = dim.where(F.col(dim_key).isNotNull()).select(
        F.col(dim_key).cast("string").alias("_rk"), *[F.col(c).alias(n) for c, n in columns])
    keyed = spread_null_keys(left, left_key, "_lk")
    return keyed.join(picked, keyed["_lk"] == picked["_rk"], "left").drop("_lk", "_rk")
