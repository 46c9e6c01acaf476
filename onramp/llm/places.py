"""Number the rows of large groups in order, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.working import broadcast_if_small, stored


def with_places(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """Add ``place`` (from 0, in ``order`` within the ``group`` column) and ``size``, the group's number of rows.

    Rows are range-partitioned and sorted, so a large group spans many partitions.  Each
    partition numbers its own rows; the counts of the partitions before are added.  The
    ``group`` column must not be null.  Equal rows get different places.
    """
    ordered = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    # One row for each partition and group that meet: no more than partitions and groups together.
    runs = ordered.groupBy(group, part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    runs = stored(runs.select(group, "part", F.sum("n").over(whole).alias("size"), (
        F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (ordered.withColumn("part", part).join(broadcast_if_small(runs), [group, "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))
