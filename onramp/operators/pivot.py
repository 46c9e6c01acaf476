"""Wide pivots of labelled event times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_time_pivot(df: DataFrame, keys: Sequence[str], label_col: str, time_col: str,
                      labels: Sequence[tuple[str, str]], suffix: str = "_date") -> DataFrame:
    """Per key, the latest non-NULL time of each label as its own column.

    ``labels`` lists (label value, column prefix).  One conditional ``max`` per
    label in a single grouped aggregate, so the plan is a partial (map-side)
    hash aggregate, one shuffle on the keys, and a final aggregate; a key
    holding many rows is combined before the shuffle.
    """
    wanted = [label for label, _ in labels]
    rows = df.where(F.col(label_col).isin(wanted))
    aggs = [F.max(F.when(F.col(label_col) == F.lit(label), F.col(time_col))).alias(prefix + suffix)
            for label, prefix in labels]
    return rows.groupBy(*keys).agg(*aggs)
