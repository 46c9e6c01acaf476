"""Snapshot selection and deduplication.

Every landed run is a full snapshot of its entity, so silver tables read only
the newest run and then keep one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_run(df: DataFrame, run_col: str = "run") -> Column:
    """The greatest run id of ``df`` as a scalar-subquery column.

    Used as a filter value it stays part of one lazy plan; on a run-partitioned
    layout the filter prunes partitions at run time.
    """
    return df.select(F.max(run_col)).scalar()


def newest_run_rows(df: DataFrame, run_col: str = "run") -> DataFrame:
    """Rows of the greatest run over all rows (NULL ids included).

    The run is read from ``source_file``, which no scan can skip by.  So the rows are
    bounded by the run's first path too, and files and row groups of older runs,
    whose paths all sort before it, are not read.
    """
    rows = df.where(F.col(run_col) == newest_run(df, run_col))
    if "source_file" not in df.columns:
        return rows
    first_paths = df.groupBy(run_col).agg(F.min("source_file").alias("first_path"))
    return rows.where(F.col("source_file") >= first_paths.select(F.max_by("first_path", run_col)).scalar())


def tiebreak_order(df: DataFrame, keys: Sequence[str] = ()) -> list[Column]:
    """A repeatable order over whole rows: every column ascending, NULLs last.

    Used after the real ordering so that "any one copy" is always the same
    copy.  ``source_file`` (where a copy was landed) and ``run`` come last.
    """
    skip = set(keys) | {"run", "source_file"}
    cols = [c for c in df.columns if c not in skip]
    cols += [c for c in ("source_file", "run") if c in df.columns]
    return [F.col(c).asc_nulls_last() for c in cols]


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """Keep one whole row per key: the first by ``order``, then by whole-row order.

    Written as ``row_number() == 1`` so the optimizer inserts a partial
    per-partition group limit before the shuffle: a key holding a large share
    of the rows is reduced map-side instead of landing whole on one task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order, *tiebreak_order(df, keys))
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def latest_per_key(df: DataFrame, keys: Sequence[str], time_col: Column) -> DataFrame:
    """One row per key: the latest by ``time_col``, NULL times last."""
    return one_per_key(df, keys, [time_col.desc_nulls_last()])
