"""Comparing landed snapshots: version-set diffs and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_two_runs(df: DataFrame, run_col: str = "run"):
    """Scalar-subquery columns for the greatest run and the next greatest."""
    new = df.select(F.max(run_col)).scalar()
    old = df.where(F.col(run_col) < new).select(F.max(run_col)).scalar()
    return new, old


def version_set_diff(df: DataFrame, id_col: str, value_cols: Sequence[str],
                     new_run, old_run, run_col: str = "run") -> DataFrame:
    """Ids whose set of distinct versions differs between two runs.

    A version is the tuple of ``value_cols`` (NULLs equal, arrays compared by
    element).  Each distinct (id, version) is tagged with the runs it occurs
    in; an id is 'added' when only the new run has it, 'removed' when only
    the old run has it, and 'changed' when any version is in one run only.
    The plan is two aggregations and no join.
    """
    rows = df.where(F.col(run_col).isin(new_run, old_run) & F.col(id_col).isNotNull())
    in_new = (F.col(run_col) == new_run).cast("int")
    versions = rows.groupBy(id_col, *value_cols).agg(
        F.max(in_new).alias("in_new"), F.max(1 - in_new).alias("in_old"))
    per_id = versions.groupBy(id_col).agg(
        F.max("in_new").alias("any_new"), F.max("in_old").alias("any_old"),
        F.min(F.col("in_new") * F.col("in_old")).alias("all_both"))
    kind = (F.when(F.col("any_old") == 0, F.lit("added"))
             .when(F.col("any_new") == 0, F.lit("removed"))
             .when(F.col("all_both") == 0, F.lit("changed")))
    return per_id.select(F.col(id_col), kind.alias("change_kind")).where(F.col("change_kind").isNotNull())


def validity_intervals(presence: DataFrame, id_col: str, value_col: str,
                       runs: DataFrame, run_col: str = "run") -> DataFrame:
    """Stretches of consecutive runs in which an id holds the same value.

    ``presence`` has one row per (id, run) with the id's value in that run;
    ``runs`` lists every run of the table.  Each maximal stretch of
    consecutive runs with an equal value (NULL equal to NULL) gives one row:
    the first run of the stretch and the run right after it (NULL when the
    stretch reaches the newest run).  Runs are few (one per extract), so
    their numbering is a small single-partition step and the planner
    broadcasts the run table by its measured size; the per-id window holds
    at most one row per run.
    """
    numbered = runs.select(run_col).distinct().withColumn(
        "_n", F.row_number().over(Window.orderBy(run_col)))
    p = presence.join(numbered, run_col)
    w = Window.partitionBy(id_col).orderBy("_n")
    starts = ((F.lag("_n").over(w) != F.col("_n") - 1)
              | F.lag("_n").over(w).isNull()
              | ~F.lag(value_col).over(w).eqNullSafe(F.col(value_col)))
    p = p.withColumn("_start", starts.cast("int"))
    p = p.withColumn("_stretch", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = p.groupBy(id_col, "_stretch").agg(
        F.first(value_col).alias(value_col), F.min("_n").alias("_from"), F.max("_n").alias("_to"))
    names = numbered.select(F.col("_n").alias("_k"), F.col(run_col).alias("_name"))
    spans = (spans.join(names.withColumnRenamed("_name", "valid_from_run"),
                        F.col("_from") == F.col("_k")).drop("_k"))
    spans = (spans.join(names.withColumnRenamed("_name", "valid_to_run"),
                        F.col("_to") + 1 == F.col("_k"), "left").drop("_k"))
    return spans.select(id_col, value_col, "valid_from_run", "valid_to_run")


def extend_intervals(open_spans: DataFrame, presence: DataFrame, run: str,
                     id_col: str, value_col: str) -> tuple[DataFrame, DataFrame]:
    """Advance open validity intervals by one newly landed run.

    ``open_spans`` holds (id, value, valid_from_run) of intervals still open;
    ``presence`` holds (id, value) of the ids present in ``run``.  Returns
    (closed, still_open): an open interval closes at ``run`` when its id is
    absent or its value changed (NULL equal to NULL); an id whose interval did
    not continue opens a new one from ``run``.  Closed intervals are only
    added, never rewritten.
    """
    o = open_spans.select(F.col(id_col).alias("_id"), F.col(value_col).alias("_ov"), "valid_from_run")
    p = presence.select(F.col(id_col).alias("_id"), F.col(value_col).alias("_nv"), F.lit(True).alias("_here"))
    j = o.join(p, "_id", "full")
    continues = F.col("valid_from_run").isNotNull() & F.coalesce(F.col("_here"), F.lit(False)) \
        & F.col("_ov").eqNullSafe(F.col("_nv"))
    closed = (j.where(F.col("valid_from_run").isNotNull() & ~continues)
               .select(F.col("_id").alias(id_col), F.col("_ov").alias(value_col), "valid_from_run",
                       F.lit(run).alias("valid_to_run")))
    still_open = (j.where(continues).select(F.col("_id").alias(id_col), F.col("_ov").alias(value_col),
                                            "valid_from_run")
                   .unionByName(j.where(F.coalesce(F.col("_here"), F.lit(False)) & ~continues)
                                 .select(F.col("_id").alias(id_col), F.col("_nv").alias(value_col),
                                         F.lit(run).alias("valid_from_run"))))
    return closed, still_open
