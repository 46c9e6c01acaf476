"""Stored histories over landed snapshots: each new run is added without rewriting the past.

A history consists of intervals: an id holds a value from one run to another.
Intervals that have ended are stored once, in parts that are never touched
again; the open ones are a small table with a new version per applied run.  The
marker of that version names the applied runs and the parts that belong to it,
so a stop between two writes neither loses nor repeats an interval.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.operators.changes import extend_intervals, validity_intervals
from onramp.plans import sqlparts as q
from onramp.plans.quality import task_status_presence
from onramp.sources.landing import DATA, committed_markers, publish_table

TASK_COLUMNS = ["id", "assigned_company_id", "project_id", "project_stage_id", "assigned_user_id",
                "created_by_user_id", "closed_by_user_id", "status_id", "type_id", "name", "description",
                "number", "visibility", "jira_key", "timeframe", "list_ids", "foreign_list_ids",
                "creation_date", "close_date", "due_date", "is_archived", "updated_at"]


def run_fingerprints(rows: DataFrame, hashed: Column) -> dict[str, str]:
    """Row count and sum of row hashes of every run: one small entry per run."""
    found = rows.groupBy("run").agg(F.count("*").alias("n"), F.sum(hashed.cast("decimal(20,0)")).alias("total"))
    return {r["run"]: f"{r['n']}:{r['total']}" for r in found.orderBy("run").collect()}


def _newest_state(presence: DataFrame, store: str) -> tuple[str | None, dict]:
    newest = committed_markers(presence.sparkSession, f"{store}/open/v=*").orderBy(F.desc("folder")).first()
    if newest is None:
        return None, {"runs": {}, "closed": []}
    return f"{newest['folder']}/{DATA}", json.loads(newest["content"])


def advance_intervals(presence: DataFrame, fingerprints: dict[str, str], store: str,
                      id_col: str, value_col: str) -> DataFrame:
    """Bring the intervals stored under ``store`` up to the newest run.

    ``presence`` has one row per (id, ``run``) with the id's value in that run.
    ``fingerprints`` covers every run.  Runs after the applied ones are added in order.
    If an applied run has changed since (a part of it landed late, say) or
    an older run has appeared, the history is built anew beside the old one.
    Returns (id, value, valid_from_run, valid_to_run), the last NULL while open.
    """
    spark, names = presence.sparkSession, [id_col, value_col, "valid_from_run"]
    runs = sorted(fingerprints)
    folder, state = _newest_state(presence, store)
    applied = sorted(state["runs"])
    if applied != runs[:len(applied)] or any(state["runs"][r] != fingerprints[r] for r in applied):
        folder, applied = None, []

    def publish(closed: DataFrame, still_open: DataFrame, parts: list[str], done: list[str]) -> tuple[str, list[str]]:
        parts = [*parts, publish_table(closed, store, "closed")]
        note = json.dumps({"runs": {r: fingerprints[r] for r in done}, "closed": parts})
        return publish_table(still_open, store, "open", note), parts

    if folder is None:
        spans = validity_intervals(presence, id_col, value_col, spark.createDataFrame([(r,) for r in runs], "run string"))
        folder, parts = publish(spans.where("valid_to_run IS NOT NULL"),
                                spans.where("valid_to_run IS NULL").select(*names), [], runs)
    else:
        parts = state["closed"]
        for k in range(len(applied), len(runs)):
            now = presence.where(F.col("run") == runs[k]).select(id_col, value_col)
            closed, still_open = extend_intervals(spark.read.parquet(folder), now, runs[k], id_col, value_col)
            folder, parts = publish(closed, still_open, parts, runs[:k + 1])
    current = spark.read.parquet(folder).withColumn("valid_to_run", F.lit(None).cast("string"))
    return spark.read.schema(current.schema).parquet(*parts).unionByName(current)


def advance_task_status_history(pm_tasks: DataFrame, store: str) -> DataFrame:
    """Each task's status as validity intervals between runs, kept under ``store``."""
    seen = pm_tasks.select("id", "run", "status_id", "is_archived")
    history = advance_intervals(task_status_presence(seen), run_fingerprints(seen, F.xxhash64(F.to_json(F.struct("id", "status_id", "is_archived")))),
                                f"{store}/task_status_history", "id", "status_id")
    return history.select(F.col("id").alias("task_id"), "status_id", "valid_from_run", "valid_to_run")


def _record_key() -> Column:
    """Digest of a whole task record; equal exactly for equal records."""
    return F.sha2(F.to_json(F.struct(*TASK_COLUMNS), {"ignoreNullFields": "false"}), 256)


def compact_task_snapshots(pm_tasks: DataFrame, store: str) -> DataFrame:
    """All landed task snapshots as one history that keeps each unchanged record once.

    One row per record and stretch of consecutive runs that hold it equally often:
    the record's columns, ``first_run``, ``last_run`` (both inclusive) and ``copies``.
    Each distinct record is stored once; stretches refer to it by its digest.  Fails if
    the history does not restore every run.
    """
    spark, base = pm_tasks.sparkSession, f"{store}/task_snapshots"
    keyed = pm_tasks.select("run", _record_key().alias("record"), *TASK_COLUMNS)
    fingerprints = run_fingerprints(keyed, F.xxhash64("record"))
    if not fingerprints:
        return pm_tasks.select(*TASK_COLUMNS, F.col("run").alias("first_run"), F.col("run").alias("last_run"),
                               F.lit(1).cast("long").alias("copies"))
    parts = [f"{m['folder']}/{DATA}" for m in committed_markers(spark, f"{base}/records/v=*").collect()]
    new = keyed.drop("run")
    if parts:
        new = new.join(spark.read.parquet(*parts).select("record"), "record", "left_anti")
    parts.append(publish_table(new.dropDuplicates(["record"]), base, "records"))
    records = spark.read.parquet(*parts).dropDuplicates(["record"])

    copies = keyed.groupBy("record", "run").agg(F.count("*").alias("copies"))
    spans = advance_intervals(copies, fingerprints, base, "record", "copies")
    runs = sorted(fingerprints)
    before = spark.createDataFrame(list(zip([*runs[1:], None], runs, strict=True)), "next_run string, last_run string")
    history = (spans.join(before, F.col("valid_to_run").eqNullSafe(F.col("next_run"))).join(records, "record")
               .select(*TASK_COLUMNS, F.col("valid_from_run").alias("first_run"), "last_run", "copies"))
    _check_restores(history, fingerprints)
    return history


def _check_restores(history: DataFrame, fingerprints: dict[str, str]) -> None:
    """Compare every run's rows, as the history gives them, with the landed ones.

    Row counts and hash sums are added up where stretches begin and taken off after they end.
    """
    copies = F.col("copies").cast("decimal(20,0)")
    sums = [F.sum("copies").alias("n"), F.sum(copies * F.xxhash64(_record_key()).cast("decimal(20,0)")).alias("total")]
    begun = {r["first_run"]: r for r in history.groupBy("first_run").agg(*sums).collect()}
    ended = {r["last_run"]: r for r in history.groupBy("last_run").agg(*sums).collect()}
    n = total = 0
    for run in sorted(fingerprints):
        if run in begun:
            n, total = n + begun[run]["n"], total + int(begun[run]["total"])
        if f"{n}:{total}" != fingerprints[run]:
            raise RuntimeError(f"the task history does not restore run {run}")
        if run in ended:
            n, total = n - ended[run]["n"], total - int(ended[run]["total"])


_TASK = ", ".join(TASK_COLUMNS)
COMPACT_TASK_SNAPSHOTS_SQL = f"""
WITH counted AS (SELECT {_TASK}, {q.run()} AS run, count(*) AS copies FROM pm_tasks GROUP BY ALL),
     runs AS (SELECT run, row_number() OVER (ORDER BY run) AS n FROM (SELECT DISTINCT run FROM counted) r),
     islands AS (SELECT counted.*, n - row_number() OVER (PARTITION BY {_TASK}, copies ORDER BY n) AS island
                 FROM counted JOIN runs USING (run))
SELECT {_TASK}, min(run) AS first_run, max(run) AS last_run, copies
FROM islands GROUP BY {_TASK}, copies, island"""
