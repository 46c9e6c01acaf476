"""Data-quality checks over the landed and silver tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.parsing import run_time
from onramp.operators.changes import newest_two_runs, validity_intervals, version_set_diff
from onramp.operators.snapshot import newest_run_rows
from onramp.plans import silver
from onramp.plans import sqlparts as q


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_inventory(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per landed table and run: files, rows, NULL ids, distinct ids, newest flag."""
    parts = []
    for name, df in landed.items():
        parts.append(df.groupBy("run").agg(
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
            F.count_distinct("id").alias("distinct_ids"))
            .withColumn("table_name", F.lit(name)))
    inv = _union(parts)
    newest = F.max("run").over(Window.partitionBy("table_name"))
    return inv.select("table_name", "run", "files", "row_count", "null_ids", "distinct_ids",
                      (F.col("run") == newest).alias("is_newest"))


def snapshot_freshness(landed: Mapping[str, DataFrame], systems: Mapping[str, str]) -> DataFrame:
    """Per landed table: newest run, its rows and time, and whether it lags its system."""
    parts = []
    for name, df in landed.items():
        newest = newest_run_rows(df)
        parts.append(newest.groupBy("run").agg(F.count(F.lit(1)).alias("newest_run_rows"))
                           .select(F.lit(name).alias("table_name"), F.lit(systems[name]).alias("system"),
                                   F.col("run").alias("newest_run"), "newest_run_rows"))
    fresh = _union(parts)
    system_newest = F.max("newest_run").over(Window.partitionBy("system"))
    return fresh.select("table_name", "system", "newest_run", "newest_run_rows",
                        run_time("newest_run").alias("run_time"),
                        (F.col("newest_run") < system_newest).alias("stale"))


def duplicate_id_report(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Ids with two or more rows in their table's newest run, and how many differ.

    Ids are first counted; only the repeated ones are compared column by
    column, so the wide comparison touches few rows.
    """
    parts = []
    for name, df in landed.items():
        rows = newest_run_rows(df).where(F.col("id").isNotNull()).drop("source_file", "run")
        repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
        dup_rows = rows.join(repeated.select("id"), "id", "left_semi")
        versions = (dup_rows.groupBy(*dup_rows.columns).agg(F.lit(1).alias("_v"))
                            .groupBy("id").agg(F.count(F.lit(1)).alias("versions")))
        parts.append(repeated.join(versions, "id")
                             .select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"),
                                     "copies", "versions"))
    return _union(parts)


def layer_row_counts(raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the landed tables (all runs) and of the silver tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit("raw").alias("layer"), F.lit(n).alias("table_name"), "row_count")
             for n, df in raw.items()]
    parts += [df.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit("silver").alias("layer"), F.lit(n).alias("table_name"), "row_count")
              for n, df in silver.items()]
    return _union(parts)


def dangling_reference_report(spark: SparkSession,
                              checks: Sequence[tuple[str, str, str]],
                              sources: Mapping[str, DataFrame],
                              targets: Mapping[str, DataFrame]) -> DataFrame:
    """Count references that point at nothing, per referring column.

    ``checks`` lists (table, column, target); ``targets`` maps a target name
    to a one-column DataFrame of its keys.  All referring values are unpivoted
    into one (table, column, target, value) stream and matched against the
    tagged key set in a single left join, so each source is read once.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, target in checks:
        by_table.setdefault(table, []).append((column, target))
    refs = []
    for table, cols in by_table.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("target"),
                                   F.col(c).cast("string").alias("value")) for c, t in cols])
        refs.append(sources[table].select(F.lit(table).alias("table_name"), F.explode(pairs).alias("r"))
                                  .select("table_name", "r.*"))
    # Counted first: a status that a tenth of all tasks share is then one row of the join.
    values = (_union(refs).where(F.col("value").isNotNull())
              .groupBy("table_name", "column_name", "target", "value").agg(F.count("*").alias("n")))
    keys = _union([df.select(F.lit(t).alias("target"), F.col(df.columns[0]).cast("string").alias("value"))
                   for t, df in targets.items()]).where(F.col("value").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    matched = values.join(keys, ["target", "value"], "left")
    miss = F.col("_hit").isNull()
    counts = matched.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("non_null"),
        F.sum(F.when(miss, F.col("n"))).alias("dangling"),
        F.count(F.when(miss, 1)).alias("distinct_dangling"))
    every = spark.createDataFrame([(t, c) for t, c, _ in checks], "table_name string, column_name string")
    out = every.join(counts, ["table_name", "column_name"], "left")
    return out.select("table_name", "column_name",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("non_null", "dangling", "distinct_dangling")])


def task_changes_between_runs(pm_tasks: DataFrame) -> DataFrame:
    """Tasks added, removed or changed between the two newest task snapshots."""
    live = pm_tasks.where(~F.coalesce(F.col("is_archived"), F.lit(False)))
    new, old = newest_two_runs(pm_tasks)
    value_cols = [c for c in pm_tasks.columns if c not in ("id", "source_file", "run")]
    return version_set_diff(live, "id", value_cols, new, old).withColumnRenamed("id", "task_id")


DEAL_BUSINESS_FIELDS = ("company_id", "dealname", "amount", "implementation_cost", "daily_routes",
                        "closedate", "dealstage", "pipeline")


def deal_changes_between_runs(crm_deals: DataFrame) -> DataFrame:
    """Deals whose business fields changed, appeared or vanished between the two newest runs."""
    new, old = newest_two_runs(crm_deals)
    return version_set_diff(crm_deals, "id", DEAL_BUSINESS_FIELDS, new, old).withColumnRenamed("id", "deal_id")


def task_status_history(pm_tasks: DataFrame) -> DataFrame:
    """Each task's status across all landed runs, as validity intervals."""
    presence = task_status_presence(pm_tasks)
    spans = validity_intervals(presence, "id", "status_id", pm_tasks.select("run"))
    return spans.select(F.col("id").alias("task_id"), "status_id", "valid_from_run", "valid_to_run")


# ---------------------------------------------------------------------------
# Reference SQL of the quality checks, over views named after the tables.
# ---------------------------------------------------------------------------
_LANDED = ("crm_deals", "crm_companies", "pm_companies", "pm_users", "pm_task_statuses",
           "pm_task_types", "pm_lists", "pm_tasks")
_RUN = q.run()

RUN_INVENTORY_SQL = "WITH inv AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_RUN} AS run, count(DISTINCT source_file) AS files, "
    f"count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_ids, "
    f"count(DISTINCT id) AS distinct_ids FROM {t} GROUP BY 2" for t in _LANDED) + """)
SELECT table_name, run, files, row_count, null_ids, distinct_ids,
       run = max(run) OVER (PARTITION BY table_name) AS is_newest FROM inv"""

SNAPSHOT_FRESHNESS_SQL = "WITH f AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{'crm' if t.startswith('crm') else 'pm'}' AS system, "
    f"{_RUN} AS newest_run, count(*) AS newest_run_rows FROM {t} "
    f"WHERE {_RUN} = (SELECT max({_RUN}) FROM {t}) GROUP BY 3" for t in _LANDED) + """)
SELECT table_name, system, newest_run, newest_run_rows,
       strptime(newest_run, '%Y%m%dT%H%M%SZ') AS run_time,
       newest_run < max(newest_run) OVER (PARTITION BY system) AS stale FROM f"""

DUPLICATE_ID_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(id AS VARCHAR) AS id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions "
    f"FROM (SELECT * EXCLUDE (source_file), count(*) AS n FROM {t} "
    f"WHERE {_RUN} = (SELECT max({_RUN}) FROM {t}) AND id IS NOT NULL GROUP BY ALL) x "
    f"GROUP BY id HAVING sum(n) >= 2" for t in _LANDED)

_DIFF = """
WITH r AS (SELECT *, {run} AS run FROM {table} WHERE id IS NOT NULL AND {live}),
     runs AS (SELECT max(run) AS new_run FROM r),
     runs2 AS (SELECT new_run, (SELECT max({run}) FROM {table} WHERE {run} < new_run) AS old_run
               FROM (SELECT max({run}) AS new_run FROM {table}) z),
     v AS (SELECT DISTINCT id, {cols}, run = (SELECT new_run FROM runs2) AS is_new FROM r
           WHERE run IN ((SELECT new_run FROM runs2), (SELECT old_run FROM runs2))),
     n AS (SELECT DISTINCT id, {cols} FROM v WHERE is_new),
     o AS (SELECT DISTINCT id, {cols} FROM v WHERE NOT is_new),
     ids AS (SELECT DISTINCT id FROM v)
SELECT id AS {out}, CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.id = ids.id) THEN 'added'
                         WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.id = ids.id) THEN 'removed'
                         ELSE 'changed' END AS change_kind
FROM ids
WHERE EXISTS (SELECT id, {cols} FROM n WHERE n.id = ids.id EXCEPT SELECT id, {cols} FROM o WHERE o.id = ids.id)
   OR EXISTS (SELECT id, {cols} FROM o WHERE o.id = ids.id EXCEPT SELECT id, {cols} FROM n WHERE n.id = ids.id)
"""
_TASK_VALUE_COLS = ("assigned_company_id, project_id, project_stage_id, assigned_user_id, "
                    "created_by_user_id, closed_by_user_id, status_id, type_id, name, description, "
                    "number, visibility, jira_key, timeframe, list_ids, foreign_list_ids, "
                    "creation_date, close_date, due_date, is_archived, updated_at")
TASK_CHANGES_BETWEEN_RUNS_SQL = _DIFF.format(run=_RUN, table="pm_tasks", out="task_id",
                                             live="NOT coalesce(is_archived, FALSE)",
                                             cols=_TASK_VALUE_COLS)
DEAL_CHANGES_BETWEEN_RUNS_SQL = _DIFF.format(run=_RUN, table="crm_deals", out="deal_id", live="TRUE",
                                             cols=", ".join(DEAL_BUSINESS_FIELDS))

TASK_STATUS_HISTORY_SQL = f"""
WITH runs AS (SELECT run, row_number() OVER (ORDER BY run) AS n
              FROM (SELECT DISTINCT {_RUN} AS run FROM pm_tasks) r),
     p AS (SELECT id, {_RUN} AS run, min(status_id) AS status_id FROM pm_tasks
           WHERE id IS NOT NULL AND NOT coalesce(is_archived, FALSE) GROUP BY 1, 2),
     pn AS (SELECT p.*, runs.n FROM p JOIN runs USING (run)),
     s AS (SELECT *, CASE WHEN lag(n) OVER w IS NULL OR lag(n) OVER w <> n - 1
                            OR lag(status_id) OVER w IS DISTINCT FROM status_id THEN 1 ELSE 0 END AS st
           FROM pn WINDOW w AS (PARTITION BY id ORDER BY n)),
     g AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY n ROWS UNBOUNDED PRECEDING) AS grp FROM s),
     spans AS (SELECT id, grp, min(status_id) AS status_id, min(n) AS f, max(n) AS t FROM g GROUP BY id, grp)
SELECT spans.id AS task_id, spans.status_id, a.run AS valid_from_run, b.run AS valid_to_run
FROM spans JOIN runs a ON a.n = spans.f LEFT JOIN runs b ON b.n = spans.t + 1"""

LAYER_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'raw' AS layer, '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _LANDED]
    + [f"SELECT 'silver', '{n}', count(*) FROM ({sql}) s" for n, sql in (
        ("silver_deals", silver.SILVER_DEALS_SQL), ("silver_crm_companies", silver.SILVER_CRM_COMPANIES_SQL),
        ("silver_pm_companies", silver.SILVER_PM_COMPANIES_SQL), ("silver_users", silver.SILVER_USERS_SQL),
        ("silver_task_statuses", silver.SILVER_TASK_STATUSES_SQL),
        ("silver_task_types", silver.SILVER_TASK_TYPES_SQL), ("silver_lists", silver.SILVER_LISTS_SQL),
        ("silver_tasks", silver.SILVER_TASKS_SQL),
        ("silver_company_users", silver.SILVER_COMPANY_USERS_SQL))])

DANGLING_REFERENCE_REPORT_SQL = f"""
WITH d AS ({silver.SILVER_DEALS_SQL}), c AS ({silver.SILVER_CRM_COMPANIES_SQL}),
     p AS ({silver.SILVER_PM_COMPANIES_SQL}), t AS ({silver.SILVER_TASKS_SQL}),
     s AS ({silver.SILVER_TASK_STATUSES_SQL}), y AS ({silver.SILVER_TASK_TYPES_SQL}),
     u AS ({silver.SILVER_USERS_SQL}),
     refs AS (
       SELECT 'silver_deals' AS table_name, 'crm_company_id' AS column_name, crm_company_id AS v,
              crm_company_id IN (SELECT crm_company_id FROM c) AS hit FROM d
       UNION ALL SELECT 'silver_pm_companies', 'crm_company_id', crm_company_id,
              crm_company_id IN (SELECT crm_company_id FROM c) FROM p
       UNION ALL SELECT 'silver_tasks', 'pm_company_id', pm_company_id,
              pm_company_id IN (SELECT pm_company_id FROM p) FROM t
       UNION ALL SELECT 'silver_tasks', 'task_status_id', task_status_id,
              task_status_id IN (SELECT status_id FROM s) FROM t
       UNION ALL SELECT 'silver_tasks', 'task_type_id', task_type_id,
              task_type_id IN (SELECT type_id FROM y) FROM t
       UNION ALL SELECT 'silver_tasks', 'assigned_user_id', assigned_user_id,
              assigned_user_id IN (SELECT user_id FROM u) FROM t
       UNION ALL SELECT 'silver_tasks', 'created_by_user_id', created_by_user_id,
              created_by_user_id IN (SELECT user_id FROM u) FROM t
       UNION ALL SELECT 'silver_tasks', 'closed_by_user_id', closed_by_user_id,
              closed_by_user_id IN (SELECT user_id FROM u) FROM t)
SELECT table_name, column_name, count(v) AS non_null,
       count(v) FILTER (WHERE NOT hit) AS dangling,
       count(DISTINCT v) FILTER (WHERE NOT hit) AS distinct_dangling
FROM refs GROUP BY table_name, column_name"""


def task_status_presence(pm_tasks: DataFrame) -> DataFrame:
    """Per (task id, run): the task's status in that run (smallest non-NULL status id)."""
    live = pm_tasks.where(F.col("id").isNotNull() & ~F.coalesce(F.col("is_archived"), F.lit(False)))
    return live.groupBy("id", "run").agg(F.min("status_id").alias("status_id"))
