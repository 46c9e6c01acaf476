"""Replaying the journey as it stood at each landed snapshot, in one plan.

Replay points are the runs of the deal, company and task tables.  For each
table, every point is mapped to the table's newest run at or before it (a
carry-forward over the short, sorted list of runs), and each landed row is
copied to the points at which its run is current; most runs are current
for one or two points, so the data grows by a small factor.  Every id and
join key is then prefixed with its point, which lets the ordinary silver,
customer and journey models compute all points at once: rows of different
points can never meet in a join or group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onramp.functions.parsing import run_time
from onramp.plans import gold, journey, silver
from onramp.sources.tables import Tables

REPLAY_TABLES = ("crm_deals", "crm_companies", "pm_companies", "pm_tasks")
SEP = "\u0001"


def replay_points(tables: dict[str, DataFrame]) -> DataFrame:
    """Every run of the replayed tables, as (point)."""
    runs = None
    for df in tables.values():
        r = df.select(F.col("run").alias("point")).where(F.col("point").isNotNull())
        runs = r if runs is None else runs.unionByName(r)
    return runs.distinct()


def current_run_at(table: DataFrame, points: DataFrame) -> DataFrame:
    """(point, run): the table's newest run at or before each point.

    Runs and points are merged into one time-ordered list and the last run
    seen is carried forward to each point; a run equal to a point counts as
    before it.  Both lists are one row per extract, so this single ordered
    window stays small.
    """
    runs = table.select(F.col("run").alias("t")).where(F.col("t").isNotNull()).distinct()
    merged = (runs.select("t", F.col("t").alias("run"), F.lit(0).alias("is_point"))
              .unionByName(points.select(F.col("point").alias("t"), F.lit(None).cast("string").alias("run"),
                                         F.lit(1).alias("is_point"))))
    w = Window.orderBy("t", "is_point").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("current", F.last("run", ignorenulls=True).over(w))
    return (carried.where((F.col("is_point") == 1) & F.col("current").isNotNull())
                   .select(F.col("t").alias("point"), F.col("current").alias("run")))


def rows_at_points(table: DataFrame, points: DataFrame) -> DataFrame:
    """The table's rows, each copied to the points at which its run is current.

    A table has few runs, each a full snapshot, so dealing its rows out by run would
    send a whole snapshot to one task.  The list of runs, one row per extract and
    point, is broadcast instead, and the rows stay where they were read.
    """
    return table.join(F.broadcast(current_run_at(table, points)), "run")


def _tag(col: str) -> F.Column:
    """Prefix a key with its replay point (NULL stays NULL)."""
    return F.when(F.col(col).isNotNull(), F.concat(F.col("point"), F.lit(SEP), F.col(col).cast("string")))


def journey_status_by_run(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """Status counts of won deals as they stood at every landed run."""
    t = Tables(spark, root)
    tables = {n: t.landed(n) for n in REPLAY_TABLES}
    points = replay_points(tables)
    deals = rows_at_points(tables["crm_deals"], points).withColumn("id", _tag("id")).withColumn(
        "company_id_tagged", _tag("company_id"))
    companies = rows_at_points(tables["crm_companies"], points).withColumn("id", _tag("id"))
    pm = (rows_at_points(tables["pm_companies"], points)
          .withColumn("id", _tag("id")).withColumn("crm_id", _tag("crm_id")))
    tasks = (rows_at_points(tables["pm_tasks"], points)
             .withColumn("id", _tag("id")).withColumn("assigned_company_id", _tag("assigned_company_id")))

    d = silver.silver_deals(deals.drop("company_id").withColumnRenamed("company_id_tagged", "company_id"),
                            as_of, newest_only=False)
    customers = gold.dim_customers(silver.silver_crm_companies(companies, as_of, newest_only=False),
                                   silver.silver_pm_companies(pm, as_of, newest_only=False), as_of)
    milestones = journey.task_milestones(silver.silver_tasks(tasks, as_of, newest_only=False))
    j = journey.journey_one_customer_per_crm_id(d, customers, milestones)
    counts = (j.select(F.substring_index("deal_id", SEP, 1).alias("run"), "implementation_status")
               .groupBy("run", "implementation_status").agg(F.count(F.lit(1)).alias("deals")))
    return counts.select("run", run_time("run").alias("run_time"), "implementation_status", "deals")
