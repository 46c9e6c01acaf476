"""Scheduled refreshes: silver, then gold, then the journey summary.

Each stored table is published as a new committed version (see
:mod:`onramp.sources.landing`): readers keep seeing the previous version
until the new one is complete, a stop mid-way leaves only an uncommitted
folder that nobody reads, and a rerun with the same ``as_of`` publishes an
identical version.  Gold is built from the stored silver versions and the
facts from the stored dimensions, so each stage starts only after the one
before it has been published.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.parsing import iso_instant
from onramp.plans import gold, journey, silver
from onramp.sources.landing import publish_table, read_table_version
from onramp.sources.tables import Tables

# Tables of one stage are independent and are written concurrently.
PUBLISH_THREADS = 4

CRM_SILVER = ("silver_deals", "silver_crm_companies")
PM_SILVER = ("silver_pm_companies", "silver_users", "silver_task_statuses", "silver_task_types",
             "silver_company_users", "silver_lists", "silver_tasks")
GOLD = ("dim_customers", "dim_users", "dim_task_statuses", "dim_task_types", "fact_deals",
        "fact_implementation_milestones")


def _builders(t: Tables, as_of: str) -> dict[str, Callable[[], DataFrame]]:
    return {
        "silver_deals": lambda: silver.silver_deals(t.landed("crm_deals"), as_of),
        "silver_crm_companies": lambda: silver.silver_crm_companies(t.landed("crm_companies"), as_of),
        "silver_pm_companies": lambda: silver.silver_pm_companies(t.landed("pm_companies"), as_of),
        "silver_users": lambda: silver.silver_users(t.landed("pm_users"), as_of),
        "silver_task_statuses": lambda: silver.silver_task_statuses(t.landed("pm_task_statuses"), as_of),
        "silver_task_types": lambda: silver.silver_task_types(t.landed("pm_task_types"), as_of),
        "silver_company_users": lambda: silver.silver_company_users(t.raw("pm_pages"), as_of),
        "silver_lists": lambda: silver.silver_lists(t.landed("pm_lists"), as_of),
        "silver_tasks": lambda: silver.silver_tasks(t.landed("pm_tasks"), as_of),
    }


def _publish_all(spark: SparkSession, store: str, tables: dict[str, Callable[[], DataFrame]]):
    """Publish independent tables as concurrent Spark jobs; returns (name, rows) pairs."""
    def publish(item):
        name, build = item
        folder = publish_table(build(), store, name)
        return name, spark.read.parquet(folder).count()

    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        return list(pool.map(publish, tables.items()))


def _counts_frame(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count long")


def refresh_silver(spark: SparkSession, tables: Tables, store: str, as_of: str,
                   names: tuple[str, ...]) -> DataFrame:
    """Rebuild and publish the named silver tables; returns their row counts."""
    build = _builders(tables, as_of)
    return _counts_frame(spark, _publish_all(spark, store, {n: build[n] for n in names}))


def _stored(spark: SparkSession, store: str, name: str) -> DataFrame:
    df = read_table_version(spark, store, name)
    if df is None:
        raise RuntimeError(f"{name} has not been published to {store}")
    return df


def refresh_gold(spark: SparkSession, store: str, as_of: str) -> DataFrame:
    """Rebuild the star schema from the stored silver tables; dimensions first."""
    s = {n: _stored(spark, store, n) for n in CRM_SILVER + PM_SILVER}
    counts = _publish_all(spark, store, {
        "dim_customers": lambda: gold.dim_customers(s["silver_crm_companies"], s["silver_pm_companies"], as_of),
        "dim_users": lambda: gold.dim_users(s["silver_users"], as_of),
        "dim_task_statuses": lambda: gold.dim_task_statuses(s["silver_task_statuses"], as_of),
        "dim_task_types": lambda: gold.dim_task_types(s["silver_task_types"], as_of),
    })
    d = {n: _stored(spark, store, n) for n in GOLD[:4]}
    counts += _publish_all(spark, store, {
        "fact_deals": lambda: gold.fact_deals(s["silver_deals"], d["dim_customers"], as_of),
        "fact_implementation_milestones": lambda: gold.fact_implementation_milestones(
            s["silver_tasks"], d["dim_customers"], d["dim_task_statuses"], d["dim_task_types"],
            d["dim_users"], as_of),
    })
    return _counts_frame(spark, counts)


def refresh_journey(spark: SparkSession, store: str) -> DataFrame:
    """Store the journey summary computed from the stored gold tables."""
    g = {n: _stored(spark, store, n) for n in ("fact_deals", "dim_customers",
                                                "fact_implementation_milestones")}
    return _counts_frame(spark, _publish_all(spark, store, {
        "customer_journey_summary": lambda: journey.customer_journey_summary(
            g["fact_deals"], g["dim_customers"], g["fact_implementation_milestones"])}))


def register_journey_view(spark: SparkSession, store: str, name: str = "customer_journey_summary_view") -> str:
    """Name the journey summary as a view computed on read from the stored gold tables."""
    g = {n: _stored(spark, store, n) for n in ("fact_deals", "dim_customers",
                                                "fact_implementation_milestones")}
    journey.customer_journey_summary(g["fact_deals"], g["dim_customers"],
                                     g["fact_implementation_milestones"]).createOrReplaceTempView(name)
    return name


def refresh_all(spark: SparkSession, root: str, store: str, as_of: str) -> DataFrame:
    """Silver (CRM and tracker), then gold, then the journey summary, in order.

    Any failing stage raises, and later stages do not start.
    """
    tables = Tables(spark, root)
    parts = [refresh_silver(spark, tables, store, as_of, CRM_SILVER),
             refresh_silver(spark, tables, store, as_of, PM_SILVER),
             refresh_gold(spark, store, as_of),
             refresh_journey(spark, store)]
    rows = [tuple(r) for p in parts for r in p.collect()]
    return _counts_frame(spark, rows)


# --- merging page updates into stored tasks ---------------------------------

UPSERT_COLUMNS = ["task_id", "pm_company_id", "task_title", "task_status_id", "task_number",
                  "created_at", "completed_at", "origin"]
_TASK_RECORD = ("id string, assigned_company_id string, name string, status_id string, "
                "number string, creation_date string, close_date string, is_archived boolean")


def upsert_tasks(current: DataFrame, records: DataFrame) -> DataFrame:
    """Merge page task records into stored tasks by id.

    ``current`` has the upsert columns (``origin`` optional); ``records`` are
    normalised tracker records (entity, id, change_time, record).  Per id the
    record with the greatest change time wins; an archived one deletes the id.
    """
    tasks = records.where((F.col("entity") == "tasks") & F.col("id").isNotNull())
    best = (tasks.groupBy("id").agg(F.max(F.struct(
                F.col("change_time").isNotNull().alias("has"), F.col("change_time"),
                F.col("record"))).alias("b"))
                 .select(F.col("id").alias("task_id"), F.from_json("b.record", _TASK_RECORD).alias("r")))
    updates = best.where(~F.coalesce(F.col("r.is_archived"), F.lit(False))).select(
        "task_id", F.col("r.assigned_company_id").alias("pm_company_id"),
        F.col("r.name").alias("task_title"), F.col("r.status_id").alias("task_status_id"),
        F.col("r.number").try_cast("long").alias("task_number"),
        iso_instant("r.creation_date").alias("created_at"),
        iso_instant("r.close_date").alias("completed_at"), F.lit("pages").alias("origin"))
    base = current if "origin" in current.columns else current.withColumn("origin", F.lit("silver"))
    kept = base.select(*UPSERT_COLUMNS).join(best.select("task_id"), "task_id", "left_anti")
    return kept.unionByName(updates)
