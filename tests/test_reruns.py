"""What happens between runs: parts, reruns, bookmarks, new data after the first run."""

import os
import tempfile

from pyspark.sql import functions as F

from onramp import jobs
from onramp.plans.reports import milestone_rules_from_table
from onramp.sources.landing import publish_table, read_table_version

STATE = "entity string, updated_after string"
PAGES = "entity string, run string, page_no long, landed_at timestamp, body string"


def _source(spark, bodies, bookmark="2025-01-01T00:00:00Z"):
    """A source folder with made-up tracker pages."""
    root = tempfile.mkdtemp(prefix="source-")
    rows = [("tasks", "20250314T180010Z", i, None, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{root}/pm_pages.parquet")
    spark.createDataFrame([("tasks", bookmark)], STATE).write.parquet(f"{root}/pm_sync_state.parquet")
    return root


def test_bookmarks_never_fall_when_an_older_extract_follows(spark):
    store, base = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="land-")
    for changed in ("2026-01-01T00:00:00Z", "2025-06-01T00:00:00Z"):
        root = _source(spark, ['[{"id":"1","updated_at":"%s"}]' % changed])
        jobs.ingest_pm(spark, root, store=store, base=base)
        assert read_table_version(spark, store, "pm_sync_state").first()["updated_after"] == "2026-01-01T00:00:00Z"


def test_quarantine_reports_pages_above_the_allowance(spark):
    root = _source(spark, ["{"] * 101)
    crm = "run string, page_no long, landed_at timestamp, body string"
    spark.createDataFrame([("r", 0, None, "{}")], crm).write.parquet(f"{root}/crm_deal_pages.parquet")
    store = tempfile.mkdtemp(prefix="quarantine-")
    rows = jobs.quarantine_bad_pages(spark, root, store=store).collect()
    assert len(rows) == 101 and all(r["over_allowance"] for r in rows)
    assert {r["body"] for r in read_table_version(spark, store, "bad_pages").collect()} == {"{"}


def test_upsert_sees_silver_tasks_that_came_after_the_first_merge(spark, sf001):
    store = tempfile.mkdtemp(prefix="store-")
    first = jobs.upsert_tasks_from_pages(spark, sf001, store=store)
    missing = first.where("origin = 'silver'").limit(1).collect()[0]["task_id"]
    publish_table(first.where(F.col("task_id") != missing), store, "tasks_merged")
    again = jobs.upsert_tasks_from_pages(spark, sf001, store=store)
    assert again.where(F.col("task_id") == missing).count() == 1
    assert again.count() == first.count()


def test_load_time_is_a_parameter(spark, sf001):
    for job in (jobs.silver_tasks, jobs.silver_users):
        (row,) = job(spark, sf001, as_of="2030-02-03T04:05:06Z").select(F.unix_seconds("loaded_at").alias("t")).distinct().collect()
        assert row["t"] == 1896321906


def test_rule_tables_have_no_size_limit(spark):
    rules = spark.range(6_000).select(F.col("id").cast("int").alias("priority"), F.concat(F.lit("L"), "id").alias("label"),
                                      F.concat(F.lit("step_"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("pattern"))
    tasks = spark.createDataFrame([("a", "Do STEP_05999 now"), ("b", "stepx00001"), ("c", None)], "task_id string, task_title string")
    got = {r["task_id"]: r["milestone_type"] for r in milestone_rules_from_table(tasks, rules).collect()}
    assert got == {"a": "L5999", "b": "Other", "c": "Other"}


def test_golive_is_never_predicted_in_the_past(spark, sf001):
    as_of = "2025-03-14T18:00:10Z"
    rows = jobs.golive_delay_model(spark, sf001, store=os.path.join(tempfile.mkdtemp(prefix="models-"), "m"), as_of=as_of)
    assert rows.count() > 0
    assert rows.where(F.col("predicted_golive_date") < F.lit("2025-03-14 18:00:10").cast("timestamp")).count() == 0
