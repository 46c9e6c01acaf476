"""Stored tables, versioned publishing, landing round trips and the page upsert."""

import os
import tempfile

from pyspark.sql import functions as F

from onramp import jobs
from onramp.plans import refresh
from onramp.sources.landing import publish_table, read_table_version
from tests.compare import rows_of_spark


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_refresh_all_stores_every_table_in_order(spark, sf001):
    store = _fresh("store-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.refresh_all(spark, sf001, store=store).collect()}
    assert set(counts) == set(refresh.CRM_SILVER + refresh.PM_SILVER + refresh.GOLD) | {"customer_journey_summary"}
    for name in ("silver_tasks", "fact_implementation_milestones", "customer_journey_summary"):
        stored = read_table_version(spark, store, name)
        assert stored.count() == counts[name]
    assert rows_of_spark(read_table_version(spark, store, "fact_deals")) == \
        rows_of_spark(jobs.fact_deals(spark, sf001))
    again = {r["table_name"]: r["row_count"] for r in jobs.refresh_all(spark, sf001, store=store).collect()}
    assert again == counts
    assert rows_of_spark(read_table_version(spark, store, "customer_journey_summary")) == \
        rows_of_spark(jobs.customer_journey_summary(spark, sf001))
    view = refresh.register_journey_view(spark, store)
    assert spark.sql(f"SELECT count(*) FROM {view}").first()[0] == counts["customer_journey_summary"]


def test_uncommitted_version_is_never_read(spark):
    store = _fresh("store-")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    publish_table(df, store, "t")
    # A version whose data was written but which never got its marker.
    df.union(df).write.parquet(os.path.join(store, "t", "v=99999999T999999999999Z-ffffffff", "data"))
    assert read_table_version(spark, store, "t").count() == 2


def test_upsert_replaces_inserts_deletes_and_is_idempotent(spark):
    store = _fresh("store-")
    current = spark.createDataFrame(
        [("t1", "c1", "Old", "s1", 1, None, None), ("t2", "c1", "Keep", "s1", 2, None, None),
         ("t3", "c2", "Drop", "s2", 3, None, None)],
        "task_id string, pm_company_id string, task_title string, task_status_id string, "
        "task_number long, created_at timestamp, completed_at timestamp")
    recs = spark.createDataFrame([
        ("tasks", "t1", "2025-01-02T00:00:00Z", '{"id":"t1","name":"New","number":"7","is_archived":false}'),
        ("tasks", "t1", "2025-01-01T00:00:00Z", '{"id":"t1","name":"Older"}'),
        ("tasks", "t3", None, '{"id":"t3","is_archived":true}'),
        ("tasks", "t4", "", '{"id":"t4","name":"Added","close_date":"2025-01-03"}'),
        ("users", "t2", "2030-01-01T00:00:00Z", '{"id":"t2","name":"not a task"}'),
    ], "entity string, id string, change_time string, record string")
    once = refresh.upsert_tasks(current, recs)
    rows = {r["task_id"]: (r["task_title"], r["task_number"], r["origin"]) for r in once.collect()}
    assert rows == {"t1": ("New", 7, "pages"), "t2": ("Keep", 2, "silver"), "t4": ("Added", None, "pages")}
    folder = publish_table(once, store, "tasks_merged")
    twice = refresh.upsert_tasks(spark.read.parquet(folder), recs)
    assert rows_of_spark(twice) == rows_of_spark(once)
