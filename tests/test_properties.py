"""Invariants: deduplication is repeatable, funnels add up, bookmarks never fall."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onramp import jobs
from onramp.functions.parsing import iso_instant
from onramp.operators.snapshot import latest_per_key, one_per_key
from tests.compare import rows_of_spark

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.sampled_from(["2025-01-01T00:00:00Z", "2025-02-01T00:00:00Z", None, "junk"]),
                          st.sampled_from(["x", "y", None])), min_size=0, max_size=12)


@settings(max_examples=8, deadline=None)
@given(ROWS)
def test_latest_per_key_is_idempotent_and_order_free(spark, rows):
    df = spark.createDataFrame(rows, "id string, modified string, value string")
    once = latest_per_key(df, ["id"], iso_instant("modified"))
    reversed_input = spark.createDataFrame(list(reversed(rows)), df.schema)
    assert rows_of_spark(latest_per_key(reversed_input, ["id"], iso_instant("modified"))) == rows_of_spark(once)
    assert rows_of_spark(latest_per_key(once, ["id"], iso_instant("modified"))) == rows_of_spark(once)
    assert once.count() == len({r[0] for r in rows})


@settings(max_examples=8, deadline=None)
@given(ROWS)
def test_one_per_key_keeps_one_whole_input_row(spark, rows):
    df = spark.createDataFrame(rows, "id string, modified string, value string")
    picked = [tuple(r) for r in one_per_key(df, ["id"]).collect()]
    assert len(picked) == len({r[0] for r in rows})
    assert all(p in rows for p in picked)


def test_funnel_adds_up(spark, sf001):
    for r in jobs.crm_rejection_funnel(spark, sf001).collect():
        assert r["no_date"] + r["too_old"] + r["not_won"] + r["kept"] == r["scanned"]
        assert r["kept"] == jobs.ingest_crm(spark, sf001).count()


def test_bookmarks_never_fall(spark, sf001):
    for r in jobs.advance_sync_bookmarks(spark, sf001).collect():
        assert r["updated_after"] >= r["previous"]


def test_fact_has_one_row_per_silver_task(spark, sf001):
    fact = jobs.fact_implementation_milestones(spark, sf001)
    assert fact.count() == jobs.silver_tasks(spark, sf001).count()
    assert fact.select("task_id").distinct().count() == fact.count()
    assert fact.where(F.col("milestone_type").isNull()).count() == 0
