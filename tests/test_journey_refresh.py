"""The stored journey summary follows the snapshots and equals a full rebuild."""

import os
import tempfile

from pyspark.sql import functions as F

from onramp import jobs
from onramp.plans import journey_refresh
from onramp.sources.keyed import committed_parts, read_keyed
from onramp.sources.tables import read_landed, table_path
from tests.compare import assert_same, rows_of_spark


def _stored(spark, store):
    return read_keyed(spark, store, journey_refresh.JOURNEY, "deal_id")


def test_report_matches_sql_and_the_summary_a_rebuild(spark, scale_root):
    root, con = scale_root
    store = tempfile.mkdtemp(prefix="journey-")
    moved = jobs.refresh_journey_incrementally(spark, root, store=store)
    assert_same(moved, con, journey_refresh.REFRESH_JOURNEY_SQL, "refresh_journey_incrementally")
    assert rows_of_spark(_stored(spark, store)) == rows_of_spark(jobs.journey_one_customer_per_crm_id(spark, root))
    before = committed_parts(spark, store, journey_refresh.JOURNEY)
    files = sum(len(names) for *_, names in os.walk(store))
    assert rows_of_spark(jobs.refresh_journey_incrementally(spark, root, store=store)) == rows_of_spark(moved)
    assert committed_parts(spark, store, journey_refresh.JOURNEY) == before
    assert sum(len(names) for *_, names in os.walk(store)) == files


def test_snapshots_that_land_one_by_one(spark, sf0001):
    """Each table grows by its next run in turn; only deals that moved are written."""
    root, store = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="journey-")
    tables = {name: read_landed(spark, sf0001, name) for name in journey_refresh.SNAPSHOT_TABLES}
    runs = {name: sorted(r["run"] for r in df.select("run").distinct().collect()) for name, df in tables.items()}

    def land(name, upto):
        tables[name].where(F.col("run") <= runs[name][upto]).drop("run").write.mode("overwrite").parquet(table_path(root, name))

    for name in tables:
        land(name, -2)
    jobs.refresh_journey_incrementally(spark, root, store=store)
    for name in tables:
        old = {r["deal_id"]: r for r in _stored(spark, store).collect()}
        land(name, -1)
        report = {r["deal_id"] for r in jobs.refresh_journey_incrementally(spark, root, store=store).collect()}
        new = {r["deal_id"]: r for r in _stored(spark, store).collect()}
        assert rows_of_spark(_stored(spark, store)) == rows_of_spark(jobs.journey_one_customer_per_crm_id(spark, root))
        differing = {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        parts, state = committed_parts(spark, store, journey_refresh.JOURNEY)
        assert {r["deal_id"] for r in spark.read.parquet(state["moved"]).collect()} == differing
        assert report <= differing


def test_an_applied_run_that_has_changed_starts_anew(spark, sf0001):
    root, store = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="journey-")
    for name in journey_refresh.SNAPSHOT_TABLES:
        read_landed(spark, sf0001, name).drop("run").write.parquet(table_path(root, name))
    jobs.refresh_journey_incrementally(spark, root, store=store)
    deals = read_landed(spark, sf0001, "crm_deals").drop("run").where(F.crc32("id") % 2 == 0)
    deals.write.mode("overwrite").parquet(table_path(root, "crm_deals"))
    again = jobs.refresh_journey_incrementally(spark, root, store=store)
    fresh = jobs.refresh_journey_incrementally(spark, root, store=tempfile.mkdtemp(prefix="journey-"))
    assert rows_of_spark(again) == rows_of_spark(fresh)
    assert rows_of_spark(_stored(spark, store)) == rows_of_spark(jobs.journey_one_customer_per_crm_id(spark, root))
