"""Stored histories: runs that land later, changed runs, stops between writes, restored runs."""

import tempfile

import pytest
from pyspark.sql import functions as F

from onramp import jobs
from onramp.plans import history, quality
from onramp.sources.landing import publish_table
from onramp.sources.tables import read_landed
from tests.compare import assert_same, rows_of_spark


@pytest.fixture(scope="module")
def tasks(spark, sf0001):
    return read_landed(spark, sf0001, "pm_tasks")


@pytest.fixture(scope="module")
def runs(tasks):
    return sorted(r["run"] for r in tasks.select("run").distinct().collect())


def test_compacted_snapshots_match_sql(spark, scale_root):
    root, con = scale_root
    assert_same(jobs.compact_task_snapshots(spark, root), con, history.COMPACT_TASK_SNAPSHOTS_SQL, "compact_task_snapshots")


def test_runs_that_land_one_by_one_give_the_same_histories(tasks, runs):
    store = tempfile.mkdtemp(prefix="history-")
    for run in runs:
        landed = tasks.where(F.col("run") <= run)
        status = history.advance_task_status_history(landed, store)
        compact = history.compact_task_snapshots(landed, store)
    assert rows_of_spark(status) == rows_of_spark(quality.task_status_history(tasks))
    at_once = history.compact_task_snapshots(tasks, tempfile.mkdtemp(prefix="history-"))
    assert rows_of_spark(compact) == rows_of_spark(at_once)


def test_a_stop_between_two_writes_repeats_nothing(spark, tasks, runs):
    store = tempfile.mkdtemp(prefix="history-")
    history.advance_task_status_history(tasks.where(F.col("run") < runs[-1]), store)
    # What a run leaves that stops after it wrote the ended intervals.
    left = spark.createDataFrame([("1", "2", runs[0], runs[-1])], "id string, status_id string, valid_from_run string, valid_to_run string")
    publish_table(left, f"{store}/task_status_history", "closed")
    got = history.advance_task_status_history(tasks, store)
    assert rows_of_spark(got) == rows_of_spark(quality.task_status_history(tasks))


def test_a_part_that_lands_late_renews_the_history(tasks, runs):
    store = tempfile.mkdtemp(prefix="history-")
    history.advance_task_status_history(tasks.where((F.col("run") != runs[0]) | (F.crc32("id") % 2 == 0)), store)
    got = history.advance_task_status_history(tasks, store)
    assert rows_of_spark(got) == rows_of_spark(quality.task_status_history(tasks))


def test_every_run_can_be_restored(tasks, runs):
    compact = history.compact_task_snapshots(tasks, tempfile.mkdtemp(prefix="history-"))
    for run in runs:
        rows = (compact.where((F.col("first_run") <= run) & (F.col("last_run") >= run))
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
        landed = tasks.where(F.col("run") == run)
        assert rows_of_spark(rows.select(*history.TASK_COLUMNS)) == rows_of_spark(landed.select(*history.TASK_COLUMNS))
