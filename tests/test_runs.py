"""Landed runs: published whole, replaced by reruns, and loaded with few unreadable lines at most."""

import glob
import tempfile

import pytest
from pyspark.sql import types as T

from onramp import jobs

NEW, OLD = "20250314T180010Z", "20250313T060010Z"
SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])


@pytest.fixture
def base():
    return tempfile.mkdtemp(prefix="land-")


def _rows(df):
    return sorted((tuple(r) for r in df.select("run", "id", "n").collect()), key=repr)


def test_preview_shows_one_record_with_its_fields(spark):
    root = tempfile.mkdtemp(prefix="source-")
    tasks = spark.createDataFrame([("1", ["a"]), ("2", None)], "id string, list_ids array<string>")
    tasks.write.parquet(f"{root}/pm_tasks.parquet")
    shown = jobs.preview_raw_record(spark, root)
    assert shown.schema == tasks.schema and shown.count() == 1 and shown.first() in tasks.collect()
