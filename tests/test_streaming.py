"""Streams end where the batch jobs are, and restarts neither lose nor repeat input."""

import tempfile

from onramp import jobs
from tests.compare import rows_of_spark


def test_deal_funnel_stream_equals_batch_and_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    first = jobs.stream_deal_funnel(spark, sf001, workdir=work)
    batch = jobs.crm_rejection_funnel(spark, sf001)
    assert rows_of_spark(first) == rows_of_spark(batch)
    again = jobs.stream_deal_funnel(spark, sf001, workdir=work)
    assert rows_of_spark(again) == rows_of_spark(batch)


def test_streams_read_tables_stored_as_folders(spark, sf001):
    import os
    base = tempfile.mkdtemp(prefix="folder-tables-")
    for name in ("crm_deal_pages", "pm_pages"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(3)
        table.write.parquet(os.path.join(base, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    got = jobs.stream_deal_funnel(spark, base, workdir=work)
    assert rows_of_spark(got) == rows_of_spark(jobs.crm_rejection_funnel(spark, sf001))
