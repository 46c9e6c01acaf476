"""Streams over raw API pages: the CRM funnel and the newest state of each task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.plans import ingest
from onramp.sources.keyed import DELETED, apply_changes, read_keyed
from onramp.sources.landing import publish_table, read_table_version
from onramp.sources.pages import page_records, record_change_time, record_id

CRM_PAGE_COLUMNS = "run string, page_no long, landed_at timestamp, body string"
PM_PAGE_COLUMNS = "entity string, run string, page_no long, landed_at timestamp, body string"


def page_stream(spark: SparkSession, table: str, schema: str, files_per_batch: int = 64) -> DataFrame:
    """A page table read as a stream of its files.

    A table stored as a folder of files is streamed as that folder; a table
    stored as a single file is streamed from its parent folder, restricted to
    that file name (the stream source watches folders, not files).
    """
    table = table.rstrip("/")
    name = table.rsplit("/", 1)[-1]
    files = spark.read.parquet(table).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if single_file:
        return reader.option("pathGlobFilter", name).parquet(table.rsplit("/", 1)[0])
    return reader.parquet(table)


def _run_batches(stream: DataFrame, mode: str, write: Callable[[DataFrame], None], checkpoint: str) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(lambda batch, _batch_id: write(batch))
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def deal_funnel_stream(pages: DataFrame, as_of: str) -> DataFrame:
    """Running rejection counts per CRM extract over a stream of deal pages.

    A page delivered twice counts once: repeats are dropped by (run, page_no)
    with their keys kept in the stream's state.
    """
    distinct = pages.dropDuplicates(["run", "page_no"])
    outcomes = ingest.crm_deal_outcomes(distinct, as_of, deduplicated=True)
    return ingest.crm_rejection_funnel(outcomes)


def latest_task_state_stream(pages: DataFrame) -> DataFrame:
    """The newest known record of every task over a stream of tracker pages.

    Per task id the record with the greatest change time (NULL or empty
    lowest) wins, ties going to the greatest record text, so arrival order,
    repeats and late pages do not change the result.
    """
    distinct = pages.dropDuplicates(["entity", "run", "page_no"]).where(F.col("entity") == "tasks")
    recs = (distinct.select(F.explode(page_records(F.col("body"))).alias("record"))
                    .select(record_id(F.col("record")).alias("task_id"),
                            record_change_time(F.col("record")).alias("change_time"), "record")
                    .where(F.col("task_id").isNotNull()))
    best = recs.groupBy("task_id").agg(F.max(F.struct(
        F.col("change_time").isNotNull().alias("has"), "change_time", "record")).alias("b"))
    return best.select("task_id", F.col("b.change_time").alias("change_time"), F.col("b.record").alias("record"))


def run_deal_funnel(spark: SparkSession, table: str, store: str, checkpoint: str, as_of: str) -> DataFrame:
    """Bring the stored CRM funnel up to date with every page file landed so far."""
    stream = deal_funnel_stream(page_stream(spark, table, CRM_PAGE_COLUMNS), as_of)
    _run_batches(stream, "complete", lambda batch: publish_table(batch, store, "deal_funnel"), checkpoint)
    return read_table_version(spark, store, "deal_funnel")


def run_latest_task_state(spark: SparkSession, table: str, store: str, checkpoint: str) -> DataFrame:
    """Bring the stored newest-task-state table up to date with every landed page file.

    Each batch writes only the tasks that its pages hold.  A batch that is repeated after a
    stop writes the same rows again, so nothing is counted twice.
    """
    def write(batch: DataFrame) -> None:
        apply_changes(batch.withColumn(DELETED, F.lit(False)), store, "latest_task_state", "task_id")

    stream = latest_task_state_stream(page_stream(spark, table, PM_PAGE_COLUMNS))
    _run_batches(stream, "update", write, checkpoint)
    return read_keyed(spark, store, "latest_task_state", "task_id")
