"""Refresh silver tasks whenever a complete task run has been landed.

The stream watches the manifests of landed task runs, not the data files: a
run whose files are still arriving (possibly over several batches and folders)
has no manifest yet and is ignored.  Per batch, the newest
committed run is compared with the run behind the stored silver tasks; only
a newer run is published, so an older run that lands late never replaces a
newer one.  Progress lives in the stream checkpoint, the published run in a
small state table, so a restart resumes from the last completed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.plans import silver
from onramp.schemas import PM_TASK
from onramp.plans.params import BAD_PAGE_ALLOWANCE
from onramp.sources.landing import publish_table, read_table_version
from onramp.sources.runs import MANIFEST, load_runs, manifests

STATE_TABLE = "silver_tasks_run"


def refresh_tasks_on_commit(spark: SparkSession, base: str, store: str, checkpoint: str,
                            as_of: str) -> DataFrame:
    """Bring stored silver tasks up to the newest committed landed task run."""
    landed = spark.readStream.schema(MANIFEST).json(f"{base.rstrip('/')}/manifests/pm/tasks_search/v=*")

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        if batch.isEmpty():
            return
        run, version = manifests(spark, base, "pm", "tasks_search").agg(F.max("run"), F.max_by("version", "run")).first()
        state = read_table_version(spark, store, STATE_TABLE)
        if state is not None:
            done = state.collect()[0]
            if (done["run"], done["version"]) >= (run, version):
                return
        # Unreadable lines are skipped; more than the allowance fails the refresh.
        rows, _ = load_runs(spark, base, "pm", "tasks_search", PM_TASK, f"{store}/loaded", newest_only=True, allowance=BAD_PAGE_ALLOWANCE)
        publish_table(silver.silver_tasks(rows, as_of), store, "silver_tasks")
        publish_table(spark.createDataFrame([(run, version)], "run string, version string"),
                      store, STATE_TABLE)

    query = (landed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_table_version(spark, store, "silver_tasks")
