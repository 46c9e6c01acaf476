"""The single-plan replay against recomputing the journey separately at every run."""

from pyspark.sql import functions as F

from onramp import jobs
from onramp.plans import gold, journey, replay, silver
from onramp.plans.params import DEFAULT_AS_OF
from onramp.sources.tables import Tables
from tests.compare import rows_of_spark


def brute_force(spark, root, as_of=DEFAULT_AS_OF):
    t = Tables(spark, root)
    names = ("crm_deals", "crm_companies", "pm_companies", "pm_tasks")
    points = sorted({r["run"] for n in names for r in t.landed(n).select("run").distinct().collect() if r["run"]})
    rows = []
    for p in points:
        def upto(name):
            return t.landed(name).where(F.col("run") <= F.lit(p))
        deals = silver.silver_deals(upto("crm_deals"), as_of)
        customers = gold.dim_customers(silver.silver_crm_companies(upto("crm_companies"), as_of),
                                       silver.silver_pm_companies(upto("pm_companies"), as_of), as_of)
        tasks = journey.task_milestones(silver.silver_tasks(upto("pm_tasks"), as_of))
        j = journey.journey_one_customer_per_crm_id(deals, customers, tasks)
        for r in j.groupBy("implementation_status").count().collect():
            rows.append((p, r["implementation_status"], r["count"]))
    return sorted(rows)


def test_replay_equals_recomputing_each_run(spark, sf001):
    got = sorted(tuple(r) for r in jobs.journey_status_by_run(spark, sf001)
                 .select("run", "implementation_status", "deals").collect())
    assert got == brute_force(spark, sf001)


def test_rows_of_one_run_are_not_dealt_to_one_task(spark):
    table = spark.range(0, 8000, numPartitions=8).withColumn("run", F.lit("20250314T060000Z"))
    points = spark.createDataFrame([("20250314T060000Z",), ("20250314T180000Z",)], "point string")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        per_task = [r["count"] for r in replay.rows_at_points(table, points).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert per_task == [2000] * 8
