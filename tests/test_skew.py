"""Hot keys: one company holding a third of the tasks, and many tasks without keys.

All rows are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from onramp.plans import gold, journey, reports

AS_OF = "2025-03-14T18:00:00Z"


def test_hot_company_and_null_keys_keep_every_row(spark):
    n = 3000
    rows = []
    for i in range(n):
        company = "hot" if i % 3 == 0 else (None if i % 3 == 1 else f"c{i % 50}")
        status = None if i % 7 == 0 else "s1"
        done = dt.datetime(2024, 1, 1) + dt.timedelta(days=i % 200) if i % 2 else None
        title = ["Go live", "Kickoff", "Send welcome email", "CS handoff", "Other work"][i % 5]
        rows.append((f"t{i}", company, title, status, done))
    tasks = spark.createDataFrame(
        rows, "task_id string, pm_company_id string, task_title string, task_status_id string, completed_at timestamp")
    for c in ("task_type_id", "assigned_user_id", "created_by_user_id", "closed_by_user_id",
              "task_description", "project_id", "project_stage_id", "visibility", "jira_key"):
        tasks = tasks.withColumn(c, F.lit(None).cast("string"))
    tasks = (tasks.withColumn("task_number", F.lit(None).cast("long"))
                  .withColumn("created_at", F.lit(None).cast("timestamp"))
                  .withColumn("timeframe", F.lit(None).cast("array<string>"))
                  .withColumn("list_ids", F.lit(None).cast("array<string>"))
                  .withColumn("foreign_list_ids", F.lit(None).cast("array<string>")))
    pm = spark.createDataFrame([("hot", "1", "Hot Co")] + [(f"c{k}", str(100 + k), f"C{k}") for k in range(50)],
                               "pm_company_id string, crm_company_id string, company_name string")
    crm = spark.createDataFrame([("1", "Hot", None)], "crm_company_id string, company_name string, domain string") \
        .withColumn("create_date", F.lit(None).cast("timestamp"))
    statuses = spark.createDataFrame([("s1", "Done", "x", "done")],
                                     "status_id string, status_name string, status_icon string, status_state string")
    types = spark.createDataFrame([], "type_id string, type_name string, type_icon string")
    users = spark.createDataFrame([], "user_id string, email string, first_name string, last_name string, full_name string")
    customers = gold.dim_customers(crm, pm, AS_OF)
    fact = gold.fact_implementation_milestones(tasks, customers, statuses, types, users, AS_OF)
    assert fact.count() == n
    assert fact.where(F.col("pm_company_id") == "hot").count() == n // 3
    assert fact.where(F.col("customer_name").isNull()).count() == n // 3
    rollup = {r["pm_company_id"]: r["tasks"] for r in reports.customer_task_rollup(fact).collect()}
    assert rollup["hot"] == n // 3 and rollup[None] == n // 3
    dates = journey.company_milestone_dates(journey.task_milestones(tasks)).where("pm_company_id = 'hot'").first()
    hot_rows = [r for r in rows if r[1] == "hot" and r[4] is not None]
    assert dates["golive_date"] == max(r[4] for r in hot_rows if r[2] == "Go live")


def test_crm_id_claimed_by_a_third_of_tracker_companies(spark):
    pm_rows = [(f"p{i}", "X" if i % 3 == 0 else (None if i % 3 == 1 else f"u{i}"), f"P{i}") for i in range(300)]
    pm = spark.createDataFrame(pm_rows, "pm_company_id string, crm_company_id string, company_name string")
    crm_rows = [("X", "Ex", None)] + [(f"o{k}", f"O{k}", None) for k in range(10)] + [("u2", "U2", None)]
    crm = spark.createDataFrame(crm_rows, "crm_company_id string, company_name string, domain string") \
        .withColumn("create_date", F.lit(None).cast("timestamp"))
    dim = gold.dim_customers(crm, pm, AS_OF).collect()
    assert len(dim) == 300 + 10
    by_stage = {}
    for r in dim:
        by_stage[r["customer_stage"]] = by_stage.get(r["customer_stage"], 0) + 1
    assert by_stage == {"Implementation": 300, "Sales Only": 10}
    assert sum(1 for r in dim if r["crm_company_id"] == "X") == 100
    assert sum(1 for r in dim if r["customer_key"] is None) == 100
    linked = gold.dim_customers(crm, pm, AS_OF, linked_only=True).collect()
    assert len(linked) == 200 + 10 and all(r["customer_key"] is not None for r in linked)
