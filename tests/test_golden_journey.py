"""A hand-worked journey over small silver-level inputs built here.

Companies, deals and tasks are made up for the test.  CRM companies 1 Acme,
2 Birch, 3 Cedar; tracker companies sA (CRM 1), sB1 and sB2 (both CRM 2),
sX (CRM 99, unknown) and sN (no CRM id).
"""

import datetime as dt

from onramp.plans import gold, journey
from onramp.plans.params import DEFAULT_AS_OF

AS_OF = DEFAULT_AS_OF


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def build(spark):
    crm = spark.createDataFrame(
        [("1", "Acme", "acme.example"), ("2", "Birch", None), ("3", "Cedar", None)],
        "crm_company_id string, company_name string, domain string") \
        .selectExpr("*", "CAST(NULL AS timestamp) AS create_date")
    pm = spark.createDataFrame(
        [("sA", "1", "Acme Ops"), ("sB1", "2", "Birch East"), ("sB2", "2", "Birch West"),
         ("sX", "99", "Dangling"), ("sN", None, "Unlinked")],
        "pm_company_id string, crm_company_id string, company_name string")
    deals = spark.createDataFrame(
        [("d1", "1", 2, ts("2024-01-10 23:59:00")), ("d2", "2", 15, ts("2024-03-01 00:00:00")),
         ("d3", "3", None, ts("2024-05-01 00:00:00")), ("d4", "99", 50, ts("2024-06-01 00:00:00")),
         ("d5", None, 14, None)],
        "deal_id string, crm_company_id string, daily_routes long, close_date timestamp") \
        .selectExpr("*", "CAST(NULL AS string) AS deal_name", "CAST(NULL AS double) AS deal_amount",
                    "CAST(NULL AS double) AS implementation_cost", "CAST(NULL AS string) AS deal_stage",
                    "CAST(NULL AS string) AS pipeline", "CAST(NULL AS timestamp) AS create_date",
                    "CAST(NULL AS timestamp) AS last_modified_date", "CAST(NULL AS string) AS deal_url",
                    "CAST(NULL AS string) AS company_url")
    tasks = spark.createDataFrame(
        [("t1", "sA", "Go live", ts("2024-02-01 00:00:00"), "done"),
         ("t2", "sA", "Go-Live retry", ts("2024-02-10 00:01:00"), "done"),
         ("t3", "sA", "CS handoff kickoff", ts("2024-03-01 00:00:00"), "in_progress"),
         ("t4", "sB1", "Send welcome email", ts("2024-03-02 00:00:00"), "done"),
         ("t5", "sB1", "Kickoff", None, "done"),
         ("t6", "sB2", "Discovery call", ts("2024-03-05 00:00:00"), "done"),
         ("t7", "sX", "Go live", ts("2024-07-01 00:00:00"), "done"),
         ("t8", "sA", "Invoice", None, "in_progress"),
         ("t9", None, "Training", None, None)],
        "task_id string, pm_company_id string, task_title string, completed_at timestamp, state string")
    statuses = tasks.selectExpr("state AS status_id", "state AS status_name", "state AS status_icon",
                                "state AS status_state").where("state IS NOT NULL").distinct()
    t = tasks.selectExpr("task_id", "pm_company_id", "task_title", "state AS task_status_id",
                         "CAST(NULL AS string) AS task_type_id", "CAST(NULL AS string) AS assigned_user_id",
                         "CAST(NULL AS string) AS created_by_user_id", "CAST(NULL AS string) AS closed_by_user_id",
                         "CAST(NULL AS string) AS task_description", "CAST(NULL AS long) AS task_number",
                         "CAST(NULL AS string) AS project_id", "CAST(NULL AS string) AS project_stage_id",
                         "CAST(NULL AS array<string>) AS timeframe", "CAST(NULL AS timestamp) AS created_at",
                         "completed_at", "CAST(NULL AS string) AS visibility", "CAST(NULL AS string) AS jira_key",
                         "CAST(NULL AS array<string>) AS list_ids", "CAST(NULL AS array<string>) AS foreign_list_ids")
    types = spark.createDataFrame([], "type_id string, type_name string, type_icon string")
    users = spark.createDataFrame([], "user_id string, email string, first_name string, last_name string, full_name string")
    customers = gold.dim_customers(crm, pm, AS_OF)
    fact_deals = gold.fact_deals(deals, customers, AS_OF)
    milestones = gold.fact_implementation_milestones(t, customers, statuses, types, users, AS_OF)
    return deals, customers, fact_deals, milestones


def test_dimensions_and_facts(spark):
    _, customers, fact_deals, milestones = build(spark)
    stages = sorted(r["customer_stage"] for r in customers.collect())
    assert stages == ["Implementation"] * 5 + ["Sales Only"]
    keys = {r["pm_company_id"]: r["customer_key"] for r in customers.collect()}
    assert keys["sN"] is None and keys["sX"] == "99"
    assert fact_deals.count() == 6
    status = {r["task_id"]: r["milestone_status"] for r in milestones.collect()}
    assert status == {"t1": "Completed", "t2": "Completed", "t3": "Completed", "t4": "Completed",
                      "t5": "Completed", "t6": "Completed", "t7": "Completed", "t8": "In Progress",
                      "t9": "Not Started"}


def test_journey_summary_rows(spark):
    _, customers, fact_deals, milestones = build(spark)
    rows = journey.customer_journey_summary(fact_deals, customers, milestones).collect()
    got = sorted((r["deal_id"], r["pm_company_id"], r["customer_name"], r["implementation_status"],
                  r["days_close_to_golive"], r["days_golive_to_cs"]) for r in rows)
    assert got == sorted([
        ("d1", "sA", "Acme Ops", "Complete", 31, 20),
        ("d2", "sB1", "Birch East", "Started", None, None),
        ("d2", "sB1", "Birch West", "Started", None, None),
        ("d2", "sB2", "Birch East", "In Progress", None, None),
        ("d2", "sB2", "Birch West", "In Progress", None, None),
        ("d3", None, "Cedar", "Pending Start", None, None),
        ("d4", None, None, "Pending Start", None, None),
        ("d5", None, None, "Unknown", None, None),
    ], key=repr)


def test_one_row_per_deal(spark):
    deals, customers, _, milestones = build(spark)
    rows = {r["deal_id"]: r for r in journey.journey_one_customer_per_crm_id(deals, customers, milestones).collect()}
    assert len(rows) == 5
    assert rows["d2"]["pm_company_id"] == "sB1" and rows["d2"]["customer_name"] == "Birch East"
    assert rows["d2"]["implementation_status"] == "In Progress"
    assert rows["d1"]["days_close_to_golive"] == 31 and rows["d5"]["implementation_status"] == "Unknown"
