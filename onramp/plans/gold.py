"""Gold star schema: four dimensions and two facts built from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions.rules import (customer_stage, milestone_status, milestone_type,
                                    milestone_type_sql, size_cohort, size_cohort_sql)
from onramp.operators.lookup import left_lookup
from onramp.plans import silver
from onramp.plans import sqlparts as q
from onramp.plans.params import DEFAULT_AS_OF
from onramp.plans.silver import as_of_ts

def dim_customers(crm_companies: DataFrame, pm_companies: DataFrame, as_of: str,
                  linked_only: bool = False) -> DataFrame:
    """Customers resolved across both systems by CRM id (a full outer match).

    ``crm_companies`` and ``pm_companies`` are the silver tables.  k tracker
    companies naming one CRM id give k rows.  With ``linked_only`` tracker
    companies without a CRM id are left out.

    The full outer match is written as tracker companies left-joined to CRM
    companies plus the CRM companies no tracker company names.  Unlike a full
    outer join, the left join lets adaptive execution split a CRM id that a
    large share of tracker companies point at, and tracker companies without
    a CRM id spread over all partitions instead of meeting on one.
    """
    c = crm_companies.select(F.col("crm_company_id").alias("c_id"),
                             F.col("company_name").alias("c_name"),
                             "domain", F.col("create_date").alias("crm_created_at"))
    p = pm_companies.select("pm_company_id", F.col("crm_company_id").alias("p_crm"),
                            F.col("company_name").alias("p_name"))
    if linked_only:
        p = p.where(F.col("p_crm").isNotNull())
    tracked = left_lookup(p, c, "p_crm", "c_id",
                          [("c_id", "c_id"), ("c_name", "c_name"), ("domain", "domain"),
                           ("crm_created_at", "crm_created_at")])
    named = p.where(F.col("p_crm").isNotNull()).select(F.col("p_crm").alias("_named"))
    crm_only = (c.join(named, c["c_id"] == named["_named"], "left_anti")
                 .select("c_id", "c_name", "domain", "crm_created_at",
                         F.lit(None).cast("string").alias("pm_company_id"),
                         F.lit(None).cast("string").alias("p_crm"),
                         F.lit(None).cast("string").alias("p_name")))
    matched = tracked.unionByName(crm_only)
    return matched.select(
        F.coalesce("p_crm", "c_id").alias("customer_key"),
        F.col("c_id").alias("crm_company_id"),
        "pm_company_id",
        F.coalesce("p_name", "c_name").alias("customer_name"),
        "domain", "crm_created_at",
        customer_stage("pm_company_id", "c_id").alias("customer_stage"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def dim_users(users: DataFrame, as_of: str) -> DataFrame:
    return users.select("user_id", "email", "first_name", "last_name", "full_name",
                        as_of_ts(as_of).alias("loaded_at"))


def dim_task_statuses(statuses: DataFrame, as_of: str) -> DataFrame:
    return statuses.select("status_id", "status_name", "status_icon", "status_state",
                           as_of_ts(as_of).alias("loaded_at"))


def dim_task_types(types: DataFrame, as_of: str) -> DataFrame:
    return types.select("type_id", "type_name", "type_icon", as_of_ts(as_of).alias("loaded_at"))


FACT_DEALS_COLUMNS = [
    "deal_id", "crm_company_id", "customer_name", "customer_stage", "deal_name",
    "deal_amount", "implementation_cost", "daily_routes", "deal_stage", "pipeline",
    "close_date", "create_date", "last_modified_date", "customer_size_cohort",
    "deal_url", "company_url", "loaded_at",
]


def fact_deals(deals: DataFrame, customers: DataFrame, as_of: str) -> DataFrame:
    """Each silver deal with its customers' names and stages and a fleet cohort.

    A CRM id held by k tracker companies gives the deal k rows.
    """
    withc = left_lookup(deals.drop("loaded_at"), customers, "crm_company_id", "crm_company_id",
                        [("customer_name", "customer_name"), ("customer_stage", "customer_stage")])
    return withc.select(
        *[c for c in FACT_DEALS_COLUMNS if c not in ("customer_size_cohort", "loaded_at")],
        size_cohort("daily_routes").alias("customer_size_cohort"),
        as_of_ts(as_of).alias("loaded_at"),
    ).select(*FACT_DEALS_COLUMNS)


FACT_MILESTONE_COLUMNS = [
    "task_id", "pm_company_id", "crm_company_id", "customer_name", "customer_stage",
    "task_title", "task_description", "task_number", "project_id", "project_stage_id",
    "task_status", "status_state", "task_type", "assigned_user_id", "assigned_to",
    "assigned_to_email", "created_by_user_id", "created_by", "closed_by_user_id",
    "closed_by", "timeframe", "created_at", "completed_at", "milestone_status",
    "milestone_type", "visibility", "jira_key", "list_ids", "foreign_list_ids", "loaded_at",
]


def task_fact_core(tasks: DataFrame, customers: DataFrame, statuses: DataFrame) -> DataFrame:
    """Silver tasks with their customer, status, progress and milestone label.

    The part of the task fact that reports on progress need; it skips the
    type and people lookups.
    """
    t = tasks.drop("loaded_at")
    t = left_lookup(t, customers, "pm_company_id", "pm_company_id",
                    [("crm_company_id", "crm_company_id"), ("customer_name", "customer_name"),
                     ("customer_stage", "customer_stage")])
    t = left_lookup(t, statuses, "task_status_id", "status_id",
                    [("status_name", "task_status"), ("status_state", "status_state")])
    return (t.withColumn("milestone_status", milestone_status("completed_at", "status_state"))
             .withColumn("milestone_type", milestone_type("task_title")))


def fact_implementation_milestones(tasks: DataFrame, customers: DataFrame,
                                   statuses: DataFrame, types: DataFrame,
                                   users: DataFrame, as_of: str,
                                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Each live task with its customer, status, type, people, progress and label.

    ``keep`` names extra task columns to carry through (reports use it to
    avoid joining the fact back to its own tasks).
    """
    t = task_fact_core(tasks, customers, statuses)
    t = left_lookup(t, types, "task_type_id", "type_id", [("type_name", "task_type")])
    t = left_lookup(t, users, "assigned_user_id", "user_id",
                    [("full_name", "assigned_to"), ("email", "assigned_to_email")])
    t = left_lookup(t, users, "created_by_user_id", "user_id", [("full_name", "created_by")])
    t = left_lookup(t, users, "closed_by_user_id", "user_id", [("full_name", "closed_by")])
    t = t.withColumn("loaded_at", as_of_ts(as_of))
    return t.select(*FACT_MILESTONE_COLUMNS, *keep)


# ---------------------------------------------------------------------------
# Reference SQL of the gold models, built on the silver reference SQL.
# ---------------------------------------------------------------------------
def _dim_customers_sql(linked_only: bool) -> str:
    p_filter = "WHERE crm_company_id IS NOT NULL" if linked_only else ""
    return q.with_ctes(
        [("c", silver.SILVER_CRM_COMPANIES_SQL),
         ("p", f"SELECT * FROM ({silver.SILVER_PM_COMPANIES_SQL}) x {p_filter}")],
        """SELECT coalesce(p.crm_company_id, c.crm_company_id) AS customer_key,
                  c.crm_company_id, p.pm_company_id,
                  coalesce(p.company_name, c.company_name) AS customer_name,
                  c.domain, c.create_date AS crm_created_at,
                  CASE WHEN p.pm_company_id IS NOT NULL THEN 'Implementation'
                       WHEN c.crm_company_id IS NOT NULL THEN 'Sales Only'
                       ELSE 'Unknown' END AS customer_stage,
                  """ + q.ts(DEFAULT_AS_OF) + """ AS loaded_at
           FROM c FULL OUTER JOIN p ON c.crm_company_id = p.crm_company_id""")


DIM_CUSTOMERS_SQL = _dim_customers_sql(False)
DIM_CUSTOMERS_LINKED_SQL = _dim_customers_sql(True)
DIM_USERS_SQL = f"SELECT user_id, email, first_name, last_name, full_name, loaded_at FROM ({silver.SILVER_USERS_SQL}) u"
DIM_TASK_STATUSES_SQL = (f"SELECT status_id, status_name, status_icon, status_state, loaded_at "
                         f"FROM ({silver.SILVER_TASK_STATUSES_SQL}) s")
DIM_TASK_TYPES_SQL = f"SELECT type_id, type_name, type_icon, loaded_at FROM ({silver.SILVER_TASK_TYPES_SQL}) t"

FACT_DEALS_SQL = q.with_ctes(
    [("d", silver.SILVER_DEALS_SQL), ("k", DIM_CUSTOMERS_SQL)],
    f"""SELECT d.deal_id, d.crm_company_id, k.customer_name, k.customer_stage, d.deal_name,
               d.deal_amount, d.implementation_cost, d.daily_routes, d.deal_stage, d.pipeline,
               d.close_date, d.create_date, d.last_modified_date,
               {size_cohort_sql('d.daily_routes')} AS customer_size_cohort,
               d.deal_url, d.company_url, d.loaded_at
        FROM d LEFT JOIN k ON k.crm_company_id = d.crm_company_id""")

FACT_IMPLEMENTATION_MILESTONES_SQL = q.with_ctes(
    [("t", silver.SILVER_TASKS_SQL), ("k", DIM_CUSTOMERS_SQL), ("s", DIM_TASK_STATUSES_SQL),
     ("y", DIM_TASK_TYPES_SQL), ("u", DIM_USERS_SQL)],
    f"""SELECT t.task_id, t.pm_company_id, k.crm_company_id, k.customer_name, k.customer_stage,
               t.task_title, t.task_description, t.task_number, t.project_id, t.project_stage_id,
               s.status_name AS task_status, s.status_state, y.type_name AS task_type,
               t.assigned_user_id, au.full_name AS assigned_to, au.email AS assigned_to_email,
               t.created_by_user_id, cu.full_name AS created_by,
               t.closed_by_user_id, xu.full_name AS closed_by,
               t.timeframe, t.created_at, t.completed_at,
               CASE WHEN t.completed_at IS NOT NULL OR s.status_state = 'done' THEN 'Completed'
                    WHEN s.status_state = 'in_progress' THEN 'In Progress'
                    ELSE 'Not Started' END AS milestone_status,
               {milestone_type_sql('t.task_title')} AS milestone_type,
               t.visibility, t.jira_key, t.list_ids, t.foreign_list_ids, t.loaded_at
        FROM t
        LEFT JOIN k ON k.pm_company_id = t.pm_company_id
        LEFT JOIN s ON s.status_id = t.task_status_id
        LEFT JOIN y ON y.type_id = t.task_type_id
        LEFT JOIN u au ON au.user_id = t.assigned_user_id
        LEFT JOIN u cu ON cu.user_id = t.created_by_user_id
        LEFT JOIN u xu ON xu.user_id = t.closed_by_user_id""")
