"""The onboarding journey of each won deal.

Milestone dates belong to the tracker company: for each company, the latest
completion time of each of nine milestones.  A deal reaches them through its
CRM company and the tracker companies linked to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions.parsing import utc_day_diff
from onramp.functions.rules import (OTHER, PIVOT_MILESTONES, implementation_status,
                                    implementation_status_sql, milestone_type, size_cohort,
                                    size_cohort_sql)
from onramp.operators.lookup import left_lookup
from onramp.operators.pivot import latest_time_pivot
from onramp.plans import gold, silver
from onramp.plans import sqlparts as q

DATE_COLUMNS = [prefix + "_date" for _, prefix in PIVOT_MILESTONES]

JOURNEY_COLUMNS = [
    "deal_id", "crm_company_id", "pm_company_id", "customer_name", "customer_size_cohort",
    "deal_amount", "implementation_cost", "daily_routes", "close_date",
    "welcome_email_date", "im_assignment_date", "welcome_call_date", "project_plan_date",
    "data_pull_date", "training_date", "data_signoff_date", "golive_date", "cs_handoff_date",
    "implementation_status", "days_close_to_golive", "days_golive_to_cs", "deal_url", "company_url",
]


def company_milestone_dates(milestones: DataFrame) -> DataFrame:
    """Per tracker company, the latest completion time of each pivoted milestone.

    ``milestones`` are fact_implementation_milestones rows.  Rows labelled
    'Other' or without a company never reach a deal and are skipped.
    """
    rows = milestones.where((F.col("milestone_type") != F.lit(OTHER))
                            & F.col("pm_company_id").isNotNull()
                            & F.col("completed_at").isNotNull())
    return latest_time_pivot(rows, ["pm_company_id"], "milestone_type", "completed_at",
                             PIVOT_MILESTONES)


def _finish(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return (df.withColumn("implementation_status",
                          implementation_status("cs_handoff_date", "golive_date",
                                                "welcome_call_date", "welcome_email_date",
                                                "close_date"))
              .withColumn("days_close_to_golive", utc_day_diff("golive_date", "close_date"))
              .withColumn("days_golive_to_cs", utc_day_diff("cs_handoff_date", "golive_date"))
              .select(*JOURNEY_COLUMNS, *keep))


def customer_journey_summary(fact_deals: DataFrame, customers: DataFrame,
                             milestones: DataFrame) -> DataFrame:
    """Per fact_deals row and linked tracker company: milestone dates and durations.

    Customers are matched twice (once in fact_deals, once here), so a CRM id
    held by k tracker companies gives each deal k*k rows.
    """
    dates = company_milestone_dates(milestones)
    d = left_lookup(fact_deals, customers, "crm_company_id", "crm_company_id",
                    [("pm_company_id", "pm_company_id")])
    d = left_lookup(d, dates, "pm_company_id", "pm_company_id", [(c, c) for c in DATE_COLUMNS])
    return _finish(d)


def crm_onboarding(customers: DataFrame, milestones: DataFrame) -> DataFrame:
    """One row per CRM company: the customer shown and the milestone dates of all its tracker companies.

    The customer shown is the one with the smallest tracker id; each milestone
    date is the latest over all the CRM company's tracker companies.
    """
    linked = customers.where(F.col("crm_company_id").isNotNull())
    pick = (linked.groupBy("crm_company_id")
                  .agg(F.min(F.struct(F.col("pm_company_id").isNull().alias("no_pm"),
                                      F.col("pm_company_id").alias("pm"),
                                      F.col("customer_name").alias("name"))).alias("c"))
                  .select("crm_company_id", F.col("c.pm").alias("pm_company_id"),
                          F.col("c.name").alias("customer_name")))
    per_company = company_milestone_dates(milestones)
    crm_dates = (per_company.join(linked.where(F.col("pm_company_id").isNotNull())
                                        .select("pm_company_id", "crm_company_id"),
                                  "pm_company_id")
                            .groupBy("crm_company_id")
                            .agg(*[F.max(c).alias(c) for c in DATE_COLUMNS]))
    # Every CRM id with dates also has a picked customer.
    return pick.join(crm_dates, "crm_company_id", "left")


def deal_journeys(deals: DataFrame, onboarding: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per deal, with what ``crm_onboarding`` found for its CRM company.

    ``keep`` names extra deal columns to carry through.
    """
    d = deals.withColumn("customer_size_cohort", size_cohort("daily_routes"))
    d = left_lookup(d, onboarding, "crm_company_id", "crm_company_id",
                    [("pm_company_id", "pm_company_id"), ("customer_name", "customer_name")]
                    + [(c, c) for c in DATE_COLUMNS])
    return _finish(d, keep)


def journey_one_customer_per_crm_id(deals: DataFrame, customers: DataFrame,
                                    milestones: DataFrame) -> DataFrame:
    """One row per silver deal, merging all tracker companies of its CRM company."""
    return deal_journeys(deals, crm_onboarding(customers, milestones))


# ---------------------------------------------------------------------------
# Reference SQL of the journey models.
# ---------------------------------------------------------------------------
_PM_DATES = ("SELECT pm_company_id, " + ", ".join(
    f"max(CASE WHEN milestone_type = '{label}' THEN completed_at END) AS {prefix}_date"
    for label, prefix in PIVOT_MILESTONES)
    + " FROM m WHERE milestone_type <> 'Other' AND pm_company_id IS NOT NULL GROUP BY pm_company_id")

_FINISH = ("deal_id, crm_company_id, pm_company_id, customer_name, customer_size_cohort, "
           "deal_amount, implementation_cost, daily_routes, close_date, "
           + ", ".join(DATE_COLUMNS) + ", " + implementation_status_sql()
           + " AS implementation_status, "
           "CAST(date_diff('day', CAST(close_date AS DATE), CAST(golive_date AS DATE)) AS BIGINT)"
           " AS days_close_to_golive, "
           "CAST(date_diff('day', CAST(golive_date AS DATE), CAST(cs_handoff_date AS DATE)) AS BIGINT)"
           " AS days_golive_to_cs, deal_url, company_url")

CUSTOMER_JOURNEY_SUMMARY_SQL = q.with_ctes(
    [("f", gold.FACT_DEALS_SQL), ("k", gold.DIM_CUSTOMERS_SQL),
     ("m", gold.FACT_IMPLEMENTATION_MILESTONES_SQL), ("md", _PM_DATES),
     ("j", "SELECT f.deal_id, f.crm_company_id, k.pm_company_id, f.customer_name, "
           "f.customer_size_cohort, f.deal_amount, f.implementation_cost, f.daily_routes, "
           "f.close_date, " + ", ".join(f"md.{c}" for c in DATE_COLUMNS)
           + ", f.deal_url, f.company_url FROM f "
           "LEFT JOIN k ON f.crm_company_id = k.crm_company_id "
           "LEFT JOIN md ON k.pm_company_id = md.pm_company_id")],
    f"SELECT {_FINISH} FROM j")

JOURNEY_ONE_CUSTOMER_PER_CRM_ID_SQL = q.with_ctes(
    [("d", silver.SILVER_DEALS_SQL), ("k", gold.DIM_CUSTOMERS_SQL),
     ("m", gold.FACT_IMPLEMENTATION_MILESTONES_SQL), ("md", _PM_DATES),
     ("cd", "SELECT k.crm_company_id, " + ", ".join(f"max(md.{c}) AS {c}" for c in DATE_COLUMNS)
            + " FROM md JOIN k ON k.pm_company_id = md.pm_company_id"
              " WHERE k.crm_company_id IS NOT NULL GROUP BY k.crm_company_id"),
     ("pick", "SELECT crm_company_id, pm_company_id, customer_name FROM ("
              "SELECT *, row_number() OVER (PARTITION BY crm_company_id "
              "ORDER BY pm_company_id ASC NULLS LAST) AS rn FROM k "
              "WHERE crm_company_id IS NOT NULL) x WHERE rn = 1"),
     ("j", "SELECT d.deal_id, d.crm_company_id, pick.pm_company_id, pick.customer_name, "
           f"{size_cohort_sql('d.daily_routes')} AS customer_size_cohort, d.deal_amount, "
           "d.implementation_cost, d.daily_routes, d.close_date, "
           + ", ".join(f"cd.{c}" for c in DATE_COLUMNS)
           + ", d.deal_url, d.company_url FROM d "
             "LEFT JOIN pick ON pick.crm_company_id = d.crm_company_id "
             "LEFT JOIN cd ON cd.crm_company_id = d.crm_company_id")],
    f"SELECT {_FINISH} FROM j")


def task_milestones(tasks: DataFrame) -> DataFrame:
    """The milestone columns the journey needs, straight from silver tasks."""
    return tasks.select("pm_company_id", "completed_at", milestone_type("task_title").alias("milestone_type"))
