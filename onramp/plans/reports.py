"""Reports over the silver tables, the star schema and the journey.

Each report is one grouped aggregate (or a stateless projection) over rows
the warehouse models produce; none of them collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.functions.parsing import iso_instant, iso_seconds, utc_date, utc_day_diff, week_start
from onramp.functions.rules import (MILESTONE_RULES, OTHER, PIVOT_MILESTONES, is_overdue,
                                    milestone_type, milestone_type_sql)
from onramp.functions.text import title_form
from onramp.plans import gold, journey, silver
from onramp.plans import sqlparts as q
from onramp.plans.params import DEFAULT_AS_OF
from onramp.operators.lookup import left_lookup

DAY_MICROS = 86_400 * 1_000_000


def plus_days(ts, days: int):
    """An instant moved by whole 24-hour days, independent of any time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(c) + F.lit(days * DAY_MICROS))


# --- tasks -----------------------------------------------------------------

def classify_task_milestones(tasks: DataFrame) -> DataFrame:
    """Each silver task with the milestone its title names."""
    return tasks.select("task_id", "task_title", milestone_type("task_title").alias("milestone_type"))


def default_rule_table(spark) -> DataFrame:
    """The built-in milestone rules as a (priority, label, pattern) table."""
    rows = [(i + 1, label, p) for i, (label, patterns) in enumerate(MILESTONE_RULES) for p in patterns]
    return spark.createDataFrame(rows, "priority int, label string, pattern string")


# Rules are found by a run of this many characters that they share with a title.
GRAM = 3


def _grams(text: Column) -> Column:
    """All runs of ``GRAM`` characters of a text, each once."""
    starts = F.sequence(F.lit(1), F.length(text) - (GRAM - 1))
    return F.when(F.length(text) >= GRAM, F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, GRAM))))


def milestone_rules_from_table(tasks: DataFrame, rules: DataFrame) -> DataFrame:
    """Label tasks with rules held in a (priority, label, pattern) table.

    Each distinct title is labelled once.  A rule is listed under the rarest run of
    characters in its pattern and tested only on titles that hold this run, so the
    work hardly grows with the number of rules.  Rules too short for that are tested on every title.
    """
    text = F.lower("pattern")
    like = F.concat(F.lit("%"), F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("_"), F.lit("\\_")), F.lit("%"))
    grams = F.flatten(F.array_compact(F.transform(F.split(text, "%"), _grams)))
    ordered = (rules.where(F.col("pattern").isNotNull())
               .select(F.struct("priority", "label", like.alias("pattern")).alias("rule"), grams.alias("grams")).distinct())
    listed = ordered.select("rule", F.explode("grams").alias("gram"))
    common = listed.groupBy("gram").agg(F.count("*").alias("n"))
    index = listed.join(common, "gram").groupBy("rule").agg(F.min_by("gram", F.struct("n", "gram")).alias("gram"))
    short = ordered.where(F.size("grams") == 0).agg(F.sort_array(F.collect_list("rule"))).scalar()

    titles = tasks.select(F.lower("task_title").alias("title")).where("title IS NOT NULL").distinct()
    found = titles.select("title", F.explode(_grams(F.col("title"))).alias("gram")).join(index, "gram").select("title", "rule")
    tested = titles.withColumn("short", short).select("title", F.explode("short").alias("rule"))
    labels = (found.unionByName(tested).where(F.call_function("like", F.col("title"), F.col("rule.pattern")))
              .groupBy("title").agg(F.min("rule").alias("rule")).select("title", "rule.label"))
    labelled = left_lookup(tasks.select("task_id", F.lower("task_title").alias("title")), labels, "title", "title", [("label", "label")])
    return labelled.select("task_id", F.coalesce("label", F.lit(OTHER)).alias("milestone_type"))


def task_days_to_complete(tasks: DataFrame) -> DataFrame:
    """Calendar days (UTC) each task took from creation to completion."""
    return tasks.select("task_id", "created_at", "completed_at",
                        utc_day_diff("completed_at", "created_at").alias("days_to_complete"))


def overdue_flags(kept_task_rows: DataFrame, as_of: str) -> DataFrame:
    """Kept landed task rows with due time, completion time and overdue flag."""
    due = iso_instant("due_date")
    done = iso_instant("close_date")
    return kept_task_rows.select(
        F.col("id").alias("task_id"), due.alias("due_at"), done.alias("completed_at"),
        is_overdue(done, due, iso_instant(F.lit(as_of))).alias("is_overdue"))


def task_timeframe_split(tasks: DataFrame) -> DataFrame:
    """Each task's timeframe array split into a start and an end time."""
    tf = F.col("timeframe")
    return tasks.select("task_id",
                        iso_seconds(F.try_element_at(tf, F.lit(1))).alias("timeframe_start"),
                        iso_seconds(F.try_element_at(tf, F.lit(2))).alias("timeframe_end"))


def task_list_bridge(tasks: DataFrame) -> DataFrame:
    """One row per task and distinct non-NULL list id it names.

    Tasks are already one row per id, so de-duplicating inside each array is
    enough: no shuffle is needed.
    """
    return (tasks.select("task_id", F.explode(F.array_distinct("list_ids")).alias("list_id"))
                 .where(F.col("list_id").isNotNull()))


def list_owner_bridge(kept_list_rows: DataFrame) -> DataFrame:
    """One row per list and distinct non-NULL owning user id."""
    return (kept_list_rows.select(F.col("id").alias("list_id"),
                                  F.explode(F.array_distinct("owner_user_ids")).alias("user_id"))
                          .where(F.col("user_id").isNotNull()))


def list_task_counts(tasks: DataFrame, lists: DataFrame) -> DataFrame:
    """Per list named by a task: its name, project, live tasks and open tasks."""
    bridge = (tasks.select("task_id", "completed_at",
                           F.explode(F.array_distinct("list_ids")).alias("list_id"))
                   .where(F.col("list_id").isNotNull()))
    counts = bridge.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("completed_at").isNull(), F.lit(1))).alias("open_tasks"))
    named = left_lookup(counts, lists, "list_id", "list_id",
                        [("list_name", "list_name"), ("project_id", "project_id")])
    return named.select("list_id", "list_name", "project_id", "tasks", "open_tasks")


# --- star schema -----------------------------------------------------------

def customer_stage_counts(customers: DataFrame) -> DataFrame:
    """Customers per stage."""
    return customers.groupBy("customer_stage").agg(F.count(F.lit(1)).alias("customers"))


def milestone_completion_rates(milestones: DataFrame) -> DataFrame:
    """Per milestone type: tasks, progress counts, completed share and customers."""
    st = F.col("milestone_status")
    return (milestones.groupBy("milestone_type").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(st == "Completed", 1)).alias("completed"),
        F.count(F.when(st == "In Progress", 1)).alias("in_progress"),
        F.count(F.when(st == "Not Started", 1)).alias("not_started"),
        F.count_distinct("pm_company_id").alias("customers"))
        .withColumn("completed_share", F.col("completed") / F.col("tasks"))
        .select("milestone_type", "tasks", "completed", "in_progress", "not_started",
                "completed_share", "customers"))


def assignee_workload(milestones_with_overdue: DataFrame) -> DataFrame:
    """Per assignee (all unassigned tasks in one row): open, completed, overdue, customers."""
    st = F.col("milestone_status")
    return milestones_with_overdue.groupBy("assigned_user_id").agg(
        F.max("assigned_to").alias("assigned_to"),
        F.count(F.when(st != "Completed", 1)).alias("open_tasks"),
        F.count(F.when(st == "Completed", 1)).alias("completed_tasks"),
        F.count(F.when(F.col("is_overdue"), 1)).alias("overdue_tasks"),
        F.count_distinct("pm_company_id").alias("customers"))


def customer_task_rollup(milestones: DataFrame) -> DataFrame:
    """Per tracker company (unassigned tasks in one row): totals, progress, milestones."""
    reached = F.when(F.col("completed_at").isNotNull() & (F.col("milestone_type") != OTHER),
                     F.col("milestone_type"))
    return milestones.groupBy("pm_company_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.count(F.lit(1)).alias("tasks"),
        F.count(F.when(F.col("milestone_status") == "Completed", 1)).alias("completed"),
        F.min("created_at").alias("first_created_at"),
        F.max("completed_at").alias("last_completed_at"),
        F.count_distinct(reached).alias("milestones_reached"))


# --- journey ---------------------------------------------------------------

def golive_duration_by_cohort(journey: DataFrame) -> DataFrame:
    """Days from close to go-live per fleet cohort, each deal once."""
    d = F.col("days_close_to_golive")
    return journey.groupBy("customer_size_cohort").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("golive_date").alias("deals_live"),
        F.avg(d).alias("avg_days"), F.min(d).alias("min_days"), F.max(d).alias("max_days"))


def golive_share_over_time(journey: DataFrame, as_of: str) -> DataFrame:
    """Share of won deals that are live so many days after close, per fleet cohort.

    Deals that still wait count up to the days they have waited (a Kaplan-Meier curve), so
    recent deals don't make onboarding look slower or faster than it is.  Customers that
    were live before the deal closed are left out.
    """
    now = F.lit(as_of).cast("timestamp")
    live = F.coalesce(F.col("golive_date") <= now, F.lit(False))
    days = F.when(live, F.col("days_close_to_golive")).otherwise(utc_day_diff(now, "close_date"))
    known = journey.where((F.col("close_date") <= now) & (F.coalesce("days_close_to_golive", F.lit(0)) >= 0))
    cohort = Window.partitionBy("customer_size_cohort")
    steps = (known.groupBy("customer_size_cohort", days.alias("days")).agg(F.count("*").alias("n"), F.count_if(live).alias("golives"))
             .withColumn("at_risk", F.sum("n").over(cohort.orderBy(F.desc("days")))).where("golives > 0"))
    waiting = F.product(1 - F.col("golives") / F.col("at_risk")).over(cohort.orderBy("days"))
    return steps.select("customer_size_cohort", "days", "at_risk", "golives", (1 - waiting).alias("share_live"))


def golive_vs_expected(journey: DataFrame, days: int = 30) -> DataFrame:
    """Actual go-live against close date plus ``days``."""
    expected = plus_days("close_date", days)
    return journey.select("deal_id", "close_date", expected.alias("expected_golive_date"),
                          "golive_date",
                          utc_day_diff("golive_date", expected).alias("days_late"))


def implementation_status_by_month(journey: DataFrame) -> DataFrame:
    """Deals and amounts per month of close and onboarding status."""
    month = F.trunc(utc_date("close_date"), "month")
    return journey.groupBy(month.alias("close_month"), "implementation_status").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("deal_amount").alias("total_amount"))


def onboarding_funnel_counts(journey: DataFrame) -> DataFrame:
    """Deals that reached each of the nine milestones (milestones independent)."""
    agg = journey.agg(F.count(F.lit(1)).alias("deals"),
                      *[F.count(f"{p}_date").alias(p) for _, p in PIVOT_MILESTONES])
    pairs = ", ".join(f"'{p}', {p}" for _, p in PIVOT_MILESTONES)
    long = agg.selectExpr("deals", f"stack({len(PIVOT_MILESTONES)}, {pairs}) AS (milestone, deals_reached)")
    return long.select("milestone", F.col("deals_reached").cast("long"), "deals",
                       F.when(F.col("deals") > 0, F.col("deals_reached") / F.col("deals")).alias("share"))


def deals_without_onboarding(journey: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Deals closed more than ``days`` before ``as_of`` whose onboarding has not started."""
    now = iso_instant(F.lit(as_of))
    late = (F.col("implementation_status") == "Pending Start") & (F.col("close_date") < plus_days(now, -days))
    return journey.where(late).select(
        "deal_id", "crm_company_id", "pm_company_id", "customer_name", "close_date",
        utc_day_diff(now, F.col("close_date")).alias("days_since_close"))


def weekly_onboarding_throughput(journey: DataFrame) -> DataFrame:
    """Per ISO week: deals closed, go-lives and CS handoffs."""
    events = F.array(
        F.struct(week_start(utc_date("close_date")).alias("w"), F.lit(1).alias("c"), F.lit(0).alias("g"), F.lit(0).alias("h")),
        F.struct(week_start(utc_date("golive_date")).alias("w"), F.lit(0).alias("c"), F.lit(1).alias("g"), F.lit(0).alias("h")),
        F.struct(week_start(utc_date("cs_handoff_date")).alias("w"), F.lit(0).alias("c"), F.lit(0).alias("g"), F.lit(1).alias("h")))
    e = journey.select(F.explode(events).alias("e")).where(F.col("e.w").isNotNull())
    return e.groupBy(F.col("e.w").alias("week_start")).agg(
        F.sum("e.c").cast("long").alias("deals_closed"),
        F.sum("e.g").cast("long").alias("golives"),
        F.sum("e.h").cast("long").alias("handoffs"))


def revenue_by_cohort_and_status(journey: DataFrame) -> DataFrame:
    """Deal value and implementation cost per cohort and status, each deal once."""
    return journey.groupBy("customer_size_cohort", "implementation_status").agg(
        F.count(F.lit(1)).alias("deals"),
        F.sum("deal_amount").alias("total_amount"),
        F.sum("implementation_cost").alias("total_implementation_cost"))


def approx_distinct_assignees(milestones: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per tracker company: exact task count and an estimate of distinct assignees.

    Uses mergeable HLL sketches (2^lg_k buckets, about 0.8% standard error at
    the default), combined map-side.  A sketch stays in exact list mode while a
    company has few distinct assignees, so small counts come out exact.
    """
    return (milestones.where(F.col("pm_company_id").isNotNull())
                      .groupBy("pm_company_id").agg(
                          F.count(F.lit(1)).alias("tasks"),
                          F.hll_sketch_estimate(F.hll_sketch_agg("assigned_user_id", lg_k))
                           .cast("long").alias("assignees")))


def golive_days_quantiles_approx(journey: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of close-to-go-live days per cohort."""
    d = F.col("days_close_to_golive")
    return (journey.where(d.isNotNull()).groupBy("customer_size_cohort").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx(d, 0.9, accuracy).cast("long").alias("p90")))


def crm_link_conflicts(pm_companies: DataFrame, crm_companies: DataFrame,
                       deals: DataFrame) -> DataFrame:
    """CRM ids claimed by two or more tracker companies."""
    claims = (pm_companies.where(F.col("crm_company_id").isNotNull())
                          .groupBy("crm_company_id")
                          .agg(F.count(F.lit(1)).alias("tracker_companies"),
                               F.sort_array(F.collect_list("pm_company_id")).alias("pm_company_ids"))
                          .where(F.col("tracker_companies") >= 2))
    known = crm_companies.select("crm_company_id", F.lit(True).alias("known"))
    deal_counts = (deals.where(F.col("crm_company_id").isNotNull())
                        .groupBy("crm_company_id").agg(F.count(F.lit(1)).alias("deals")))
    out = claims.join(known, "crm_company_id", "left").join(deal_counts, "crm_company_id", "left")
    return out.select("crm_company_id", "tracker_companies", "pm_company_ids",
                      F.coalesce("known", F.lit(False)).alias("known_in_crm"),
                      F.coalesce("deals", F.lit(0)).cast("long").alias("deals"))


def other_title_heavy_hitters(classified: DataFrame, share: float = 0.0045) -> DataFrame:
    """Most frequent forms of titles no milestone rule recognises.

    Counts are exact (a partial aggregate per title form, combined after one
    shuffle); forms holding at least ``share`` of all unrecognised titles are
    reported, which sits between the must-report and must-not-report bounds
    of 0.5% and 0.4%.
    """
    other = classified.where((F.col("milestone_type") == OTHER) & F.col("task_title").isNotNull())
    total = other.select(F.count(F.lit(1))).scalar()
    counts = other.groupBy(title_form("task_title").alias("title_form")).agg(
        F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= total * F.lit(share))


# ---------------------------------------------------------------------------
# Reference SQL of the exact reports, over views named after the tables.
# ---------------------------------------------------------------------------
_TASKS = f"({silver.SILVER_TASKS_SQL})"
_FACT = f"({gold.FACT_IMPLEMENTATION_MILESTONES_SQL})"
_JOURNEY = f"({journey.JOURNEY_ONE_CUSTOMER_PER_CRM_ID_SQL})"
_NOW = q.ts(DEFAULT_AS_OF)


def _day_diff(later: str, earlier: str) -> str:
    return f"CAST(date_diff('day', CAST({earlier} AS DATE), CAST({later} AS DATE)) AS BIGINT)"


def _iso_seconds(text: str) -> str:
    head = f"substr({text}, 1, 19)"
    return (f"coalesce(CASE WHEN regexp_matches({head}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN TRY_CAST({head} AS TIMESTAMP) END, "
            f"CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({text} AS TIMESTAMP) END)")


CLASSIFY_TASK_MILESTONES_SQL = (f"SELECT task_id, task_title, {milestone_type_sql('task_title')} "
                                f"AS milestone_type FROM {_TASKS} t")
MILESTONE_RULES_FROM_TABLE_SQL = (f"SELECT task_id, {milestone_type_sql('task_title')} "
                                  f"AS milestone_type FROM {_TASKS} t")
TASK_DAYS_TO_COMPLETE_SQL = (f"SELECT task_id, created_at, completed_at, "
                             f"{_day_diff('completed_at', 'created_at')} AS days_to_complete FROM {_TASKS} t")
OVERDUE_TASKS_SQL = f"""
SELECT id AS task_id, {q.iso('due_date')} AS due_at, {q.iso('close_date')} AS completed_at,
       coalesce({q.iso('close_date')} IS NULL AND {q.iso('due_date')} IS NOT NULL
                AND {q.iso('due_date')} < {_NOW}, FALSE) AS is_overdue
FROM ({silver.KEPT_TASKS_SQL}) k"""
TASK_TIMEFRAME_SPLIT_SQL = (f"SELECT task_id, {_iso_seconds('timeframe[1]')} AS timeframe_start, "
                            f"{_iso_seconds('timeframe[2]')} AS timeframe_end FROM {_TASKS} t")
TASK_LIST_BRIDGE_SQL = (f"SELECT DISTINCT task_id, list_id FROM (SELECT task_id, unnest(list_ids) AS list_id "
                        f"FROM {_TASKS} t) b WHERE list_id IS NOT NULL")
LIST_OWNER_BRIDGE_SQL = f"""
SELECT DISTINCT list_id, user_id FROM (
  SELECT id AS list_id, unnest(owner_user_ids) AS user_id
  FROM {q.pick_one(q.newest('pm_lists'), '', q.nulls_last('subject_id, name, owner_user_ids, timeframe'))} l
) b WHERE user_id IS NOT NULL"""
LIST_TASK_COUNTS_SQL = f"""
WITH b AS (SELECT DISTINCT task_id, list_id, completed_at FROM (
             SELECT task_id, completed_at, unnest(list_ids) AS list_id FROM {_TASKS} t) x
           WHERE list_id IS NOT NULL),
     c AS (SELECT list_id, count(*) AS tasks, count(*) FILTER (WHERE completed_at IS NULL) AS open_tasks
           FROM b GROUP BY list_id)
SELECT c.list_id, l.list_name, l.project_id, c.tasks, c.open_tasks
FROM c LEFT JOIN ({silver.SILVER_LISTS_SQL}) l ON l.list_id = c.list_id"""

CUSTOMER_STAGE_COUNTS_SQL = (f"SELECT customer_stage, count(*) AS customers FROM ({gold.DIM_CUSTOMERS_SQL}) k "
                             f"GROUP BY customer_stage")
MILESTONE_COMPLETION_RATES_SQL = f"""
SELECT milestone_type, count(*) AS tasks,
       count(*) FILTER (WHERE milestone_status = 'Completed') AS completed,
       count(*) FILTER (WHERE milestone_status = 'In Progress') AS in_progress,
       count(*) FILTER (WHERE milestone_status = 'Not Started') AS not_started,
       count(*) FILTER (WHERE milestone_status = 'Completed') / count(*) AS completed_share,
       count(DISTINCT pm_company_id) AS customers
FROM {_FACT} m GROUP BY milestone_type"""
ASSIGNEE_WORKLOAD_SQL = f"""
SELECT m.assigned_user_id, max(m.assigned_to) AS assigned_to,
       count(*) FILTER (WHERE m.milestone_status <> 'Completed') AS open_tasks,
       count(*) FILTER (WHERE m.milestone_status = 'Completed') AS completed_tasks,
       count(*) FILTER (WHERE o.is_overdue) AS overdue_tasks,
       count(DISTINCT m.pm_company_id) AS customers
FROM {_FACT} m JOIN ({OVERDUE_TASKS_SQL}) o ON o.task_id = m.task_id
GROUP BY m.assigned_user_id"""
CUSTOMER_TASK_ROLLUP_SQL = f"""
SELECT pm_company_id, max(customer_name) AS customer_name, count(*) AS tasks,
       count(*) FILTER (WHERE milestone_status = 'Completed') AS completed,
       min(created_at) AS first_created_at, max(completed_at) AS last_completed_at,
       count(DISTINCT CASE WHEN completed_at IS NOT NULL AND milestone_type <> 'Other'
                           THEN milestone_type END) AS milestones_reached
FROM {_FACT} m GROUP BY pm_company_id"""
CRM_LINK_CONFLICTS_SQL = f"""
WITH p AS ({silver.SILVER_PM_COMPANIES_SQL}),
     c AS ({silver.SILVER_CRM_COMPANIES_SQL}),
     d AS ({silver.SILVER_DEALS_SQL}),
     claims AS (SELECT crm_company_id, count(*) AS tracker_companies,
                       list_sort(list(pm_company_id)) AS pm_company_ids
                FROM p WHERE crm_company_id IS NOT NULL GROUP BY crm_company_id HAVING count(*) >= 2)
SELECT claims.crm_company_id, tracker_companies, pm_company_ids,
       EXISTS (SELECT 1 FROM c WHERE c.crm_company_id = claims.crm_company_id) AS known_in_crm,
       (SELECT count(*) FROM d WHERE d.crm_company_id = claims.crm_company_id) AS deals
FROM claims"""

GOLIVE_DURATION_BY_COHORT_SQL = f"""
SELECT customer_size_cohort, count(*) AS deals, count(golive_date) AS deals_live,
       avg(days_close_to_golive) AS avg_days, min(days_close_to_golive) AS min_days,
       max(days_close_to_golive) AS max_days
FROM {_JOURNEY} j GROUP BY customer_size_cohort"""
GOLIVE_SHARE_OVER_TIME_SQL = f"""
WITH deals AS (
       SELECT customer_size_cohort AS c, coalesce(golive_date <= TIMESTAMP '2025-03-14 18:00:00', false) AS live,
              CASE WHEN golive_date <= TIMESTAMP '2025-03-14 18:00:00' THEN days_close_to_golive
                   ELSE date_diff('day', CAST(close_date AS DATE), DATE '2025-03-14') END AS days
       FROM {_JOURNEY} j
       WHERE close_date <= TIMESTAMP '2025-03-14 18:00:00' AND (days_close_to_golive IS NULL OR days_close_to_golive >= 0)),
     steps AS (
       SELECT c, days, count(*) AS golives,
              (SELECT count(*) FROM deals d WHERE d.c IS NOT DISTINCT FROM g.c AND d.days >= g.days) AS at_risk
       FROM deals g WHERE live GROUP BY c, days)
SELECT c AS customer_size_cohort, days, at_risk, golives,
       1 - (SELECT product(1 - e.golives / e.at_risk) FROM steps e
            WHERE e.c IS NOT DISTINCT FROM s.c AND e.days <= s.days) AS share_live
FROM steps s"""
GOLIVE_VS_EXPECTED_SQL = f"""
SELECT deal_id, close_date, close_date + INTERVAL 30 DAY AS expected_golive_date, golive_date,
       {_day_diff('golive_date', 'close_date + INTERVAL 30 DAY')} AS days_late
FROM {_JOURNEY} j"""
IMPLEMENTATION_STATUS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', CAST(close_date AS DATE)) AS DATE) AS close_month,
       implementation_status, count(*) AS deals, sum(deal_amount) AS total_amount
FROM {_JOURNEY} j GROUP BY 1, 2"""
ONBOARDING_FUNNEL_COUNTS_SQL = f"""
WITH j AS {_JOURNEY}
""" + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS milestone, count({p}_date) AS deals_reached, count(*) AS deals, "
    f"CASE WHEN count(*) > 0 THEN count({p}_date) / count(*) END AS share FROM j"
    for _, p in PIVOT_MILESTONES)
DEALS_WITHOUT_ONBOARDING_SQL = f"""
SELECT deal_id, crm_company_id, pm_company_id, customer_name, close_date,
       {_day_diff(_NOW, 'close_date')} AS days_since_close
FROM {_JOURNEY} j
WHERE implementation_status = 'Pending Start' AND close_date < {_NOW} - INTERVAL 30 DAY"""
WEEKLY_ONBOARDING_THROUGHPUT_SQL = f"""
WITH j AS {_JOURNEY},
     e AS (SELECT CAST(date_trunc('week', CAST(close_date AS DATE)) AS DATE) AS w, 1 AS c, 0 AS g, 0 AS h FROM j
           UNION ALL SELECT CAST(date_trunc('week', CAST(golive_date AS DATE)) AS DATE), 0, 1, 0 FROM j
           UNION ALL SELECT CAST(date_trunc('week', CAST(cs_handoff_date AS DATE)) AS DATE), 0, 0, 1 FROM j)
SELECT w AS week_start, CAST(sum(c) AS BIGINT) AS deals_closed, CAST(sum(g) AS BIGINT) AS golives,
       CAST(sum(h) AS BIGINT) AS handoffs
FROM e WHERE w IS NOT NULL GROUP BY w"""
REVENUE_BY_COHORT_AND_STATUS_SQL = f"""
SELECT customer_size_cohort, implementation_status, count(*) AS deals,
       sum(deal_amount) AS total_amount, sum(implementation_cost) AS total_implementation_cost
FROM {_JOURNEY} j GROUP BY 1, 2"""


# --- onboarding follow-up ---------------------------------------------------

def missing_onboarding_steps(deals: DataFrame, customers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per customer still in onboarding and milestone not reached: its tasks and who holds them.

    Customers are those with a tracker company and a deal, until their handoff to
    customer success.  A step that nobody has planned has no tasks and no assignees.
    """
    labels = [label for label, _ in PIVOT_MILESTONES]
    planned = (tasks.where(F.col("milestone_type").isin(labels)).groupBy("pm_company_id", "milestone_type")
               .agg(F.max(F.col("milestone_status") == "Completed").alias("reached"), F.count("*").alias("tasks"),
                    F.array_sort(F.collect_set("assigned_user_id")).alias("assignees")))
    handed_over = planned.where((F.col("milestone_type") == "CS Handoff") & F.col("reached"))
    steps = (customers.where("pm_company_id is not null").join(deals, "crm_company_id", "left_semi")
             .join(handed_over, "pm_company_id", "left_anti")
             .select("pm_company_id", "customer_name", F.explode(F.array(*map(F.lit, labels))).alias("milestone_type")))
    return (steps.join(planned, ["pm_company_id", "milestone_type"], "left")
            .where(~F.coalesce("reached", F.lit(False)))
            .select("pm_company_id", "customer_name", "milestone_type", F.coalesce("tasks", F.lit(0)).alias("open_tasks"),
                    F.coalesce("assignees", F.array().cast("array<string>")).alias("assigned_user_ids")))


def stalled_onboardings(core: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Tracker companies with open tasks and no task completed in the last ``days``.

    ``core`` is the core task fact.  One row per such company: open tasks,
    the latest completion (NULL when nothing was ever completed) and days
    since it.
    """
    now = iso_instant(F.lit(as_of))
    per = (core.where(F.col("pm_company_id").isNotNull())
               .groupBy("pm_company_id").agg(
                   F.max("customer_name").alias("customer_name"),
                   F.count(F.when(F.col("milestone_status") != "Completed", 1)).alias("open_tasks"),
                   F.max("completed_at").alias("last_completed_at")))
    quiet = F.col("last_completed_at").isNull() | (F.col("last_completed_at") < plus_days(now, -days))
    return (per.where((F.col("open_tasks") > 0) & quiet)
               .select("pm_company_id", "customer_name", "open_tasks", "last_completed_at",
                       utc_day_diff(now, F.col("last_completed_at")).alias("days_since_completion")))


def milestone_cycle_times(core: DataFrame) -> DataFrame:
    """Per milestone type: completed tasks and exact median / 90th percentile of days to complete."""
    days = utc_day_diff("completed_at", "created_at")
    done = core.where(days.isNotNull()).select("milestone_type", days.alias("days"))
    return done.groupBy("milestone_type").agg(
        F.count(F.lit(1)).alias("completed_tasks"),
        F.percentile("days", 0.5).alias("median_days"),
        F.percentile("days", 0.9).alias("p90_days"))


_CORE = f"""(SELECT t.task_id, t.pm_company_id, k.customer_name, t.created_at, t.completed_at,
       CASE WHEN t.completed_at IS NOT NULL OR s.status_state = 'done' THEN 'Completed'
            WHEN s.status_state = 'in_progress' THEN 'In Progress' ELSE 'Not Started' END AS milestone_status,
       {milestone_type_sql('t.task_title')} AS milestone_type
FROM {_TASKS} t LEFT JOIN ({gold.DIM_CUSTOMERS_SQL}) k ON k.pm_company_id = t.pm_company_id
LEFT JOIN ({gold.DIM_TASK_STATUSES_SQL}) s ON s.status_id = t.task_status_id)"""

MISSING_ONBOARDING_STEPS_SQL = f"""
WITH d AS ({silver.SILVER_DEALS_SQL}), k AS ({gold.DIM_CUSTOMERS_SQL}), m AS ({gold.FACT_IMPLEMENTATION_MILESTONES_SQL}),
     steps(step) AS (VALUES {", ".join(f"('{label}')" for label, _ in PIVOT_MILESTONES)})
SELECT k.pm_company_id, k.customer_name, step AS milestone_type, count(m.task_id) AS open_tasks,
       coalesce(list_sort(list(DISTINCT m.assigned_user_id) FILTER (WHERE m.assigned_user_id IS NOT NULL)), [])
         AS assigned_user_ids
FROM k CROSS JOIN steps LEFT JOIN m ON m.pm_company_id = k.pm_company_id AND m.milestone_type = step
WHERE k.pm_company_id IS NOT NULL AND k.crm_company_id IN (SELECT crm_company_id FROM d)
  AND k.pm_company_id NOT IN (SELECT pm_company_id FROM m WHERE milestone_type = 'CS Handoff'
                              AND milestone_status = 'Completed' AND pm_company_id IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE m.milestone_status = 'Completed') = 0"""

STALLED_ONBOARDINGS_SQL = f"""
WITH per AS (SELECT pm_company_id, max(customer_name) AS customer_name,
                    count(*) FILTER (WHERE milestone_status <> 'Completed') AS open_tasks,
                    max(completed_at) AS last_completed_at
             FROM {_CORE} c WHERE pm_company_id IS NOT NULL GROUP BY pm_company_id)
SELECT pm_company_id, customer_name, open_tasks, last_completed_at,
       {_day_diff(_NOW, 'last_completed_at')} AS days_since_completion
FROM per
WHERE open_tasks > 0 AND (last_completed_at IS NULL OR last_completed_at < {_NOW} - INTERVAL 30 DAY)"""

MILESTONE_CYCLE_TIMES_SQL = f"""
SELECT milestone_type, count(*) AS completed_tasks,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM (SELECT milestone_type, {_day_diff('completed_at', 'created_at')} AS days FROM {_CORE} c) x
WHERE days IS NOT NULL GROUP BY milestone_type"""
