"""Runnable jobs: each takes a session and the folder holding the tables.

Every function here reads the tables it needs from ``root`` and returns a
DataFrame; the ones that store tables or land files do so under the shared
working folder (``spark.checkpoint.dir``) unless told otherwise.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.functions.parsing import iso_instant
from onramp.functions.rules import is_overdue
from onramp.operators.snapshot import newest_run_rows, one_per_key
from onramp.plans import (gold, history, ingest, journey, journey_refresh, matching, quality, raw_fields, refresh,
                          reports, silver)
from onramp.plans.params import (BAD_PAGE_ALLOWANCE, CRM_AS_OF, DEFAULT_AS_OF,
                                 EXPECTED_GOLIVE_DAYS, PM_AS_OF)
from onramp.session import shared_dir
from onramp.sources.keyed import read_keyed, store_keyed
from onramp.sources.landing import publish_table, read_table_version
from onramp.sources.pages import pm_page_status
from onramp.sources.runs import land_runs
from onramp.sources.tables import CRM_TABLES, LANDED_TABLES, LandedFiles, Tables, table_path


def _once(method):
    """Build a model's DataFrame once per Warehouse and reuse it."""
    name = method.__name__

    def wrapper(self, *args, **kwargs):
        key = (name, args, tuple(sorted(kwargs.items())))
        if key not in self._built:
            self._built[key] = method(self, *args, **kwargs)
        return self._built[key]

    wrapper.__name__ = name
    wrapper.__doc__ = method.__doc__
    return wrapper


class Warehouse:
    """Silver, gold and journey models over one folder of landed tables.

    Each model is planned once per instance and shared by every model that
    reads it, so a plan that uses a dimension three times carries one copy.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF):
        self.t = Tables(spark, root)
        self.spark = spark
        self.as_of = as_of
        self._built: dict = {}

    # silver
    @_once
    def silver_deals(self) -> DataFrame:
        return silver.silver_deals(self.t.landed("crm_deals"), self.as_of)

    @_once
    def silver_crm_companies(self) -> DataFrame:
        return silver.silver_crm_companies(self.t.landed("crm_companies"), self.as_of)

    @_once
    def silver_pm_companies(self) -> DataFrame:
        return silver.silver_pm_companies(self.t.landed("pm_companies"), self.as_of)

    @_once
    def silver_users(self) -> DataFrame:
        return silver.silver_users(self.t.landed("pm_users"), self.as_of)

    @_once
    def silver_task_statuses(self) -> DataFrame:
        return silver.silver_task_statuses(self.t.landed("pm_task_statuses"), self.as_of)

    @_once
    def silver_task_types(self) -> DataFrame:
        return silver.silver_task_types(self.t.landed("pm_task_types"), self.as_of)

    @_once
    def silver_lists(self) -> DataFrame:
        return silver.silver_lists(self.t.landed("pm_lists"), self.as_of)

    @_once
    def silver_tasks(self) -> DataFrame:
        return silver.silver_tasks(self.t.landed("pm_tasks"), self.as_of)

    @_once
    def silver_company_users(self) -> DataFrame:
        return silver.silver_company_users(self.t.raw("pm_pages"), self.as_of)

    @_once
    def silver_field_groups(self) -> DataFrame:
        return silver.silver_field_groups(self.t.raw("pm_pages"), self.as_of)

    @_once
    def silver_fields(self) -> DataFrame:
        return silver.silver_fields(self.t.raw("pm_pages"), self.as_of)

    @_once
    def silver_tags(self) -> DataFrame:
        return silver.silver_tags(self.t.raw("pm_pages"), self.as_of)

    # gold
    @_once
    def dim_customers(self, linked_only: bool = False) -> DataFrame:
        return gold.dim_customers(self.silver_crm_companies(), self.silver_pm_companies(),
                                  self.as_of, linked_only=linked_only)

    @_once
    def dim_users(self) -> DataFrame:
        return gold.dim_users(self.silver_users(), self.as_of)

    @_once
    def dim_task_statuses(self) -> DataFrame:
        return gold.dim_task_statuses(self.silver_task_statuses(), self.as_of)

    @_once
    def dim_task_types(self) -> DataFrame:
        return gold.dim_task_types(self.silver_task_types(), self.as_of)

    @_once
    def fact_deals(self) -> DataFrame:
        return gold.fact_deals(self.silver_deals(), self.dim_customers(), self.as_of)

    @_once
    def fact_implementation_milestones(self) -> DataFrame:
        return gold.fact_implementation_milestones(
            self.silver_tasks(), self.dim_customers(), self.dim_task_statuses(),
            self.dim_task_types(), self.dim_users(), self.as_of)

    @_once
    def task_fact_core(self) -> DataFrame:
        """Task fact columns about customer, status and progress (no type or people)."""
        return gold.task_fact_core(self.silver_tasks(), self.dim_customers(), self.dim_task_statuses())

    @_once
    def kept_tasks(self) -> DataFrame:
        return silver.kept_tasks(self.t.landed("pm_tasks"))

    @_once
    def kept_lists(self) -> DataFrame:
        rows = newest_run_rows(self.t.landed("pm_lists")).where("id IS NOT NULL")
        return one_per_key(rows, ["id"])

    @_once
    def milestones_with_overdue(self) -> DataFrame:
        """The task fact with each task's due time and overdue flag."""
        kept = self.kept_tasks()
        flagged = kept.withColumn("is_overdue", is_overdue(
            iso_instant("close_date"), iso_instant("due_date"), iso_instant(F.lit(self.as_of))))
        tasks = silver.task_columns(flagged, self.as_of, keep=("is_overdue",))
        return gold.fact_implementation_milestones(
            tasks, self.dim_customers(), self.dim_task_statuses(), self.dim_task_types(),
            self.dim_users(), self.as_of, keep=("is_overdue",))

    # journey
    @_once
    def task_milestones(self) -> DataFrame:
        """The task fact's (company, completion, label) columns, read from silver tasks.

        They pass through the fact unchanged, so the journey skips the fact's
        status, type and people lookups.
        """
        return journey.task_milestones(self.silver_tasks())

    @_once
    def customer_journey_summary(self) -> DataFrame:
        return journey.customer_journey_summary(
            self.fact_deals(), self.dim_customers(), self.task_milestones())

    @_once
    def journey_one_customer_per_crm_id(self) -> DataFrame:
        return journey.journey_one_customer_per_crm_id(
            self.silver_deals(), self.dim_customers(), self.task_milestones())


def _wh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, root, as_of)


def _store(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Publish a model as the next version of its stored table; return the stored rows."""
    return spark.read.parquet(publish_table(df, warehouse_store(spark, root), name))


def silver_deals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One cleaned row per deal from the newest landed deal snapshot, stored as a new version."""
    return _store(spark, root, "silver_deals", _wh(spark, root, as_of).silver_deals())


def silver_crm_companies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One cleaned row per CRM company from the newest landed company snapshot."""
    return _wh(spark, root, as_of).silver_crm_companies()


def silver_pm_companies(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One live row per tracker company from the newest landed snapshot."""
    return _wh(spark, root, as_of).silver_pm_companies()


def silver_users(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per tracker user with a display name."""
    return _wh(spark, root, as_of).silver_users()


def silver_task_statuses(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per task status."""
    return _wh(spark, root, as_of).silver_task_statuses()


def silver_task_types(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per task type."""
    return _wh(spark, root, as_of).silver_task_types()


def silver_lists(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per task list."""
    return _wh(spark, root, as_of).silver_lists()


def silver_tasks(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One live row per tracker task with typed times."""
    return _wh(spark, root, as_of).silver_tasks()


def silver_company_users(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per customer contact, from the newest raw page extract."""
    return _wh(spark, root, as_of).silver_company_users()


def silver_field_groups(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per custom-field group, from the newest raw page extract."""
    return _wh(spark, root, as_of).silver_field_groups()


def silver_fields(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per custom field, from the newest raw page extract."""
    return _wh(spark, root, as_of).silver_fields()


def silver_tags(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per custom-field tag, from the newest raw page extract."""
    return _wh(spark, root, as_of).silver_tags()


def dim_customers(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers resolved across the CRM and the tracker, stored as a new version."""
    return _store(spark, root, "dim_customers", _wh(spark, root, as_of).dim_customers())


def dim_customers_linked(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers built only from tracker companies that carry a CRM id."""
    return _wh(spark, root, as_of).dim_customers(linked_only=True)


def dim_users(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """User dimension."""
    return _wh(spark, root, as_of).dim_users()


def dim_task_statuses(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Task-status dimension."""
    return _wh(spark, root, as_of).dim_task_statuses()


def dim_task_types(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Task-type dimension."""
    return _wh(spark, root, as_of).dim_task_types()


def fact_deals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Deal fact with customer names, stages and fleet cohorts, stored as a new version."""
    return _store(spark, root, "fact_deals", _wh(spark, root, as_of).fact_deals())


def fact_implementation_milestones(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Task fact with customer, status, type, people, progress and milestone, stored as a new version."""
    return _store(spark, root, "fact_implementation_milestones",
                  _wh(spark, root, as_of).fact_implementation_milestones())


def customer_journey_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per won deal: onboarding status, milestone dates and durations."""
    return _wh(spark, root).customer_journey_summary()


def journey_one_customer_per_crm_id(spark: SparkSession, root: str) -> DataFrame:
    """The journey summary with exactly one row per deal."""
    return _wh(spark, root).journey_one_customer_per_crm_id()


# --- task reports ----------------------------------------------------------

def classify_task_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Each live task labelled with the onboarding milestone its title names."""
    return reports.classify_task_milestones(_wh(spark, root).silver_tasks())


def milestone_rules_from_table(spark: SparkSession, root: str,
                               rules: DataFrame | None = None) -> DataFrame:
    """Tasks labelled by rules held in a (priority, label, pattern) table."""
    table = rules if rules is not None else reports.default_rule_table(spark)
    return reports.milestone_rules_from_table(_wh(spark, root).silver_tasks(), table)


def task_days_to_complete(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days each live task took from creation to completion."""
    return reports.task_days_to_complete(_wh(spark, root).silver_tasks())


def overdue_tasks(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each live task flagged when still open after its due time."""
    return reports.overdue_flags(_wh(spark, root).kept_tasks(), as_of)


def task_timeframe_split(spark: SparkSession, root: str) -> DataFrame:
    """Each live task's timeframe as a start and an end time."""
    return reports.task_timeframe_split(_wh(spark, root).silver_tasks())


def task_list_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge between live tasks and the lists they belong to."""
    return reports.task_list_bridge(_wh(spark, root).silver_tasks())


def list_owner_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge between lists and their owning users."""
    return reports.list_owner_bridge(_wh(spark, root).kept_lists())


def list_task_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per task list: name, project, live and open tasks."""
    wh = _wh(spark, root)
    return reports.list_task_counts(wh.silver_tasks(), wh.silver_lists())


def other_title_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent task titles that no milestone rule recognises."""
    return reports.other_title_heavy_hitters(classify_task_milestones(spark, root))


# --- star-schema reports ---------------------------------------------------

def customer_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Customers known to both systems, to sales only, or to neither."""
    return reports.customer_stage_counts(_wh(spark, root).dim_customers())


def milestone_completion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per milestone type: tasks, completed, in progress, not started, customers."""
    return reports.milestone_completion_rates(_wh(spark, root).task_fact_core())


def assignee_workload(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per assignee: open, completed and overdue live tasks and customers."""
    return reports.assignee_workload(_wh(spark, root, as_of).milestones_with_overdue())


def customer_task_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker company: task totals, progress, first activity, milestones reached."""
    return reports.customer_task_rollup(_wh(spark, root).task_fact_core())


def approx_distinct_assignees(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct assignees of each customer's live tasks."""
    return reports.approx_distinct_assignees(_wh(spark, root).task_fact_core())


def crm_link_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """CRM company ids claimed by more than one tracker company."""
    wh = _wh(spark, root)
    return reports.crm_link_conflicts(wh.silver_pm_companies(), wh.silver_crm_companies(),
                                      wh.silver_deals())


# --- journey reports -------------------------------------------------------

def _journey(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).journey_one_customer_per_crm_id()


def golive_duration_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Days from close to go-live per fleet-size cohort, each deal once."""
    return reports.golive_duration_by_cohort(_journey(spark, root))


def golive_share_over_time(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of won deals that are live so many days after close, counting those that still wait."""
    return reports.golive_share_over_time(_journey(spark, root), as_of)


def golive_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    """Each deal's go-live against the planned close date plus 30 days."""
    return reports.golive_vs_expected(_journey(spark, root), EXPECTED_GOLIVE_DAYS)


def implementation_status_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Onboarding status of won deals by month of close."""
    return reports.implementation_status_by_month(_journey(spark, root))


def onboarding_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Won deals that reached each of the nine onboarding milestones."""
    return reports.onboarding_funnel_counts(_journey(spark, root))


def deals_without_onboarding(spark: SparkSession, root: str,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Won deals closed over 30 days ago whose onboarding has not started."""
    return reports.deals_without_onboarding(_journey(spark, root), as_of)


def weekly_onboarding_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Per week: deals closed, customers gone live, customers handed to success."""
    return reports.weekly_onboarding_throughput(_journey(spark, root))


def revenue_by_cohort_and_status(spark: SparkSession, root: str) -> DataFrame:
    """Deal value and implementation cost per cohort and onboarding status."""
    return reports.revenue_by_cohort_and_status(_journey(spark, root))


def golive_days_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of close-to-go-live days per cohort."""
    return reports.golive_days_quantiles_approx(_journey(spark, root))


# --- data quality ----------------------------------------------------------

def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {name: t.landed(name) for name in LANDED_TABLES}


def run_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per landed table and run: files, rows, missing and distinct ids, newest run."""
    return quality.run_inventory(_landed(spark, root))


def snapshot_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Which landed entity's newest snapshot lags its system's latest extract."""
    systems = {n: ("crm" if n in CRM_TABLES else "pm") for n in LANDED_TABLES}
    return quality.snapshot_freshness(_landed(spark, root), systems)


def duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Ids landed more than once in the newest run of each table, and their versions."""
    return quality.duplicate_id_report(_landed(spark, root))


SILVER_TABLES = ("silver_deals", "silver_crm_companies", "silver_pm_companies", "silver_users",
                 "silver_task_statuses", "silver_task_types", "silver_company_users",
                 "silver_lists", "silver_tasks")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every landed table (all runs) and every silver table."""
    wh = _wh(spark, root)
    raw = {name: wh.t.raw(name) for name in LANDED_TABLES}
    return quality.layer_row_counts(raw, {n: getattr(wh, n)() for n in SILVER_TABLES})


# Referring columns checked for dangling references: (table, column, target).
REFERENCE_CHECKS = (
    ("silver_deals", "crm_company_id", "crm_company"),
    ("silver_pm_companies", "crm_company_id", "crm_company"),
    ("silver_tasks", "pm_company_id", "pm_company"),
    ("silver_tasks", "task_status_id", "status"),
    ("silver_tasks", "task_type_id", "type"),
    ("silver_tasks", "assigned_user_id", "user"),
    ("silver_tasks", "created_by_user_id", "user"),
    ("silver_tasks", "closed_by_user_id", "user"),
)


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """References in the silver tables that point at nothing, per column."""
    wh = _wh(spark, root)
    sources = {"silver_deals": wh.silver_deals(), "silver_pm_companies": wh.silver_pm_companies(),
               "silver_tasks": wh.silver_tasks()}
    targets = {"crm_company": wh.silver_crm_companies().select("crm_company_id"),
               "pm_company": wh.silver_pm_companies().select("pm_company_id"),
               "status": wh.silver_task_statuses().select("status_id"),
               "type": wh.silver_task_types().select("type_id"),
               "user": wh.silver_users().select("user_id")}
    return quality.dangling_reference_report(spark, REFERENCE_CHECKS, sources, targets)


def preview_raw_record(spark: SparkSession, root: str) -> DataFrame:
    """One landed task record, to inspect its field names and shapes."""
    return Tables(spark, root).raw("pm_tasks").limit(1)


def task_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Tasks added, removed or changed between the two newest task snapshots."""
    return quality.task_changes_between_runs(Tables(spark, root).landed("pm_tasks"))


def deal_changes_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose business fields changed, appeared or vanished between the two newest runs."""
    return quality.deal_changes_between_runs(Tables(spark, root).landed("crm_deals"))


def task_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each task's status across all landed snapshots, as validity intervals.

    The history is stored; a run that landed since the last call is added to it.
    """
    return history.advance_task_status_history(Tables(spark, root).landed("pm_tasks"), history_store(spark, root))


def compact_task_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All task snapshots as one stored history that keeps each unchanged record once."""
    return history.compact_task_snapshots(Tables(spark, root).landed("pm_tasks"), history_store(spark, root))


# --- ingestion -------------------------------------------------------------

# Independent landings or table writes submitted at once from the driver.
LANDING_THREADS = 4


def workspace(spark: SparkSession, root: str) -> str:
    """The shared working folder of one source folder.

    Landed files, stored tables and stream checkpoints of different sources
    never mix: each source folder gets its own subfolder, named by a digest
    of its path.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/onramp/{digest}"


def landing_base(spark: SparkSession, root: str) -> str:
    """Where landed records of a source go."""
    return f"{workspace(spark, root)}/landing"


def state_store(spark: SparkSession, root: str) -> str:
    """Where ingestion state (bookmarks) of a source is stored."""
    return f"{workspace(spark, root)}/state"


def history_store(spark: SparkSession, root: str) -> str:
    """Where the histories of a source's snapshots are kept."""
    return f"{workspace(spark, root)}/history"


def _crm_outcomes(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return ingest.crm_deal_outcomes(Tables(spark, root).raw("crm_deal_pages"), as_of)


def crm_rejection_funnel(spark: SparkSession, root: str, as_of: str = CRM_AS_OF) -> DataFrame:
    """Per CRM extract: scanned, kept and rejected deals by first failed test."""
    return ingest.crm_rejection_funnel(_crm_outcomes(spark, root, as_of))


def _kept_deals(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    outcomes = _crm_outcomes(spark, root, as_of)
    return ingest.kept_deals(outcomes, Tables(spark, root).raw("crm_deal_links"))


def _land_companies(spark: SparkSession, root: str, deals: DataFrame, base: str) -> None:
    """Land, for each extract, the companies that its deals name."""
    named = deals.where("company_id IS NOT NULL").select("run", F.col("company_id").cast("string").alias("id")).distinct()
    companies = ingest.land_crm_companies(deals, Tables(spark, root).landed("crm_companies"))
    land_runs(companies.join(named, "id").select("run", *ingest.LANDED_COMPANY_COLUMNS), base, "crm", "companies")


def land_crm_companies(spark: SparkSession, root: str, as_of: str = CRM_AS_OF,
                       base: str | None = None) -> DataFrame:
    """Land the CRM companies that the kept deals of each extract refer to; returns them."""
    base = base or landing_base(spark, root)
    deals = _kept_deals(spark, root, as_of).select("run", "company_id").where("company_id IS NOT NULL").distinct().checkpoint()
    _land_companies(spark, root, deals, base)
    return ingest.land_crm_companies(deals, Tables(spark, root).landed("crm_companies"))


def ingest_crm(spark: SparkSession, root: str, as_of: str = CRM_AS_OF,
               base: str | None = None) -> DataFrame:
    """Land recent won deals (and the companies they name) from raw CRM pages.

    Fails when an extract has more unreadable pages than the allowance.  Each
    extract with kept deals is landed as a new committed version of its run
    folder; an extract without any lands nothing.  Returns the kept deals.
    """
    base = base or landing_base(spark, root)
    t = Tables(spark, root)
    outcomes = ingest.crm_deal_outcomes(t.raw("crm_deal_pages"), as_of).checkpoint()
    deals = ingest.kept_deals(outcomes, t.raw("crm_deal_links"))
    funnel_df = ingest.crm_rejection_funnel(outcomes)
    publish_table(funnel_df, f"{workspace(spark, root)}/reports", "crm_rejection_funnel")
    for row in funnel_df.collect():
        if row["bad_pages"] > BAD_PAGE_ALLOWANCE:
            raise RuntimeError(f"CRM extract {row['run']}: {row['bad_pages']} unreadable pages "
                               f"exceed the allowance of {BAD_PAGE_ALLOWANCE}")
    land_runs(deals.select("run", *ingest.LANDED_DEAL_COLUMNS), base, "crm", "deals")
    _land_companies(spark, root, deals, base)
    return deals.select(*ingest.LANDED_DEAL_COLUMNS)


def _pm_status(spark: SparkSession, root: str) -> DataFrame:
    return pm_page_status(Tables(spark, root).raw("pm_pages"))


def pm_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tracker entity: pages, unreadable pages, records, published or not."""
    return ingest.pm_run_summary(_pm_status(spark, root))


def advance_sync_bookmarks(spark: SparkSession, root: str, as_of: str = PM_AS_OF,
                           base: str | None = None, store: str | None = None) -> DataFrame:
    """Land the tracker records, then move each entity's bookmark to its newest published change.

    Returns the given bookmarks as they move with this extract.  What is stored never
    falls below a bookmark of an earlier run.
    """
    status = _pm_status(spark, root).checkpoint()
    _land_pm(spark, root, status, base)
    _store_bookmarks(spark, root, status, as_of, store)
    return ingest.advance_sync_bookmarks(Tables(spark, root).raw("pm_sync_state"), status, as_of)


def late_records(spark: SparkSession, root: str, as_of: str = PM_AS_OF) -> DataFrame:
    """Tracker records changed at or before their entity's stored bookmark."""
    t = Tables(spark, root)
    return ingest.late_records(t.raw("pm_sync_state"), _pm_status(spark, root), as_of)


def raw_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field that raw pages carry, with its types and how many records hold it."""
    t = Tables(spark, root)
    return raw_fields.raw_field_inventory(t.raw("crm_deal_pages"), pm_page_status(t.raw("pm_pages")))


def quarantine_bad_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Set aside unreadable raw pages, flagging sources and entities above the allowance.

    The pages are stored with their bodies as a new table version, apart from
    the good ones.  The ingest jobs stop a load that exceeds the allowance.
    """
    t = Tables(spark, root)
    bad = ingest.quarantine_bad_pages(t.raw("crm_deal_pages"), t.raw("pm_pages"))
    return spark.read.parquet(publish_table(bad, store or f"{workspace(spark, root)}/quarantine", "bad_pages")).drop("body")


def stored_bookmarks(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The later of each entity's given bookmark and the one stored by an earlier ingest."""
    given = Tables(spark, root).raw("pm_sync_state").select("entity", "updated_after")
    stored = read_table_version(spark, store, "pm_sync_state")
    if stored is not None:
        given = given.unionByName(stored.select("entity", "updated_after"))
    return given.groupBy("entity").agg(F.max("updated_after").alias("updated_after"))


def ingest_pm(spark: SparkSession, root: str, as_of: str = PM_AS_OF,
              base: str | None = None, store: str | None = None) -> DataFrame:
    """Land normalised tracker records per entity, then advance the bookmarks.

    An entity with more unreadable pages than the allowance, or without
    records, is not published and keeps its bookmark; the others go on.
    Bookmarks are stored only after every published entity is landed.
    Returns the records of all readable pages.
    """
    status = _pm_status(spark, root).checkpoint()
    _land_pm(spark, root, status, base)
    _store_bookmarks(spark, root, status, as_of, store)
    return ingest.pm_records(status)


def _land_pm(spark: SparkSession, root: str, status: DataFrame, base: str | None = None) -> None:
    """Land the records of every published tracker entity, per run, and report the pages read."""
    base = base or landing_base(spark, root)
    records = ingest.pm_records(status)
    summary = ingest.pm_run_summary(status)
    publish_table(summary, f"{workspace(spark, root)}/reports", "pm_run_summary")
    published = sorted(r["entity"] for r in summary.collect() if r["published"])
    # Entities are independent: their landings run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=LANDING_THREADS) as pool:
        list(pool.map(lambda entity: land_runs(
            records.where(F.col("entity") == entity).select("run", F.col("record").alias("value")), base, "pm", f"{entity}_search"), published))


def _store_bookmarks(spark: SparkSession, root: str, status: DataFrame, as_of: str, store: str | None) -> None:
    """Store the bookmarks; called only after every landing has finished."""
    store = store or state_store(spark, root)
    marks = ingest.advance_sync_bookmarks(stored_bookmarks(spark, root, store), status, as_of)
    publish_table(marks, store, "pm_sync_state")


# --- identity resolution ---------------------------------------------------

def domain_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """CRM companies suggested for unlinked tracker companies by contact e-mail domain."""
    wh = _wh(spark, root)
    return matching.domain_match_candidates(wh.silver_company_users(), wh.silver_pm_companies(),
                                            wh.silver_crm_companies())


def company_name_match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """CRM companies suggested for unlinked tracker companies by the rare words their names share."""
    wh = _wh(spark, root)
    return matching.company_name_match_candidates(wh.silver_pm_companies(), wh.silver_crm_companies())


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """CRM companies, tracker companies and deals grouped into real customers."""
    wh = _wh(spark, root)
    shared_dir(spark)  # the component search checkpoints each round there
    return matching.customer_identity_groups(
        wh.silver_crm_companies(), wh.silver_pm_companies(), wh.silver_deals(),
        wh.silver_company_users())


# --- scheduled refreshes ---------------------------------------------------

def warehouse_store(spark: SparkSession, root: str) -> str:
    """Where the silver and gold tables built from a source are stored."""
    return f"{workspace(spark, root)}/warehouse"


def refresh_crm_silver(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Rebuild and store the CRM silver tables; returns their row counts."""
    return refresh.refresh_silver(spark, Tables(spark, root), store or warehouse_store(spark, root), as_of, refresh.CRM_SILVER)


def refresh_pm_silver(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      store: str | None = None) -> DataFrame:
    """Rebuild and store the tracker silver tables; returns their row counts."""
    return refresh.refresh_silver(spark, Tables(spark, root), store or warehouse_store(spark, root), as_of, refresh.PM_SILVER)


def refresh_gold(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """Rebuild and store the star schema from silver tables refreshed from the newest runs."""
    store = store or warehouse_store(spark, root)
    refresh.refresh_silver(spark, Tables(spark, root), store, as_of, refresh.CRM_SILVER + refresh.PM_SILVER)
    return refresh.refresh_gold(spark, store, as_of)


def refresh_all(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                store: str | None = None) -> DataFrame:
    """Landed snapshots to silver, gold and the stored journey summary, in order."""
    return refresh.refresh_all(spark, root, store or warehouse_store(spark, root), as_of)


def journey_from_raw_pages(spark: SparkSession, root: str, as_of: str = CRM_AS_OF,
                           base: str | None = None, store: str | None = None) -> DataFrame:
    """The whole daily path: raw pages of both systems to the journey summary.

    The pages are landed, silver is built from the landed files, and silver and
    gold are stored with ``as_of`` as their load time.  The result is a
    view over the stored tables, computed on read.
    """
    base = base or landing_base(spark, root)
    store = store or f"{workspace(spark, root)}/warehouse_from_pages"
    ingest_crm(spark, root, as_of, base)
    _land_pm(spark, root, _pm_status(spark, root).checkpoint(), base)
    refresh.refresh_silver(spark, LandedFiles(spark, root, base), store, as_of, refresh.CRM_SILVER + refresh.PM_SILVER)
    refresh.refresh_gold(spark, store, as_of)
    return spark.table(refresh.register_journey_view(spark, store))


def upsert_tasks_from_pages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge the newest page task records into the stored tasks by id.

    The merge starts from the newest silver tasks, together with stored tasks
    that only pages have brought so far.  Only tasks that differ from the stored ones are written.
    """
    store = store or warehouse_store(spark, root)
    current = _wh(spark, root).silver_tasks().withColumn("origin", F.lit("silver")).select(*refresh.UPSERT_COLUMNS)
    merged_before = read_keyed(spark, store, "tasks_merged", "task_id")
    if merged_before is not None:
        from_pages = merged_before.where("origin = 'pages'").join(current, "task_id", "left_anti")
        current = current.unionByName(from_pages.select(*refresh.UPSERT_COLUMNS))
    merged = refresh.upsert_tasks(current, ingest.pm_records(_pm_status(spark, root)))
    return store_keyed(merged.select(*refresh.UPSERT_COLUMNS), store, "tasks_merged", "task_id")


def refresh_journey_incrementally(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                                  store: str | None = None) -> DataFrame:
    """Bring the stored journey summary up to the newest snapshots; returns the deals that moved."""
    return journey_refresh.refresh_journey(Tables(spark, root), store or warehouse_store(spark, root), as_of)


# --- streams ---------------------------------------------------------------

def stream_deal_funnel(spark: SparkSession, root: str, as_of: str = CRM_AS_OF,
                       workdir: str | None = None) -> DataFrame:
    """CRM rejection counts kept up to date while deal pages arrive.

    Progress lives in ``<workdir>/checkpoints/deal_funnel``; rerunning picks
    up only page files that arrived since.
    """
    from onramp.streaming.pages import run_deal_funnel
    work = workdir or f"{workspace(spark, root)}/streams"
    return run_deal_funnel(spark, table_path(root, "crm_deal_pages"), f"{work}/tables",
                           f"{work}/checkpoints/deal_funnel", as_of)


def stream_latest_task_state(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Newest known record of every task, kept up to date while tracker pages arrive."""
    from onramp.streaming.pages import run_latest_task_state
    work = workdir or f"{workspace(spark, root)}/streams"
    return run_latest_task_state(spark, table_path(root, "pm_pages"), f"{work}/tables",
                                 f"{work}/checkpoints/latest_task_state")


# --- learned models --------------------------------------------------------

def milestone_title_classifier(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Label every task's milestone with a model learned from rule-labelled titles.

    The model and its held-out agreement are stored as a new version under
    ``<store>/milestone_title_classifier``.
    """
    from onramp.plans import learning
    wh = _wh(spark, root)
    shared_dir(spark)
    # Training makes many passes; cut the lineage once instead of
    # recomputing silver tasks on every pass.
    tasks = wh.silver_tasks().select("task_id", "task_title").checkpoint()
    labelled = reports.classify_task_milestones(tasks)
    model = learning.train_title_classifier(labelled)
    predictions = learning.predict_titles(model, tasks)
    agreement = learning.holdout_agreement(predictions, labelled)
    folder = f"{store or workspace(spark, root) + '/models'}/milestone_title_classifier"
    learning.store_model(spark, model, {"holdout_agreement": agreement}, folder)
    return predictions


def golive_delay_model(spark: SparkSession, root: str, store: str | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Predicted days from close to go-live for won deals that are not live yet."""
    from onramp.plans import learning
    shared_dir(spark)
    journey_rows = _journey(spark, root).checkpoint()
    model, predictions, metrics = learning.golive_delay_model(journey_rows, as_of)
    folder = f"{store or workspace(spark, root) + '/models'}/golive_delay_model"
    learning.store_model(spark, model, metrics, folder)
    return predictions


def journey_status_by_run(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Onboarding status counts replayed as they stood at each landed snapshot."""
    from onramp.plans import replay
    return replay.journey_status_by_run(spark, root, as_of)


# --- onboarding follow-up ---------------------------------------------------

def stalled_onboardings(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers with open onboarding tasks and nothing completed in the last 30 days."""
    return reports.stalled_onboardings(_wh(spark, root).task_fact_core(), as_of)


def missing_onboarding_steps(spark: SparkSession, root: str) -> DataFrame:
    """Milestones that customers in onboarding have not reached, with the holders of their tasks."""
    wh = _wh(spark, root)
    return reports.missing_onboarding_steps(wh.silver_deals(), wh.dim_customers(), wh.task_fact_core())


def milestone_cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Per milestone type: median and 90th-percentile days from task creation to completion."""
    return reports.milestone_cycle_times(_wh(spark, root).task_fact_core())
