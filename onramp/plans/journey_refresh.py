"""Keep the stored journey summary current without rebuilding it.

Two tables are stored: what onboarding has reached per CRM company, and the journey of each
deal.  When snapshots land, only tables with a new run are read.  The CRM companies whose
onboarding differs and the deals whose own fields differ lead to the deals to compute again;
the stored rows of all others stay as they are.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.functions.parsing import run_of_path
from onramp.plans import gold, journey, silver
from onramp.plans import sqlparts as q
from onramp.sources.keyed import (DELETED, add_part, changed_rows, commit_parts, committed_parts, merge_parts,
                                  write_part)
from onramp.sources.tables import Tables

ONBOARDING_TABLES = ("crm_companies", "pm_companies", "pm_tasks")
SNAPSHOT_TABLES = ("crm_deals", *ONBOARDING_TABLES)
DEAL_COLUMNS = ["deal_id", "crm_company_id", "deal_amount", "implementation_cost", "daily_routes", "close_date",
                "deal_url", "company_url"]
JOURNEY, ONBOARDING = "journey_by_deal", "onboarding_by_crm_company"
WATCHED = ["implementation_status", *journey.DATE_COLUMNS]


class EarlierRuns(Tables):
    """The landed tables as they were before the newest run of each."""

    def __init__(self, tables: Tables, newest: dict[str, str | None]):
        super().__init__(tables.spark, tables.root)
        self.newest = newest

    def landed(self, name: str) -> DataFrame:
        return super().landed(name).where(F.col("run") < F.lit(self.newest[name]))


def newest_snapshots(tables: Tables) -> dict[str, list]:
    """Per table, its newest run with row count and time of the last file change."""
    def newest(name: str) -> DataFrame:
        rows = tables.raw(name).select(run_of_path("source_file").alias("run"),
                                       F.unix_micros("_metadata.file_modification_time").alias("changed"))
        runs = rows.where("run IS NOT NULL").groupBy("run").agg(F.count("*").alias("n"), F.max("changed").alias("changed"))
        return runs.agg(F.max(F.struct("run", "n", "changed")).alias("newest")).select(F.lit(name).alias("name"), "newest.*")

    found = reduce(DataFrame.unionByName, map(newest, SNAPSHOT_TABLES)).collect()
    return {r["name"]: [r["run"], r["n"], r["changed"]] for r in found}


def _follows(before: dict[str, list], now: dict[str, list]) -> bool:
    """Whether each table is unchanged or has a newer run than before."""
    return all(before[name] == now[name] or (before[name][0] or "") < (now[name][0] or "") for name in now)


def _onboarding(t: Tables, as_of: str) -> DataFrame:
    customers = gold.dim_customers(silver.silver_crm_companies(t.landed("crm_companies"), as_of),
                                   silver.silver_pm_companies(t.landed("pm_companies"), as_of), as_of)
    return journey.crm_onboarding(customers, journey.task_milestones(silver.silver_tasks(t.landed("pm_tasks"), as_of)))


def _deals(t: Tables, as_of: str) -> DataFrame:
    return silver.silver_deals(t.landed("crm_deals"), as_of).select(*DEAL_COLUMNS)


def _moved_rows(stored: DataFrame, deals: DataFrame, onboarding: DataFrame, companies: DataFrame) -> DataFrame:
    """Journey rows that differ from the stored ones, each with its watched values ``before``.

    ``companies`` are the CRM companies whose onboarding has changed.
    """
    old = stored.select(F.col("deal_id").alias("old_id"), F.struct(*journey.JOURNEY_COLUMNS).alias("old"))
    new = deals.select(F.col("deal_id").alias("new_id"), F.struct(*DEAL_COLUMNS).alias("new"))
    both = new.join(old, F.col("new_id") == F.col("old_id"), "full")
    company = F.col("new.crm_company_id")
    both = both.join(companies.select(F.col("crm_company_id").alias("moved")), company == F.col("moved"), "left")
    own_fields = F.struct(*[F.col("old")[c].alias(c) for c in DEAL_COLUMNS])
    touched = both.where(F.col("moved").isNotNull() | F.col("old").isNull() | ~F.col("new").eqNullSafe(own_fields))
    rows = touched.select(F.coalesce("new_id", "old_id").alias("deal_id"), *[F.col("new")[c].alias(c) for c in DEAL_COLUMNS[1:]],
                          F.col("new").isNull().alias(DELETED), "old")
    rows = journey.deal_journeys(rows, onboarding, keep=(DELETED, "old"))
    differs = F.col(DELETED) | ~F.struct(*journey.JOURNEY_COLUMNS).eqNullSafe(F.col("old"))
    before = F.when(F.col("old").isNotNull(), F.struct(*[F.col("old")[c].alias(c) for c in WATCHED]))
    return rows.where(differs).select(*journey.JOURNEY_COLUMNS, DELETED, before.alias("before"))


def _report(moved: DataFrame) -> DataFrame:
    """Deals that came, went or moved, out of the rows written by a refresh."""
    def differs(column: str) -> Column:
        return ~F.col(column).eqNullSafe(F.col("before")[column])

    kind = F.when(F.col("before").isNull(), "added").when(F.col(DELETED), "removed").otherwise("changed")
    dates = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(journey.DATE_COLUMNS)]))
    return (moved.where(F.col("before").isNull() | F.col(DELETED) | reduce(Column.__or__, map(differs, WATCHED)))
            .select("deal_id", kind.alias("change_kind"), F.col("before.implementation_status").alias("old_status"),
                    F.when(~F.col(DELETED), F.col("implementation_status")).alias("new_status"),
                    F.when(kind == "changed", dates).otherwise(F.array().cast("array<string>")).alias("changed_dates")))


def refresh_journey(tables: Tables, store: str, as_of: str) -> DataFrame:
    """Bring the journey stored under ``store`` up to the newest snapshots and report what moved.

    The first call starts from the snapshots before the newest of each table.  So does a call
    that finds a run it has applied changed or gone.  With nothing new, nothing is
    written and the last report is returned.  Columns: deal_id, change_kind (added, removed or
    changed), old_status, new_status, changed_dates.
    """
    spark, now = tables.spark, newest_snapshots(tables)
    parts, state = committed_parts(spark, store, JOURNEY)
    if state and state["snapshots"] == now:
        return _report(spark.read.parquet(state["moved"]))
    if state and _follows(state["snapshots"], now):
        companies, new = state["onboarding"], {name for name in now if state["snapshots"][name] != now[name]}
    else:
        earlier, new = EarlierRuns(tables, {name: run for name, (run, *_) in now.items()}), set(now)
        companies = [write_part(_onboarding(earlier, as_of), store, ONBOARDING)]
        parts = [write_part(journey.deal_journeys(_deals(earlier, as_of), spark.read.parquet(*companies)), store, JOURNEY)]

    stored, onboarding = merge_parts(spark, parts, "deal_id"), merge_parts(spark, companies, "crm_company_id")
    changed = onboarding.limit(0)
    if new & set(ONBOARDING_TABLES):
        part = write_part(changed_rows(onboarding, _onboarding(tables, as_of), "crm_company_id"), store, ONBOARDING)
        changed = spark.read.parquet(part)
        companies = add_part(spark, companies, part, store, ONBOARDING, "crm_company_id")
        onboarding = merge_parts(spark, companies, "crm_company_id")
    deals = _deals(tables, as_of) if "crm_deals" in new else stored.select(*DEAL_COLUMNS)
    moved = write_part(_moved_rows(stored, deals, onboarding, changed), store, JOURNEY)
    parts = add_part(spark, parts, moved, store, JOURNEY, "deal_id")
    commit_parts(spark, store, JOURNEY, parts, {"snapshots": now, "onboarding": companies, "moved": moved})
    return _report(spark.read.parquet(moved))


_NAMES = "|".join(SNAPSHOT_TABLES)
_DATES_DIFFER = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(journey.DATE_COLUMNS))
REFRESH_JOURNEY_SQL = q.with_ctes(
    [(f"earlier_{name}", f"SELECT * FROM {name} WHERE {q.run()} < (SELECT max({q.run()}) FROM {name})") for name in SNAPSHOT_TABLES]
    + [("b", re.sub(rf"\b({_NAMES})\b", r"earlier_\1", journey.JOURNEY_ONE_CUSTOMER_PER_CRM_ID_SQL)),
       ("a", journey.JOURNEY_ONE_CUSTOMER_PER_CRM_ID_SQL),
       ("moved", f"""SELECT coalesce(a.deal_id, b.deal_id) AS deal_id,
                            CASE WHEN b.deal_id IS NULL THEN 'added' WHEN a.deal_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
                            b.implementation_status AS old_status, a.implementation_status AS new_status,
                            CASE WHEN a.deal_id IS NULL OR b.deal_id IS NULL THEN []
                                 ELSE list_filter([{_DATES_DIFFER}], lambda c: c IS NOT NULL) END AS changed_dates
                     FROM a FULL OUTER JOIN b ON a.deal_id = b.deal_id""")],
    "SELECT * FROM moved WHERE old_status IS DISTINCT FROM new_status OR len(changed_dates) > 0 OR change_kind <> 'changed'")
