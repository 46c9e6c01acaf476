"""Silver models: one cleaned row per id from the newest landed snapshot.

Every landed run is a full snapshot, so each table reads only its own newest
run (chosen over all rows, NULL ids included), drops rows without an id (and
archived rows where the entity has a flag), keeps one row per id and renames
columns.  ``loaded_at`` is the load time of the refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onramp.functions.parsing import (decimal_text_to_double, integer_text_to_long,
                                      iso_instant)
from onramp.functions.text import full_name
from onramp.operators.snapshot import latest_per_key, newest_run_rows, one_per_key
from onramp.plans import sqlparts as q
from onramp.plans.params import DEFAULT_AS_OF
from onramp.sources.pages import pm_page_status, pm_records


def as_of_ts(as_of: str):
    """A load time given as ISO-8601 text, as a timestamp literal."""
    return iso_instant(F.lit(as_of))


def _live(df: DataFrame, flag: str | None = None) -> DataFrame:
    df = df.where(F.col("id").isNotNull())
    if flag:
        df = df.where(~F.coalesce(F.col(flag), F.lit(False)))
    return df


def _snapshot(df: DataFrame, newest_only: bool) -> DataFrame:
    return newest_run_rows(df) if newest_only else df


def silver_deals(crm_deals: DataFrame, as_of: str, newest_only: bool = True) -> DataFrame:
    """One row per deal, latest by modification time, with typed amounts and times.

    With ``newest_only`` false the rows are taken as an already chosen snapshot.
    """
    rows = _live(_snapshot(crm_deals, newest_only))
    rows = latest_per_key(rows, ["id"], iso_instant("hs_lastmodifieddate"))
    return rows.select(
        F.col("id").alias("deal_id"),
        F.col("company_id").cast("string").alias("crm_company_id"),
        F.col("dealname").alias("deal_name"),
        decimal_text_to_double("amount").alias("deal_amount"),
        decimal_text_to_double("implementation_cost").alias("implementation_cost"),
        integer_text_to_long("daily_routes").alias("daily_routes"),
        F.col("dealstage").alias("deal_stage"),
        F.col("pipeline"),
        iso_instant("closedate").alias("close_date"),
        iso_instant("createdate").alias("create_date"),
        iso_instant("hs_lastmodifieddate").alias("last_modified_date"),
        F.col("deal_url"),
        F.col("company_url"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_crm_companies(crm_companies: DataFrame, as_of: str, newest_only: bool = True) -> DataFrame:
    """One row per CRM company, latest by modification time."""
    rows = _live(_snapshot(crm_companies, newest_only))
    rows = latest_per_key(rows, ["id"], iso_instant("hs_lastmodifieddate"))
    return rows.select(
        F.col("id").alias("crm_company_id"),
        F.col("name").alias("company_name"),
        F.col("domain"),
        iso_instant("createdate").alias("create_date"),
        iso_instant("hs_lastmodifieddate").alias("last_modified_date"),
        F.col("company_url"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_pm_companies(pm_companies: DataFrame, as_of: str, newest_only: bool = True) -> DataFrame:
    """One live row per tracker company; the CRM link is kept as given."""
    rows = one_per_key(_live(_snapshot(pm_companies, newest_only), "is_archived"), ["id"])
    return rows.select(
        F.col("id").alias("pm_company_id"),
        F.col("crm_id").alias("crm_company_id"),
        F.col("name").alias("company_name"),
        F.col("description").alias("company_description"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_users(pm_users: DataFrame, as_of: str) -> DataFrame:
    """One row per tracker user with a display name."""
    rows = one_per_key(_live(newest_run_rows(pm_users)), ["id"])
    return rows.select(
        F.col("id").alias("user_id"),
        "email", "first_name", "last_name",
        full_name("first_name", "last_name").alias("full_name"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_task_statuses(pm_task_statuses: DataFrame, as_of: str) -> DataFrame:
    """One row per task status; the state text is kept exactly."""
    rows = one_per_key(_live(newest_run_rows(pm_task_statuses)), ["id"])
    return rows.select(
        F.col("id").alias("status_id"),
        F.col("name").alias("status_name"),
        F.col("icon").alias("status_icon"),
        F.col("state").alias("status_state"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_task_types(pm_task_types: DataFrame, as_of: str) -> DataFrame:
    """One row per task type."""
    rows = one_per_key(_live(newest_run_rows(pm_task_types)), ["id"])
    return rows.select(
        F.col("id").alias("type_id"),
        F.col("name").alias("type_name"),
        F.col("icon").alias("type_icon"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_lists(pm_lists: DataFrame, as_of: str) -> DataFrame:
    """One row per task list from the lists' own newest run."""
    rows = one_per_key(_live(newest_run_rows(pm_lists)), ["id"])
    return rows.select(
        F.col("id").alias("list_id"),
        F.col("subject_id").alias("project_id"),
        F.col("name").alias("list_name"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def kept_tasks(pm_tasks: DataFrame, newest_only: bool = True) -> DataFrame:
    """The landed task rows silver keeps: newest run, live, one per id."""
    return one_per_key(_live(_snapshot(pm_tasks, newest_only), "is_archived"), ["id"])


def task_columns(rows: DataFrame, as_of: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename kept landed task rows into the silver task shape (plus ``keep``)."""
    return rows.select(
        F.col("id").alias("task_id"),
        F.col("assigned_company_id").alias("pm_company_id"),
        "project_id", "project_stage_id", "assigned_user_id",
        "created_by_user_id", "closed_by_user_id",
        F.col("status_id").alias("task_status_id"),
        F.col("type_id").alias("task_type_id"),
        F.col("name").alias("task_title"),
        F.col("description").alias("task_description"),
        F.col("number").cast("long").alias("task_number"),
        "visibility", "jira_key", "timeframe", "list_ids", "foreign_list_ids",
        iso_instant("creation_date").alias("created_at"),
        iso_instant("close_date").alias("completed_at"),
        as_of_ts(as_of).alias("loaded_at"),
        *keep,
    )


def silver_tasks(pm_tasks: DataFrame, as_of: str, newest_only: bool = True) -> DataFrame:
    """One live row per tracker task with typed times."""
    return task_columns(kept_tasks(pm_tasks, newest_only), as_of)


def _page_entity_rows(pm_pages: DataFrame, entity: str, fields: str) -> DataFrame:
    """Newest-run records of one tracker entity from raw pages, one per id."""
    recs = pm_records(pm_page_status(pm_pages)).where(F.col("entity") == F.lit(entity))
    recs = newest_run_rows(recs).where(F.col("id").isNotNull())
    recs = one_per_key(recs.select("id", "record"), ["id"])
    return recs.select("id", F.from_json("record", fields).alias("r"))


def silver_company_users(pm_pages: DataFrame, as_of: str) -> DataFrame:
    """One row per customer contact of tracker companies."""
    rows = _page_entity_rows(pm_pages, "company-users",
                             "company_id string, email string, first_name string, last_name string")
    return rows.select(
        F.col("id").alias("company_user_id"),
        F.col("r.company_id").alias("pm_company_id"),
        F.col("r.email").alias("email"),
        F.col("r.first_name").alias("first_name"),
        F.col("r.last_name").alias("last_name"),
        full_name("r.first_name", "r.last_name").alias("full_name"),
        as_of_ts(as_of).alias("loaded_at"),
    )


def silver_field_groups(pm_pages: DataFrame, as_of: str) -> DataFrame:
    """One row per custom-field group."""
    rows = _page_entity_rows(pm_pages, "field-groups", "name string")
    return rows.select(F.col("id").alias("field_group_id"),
                       F.col("r.name").alias("field_group_name"),
                       as_of_ts(as_of).alias("loaded_at"))


def silver_fields(pm_pages: DataFrame, as_of: str) -> DataFrame:
    """One row per custom field."""
    rows = _page_entity_rows(pm_pages, "fields", "field_group_id string, name string")
    return rows.select(F.col("id").alias("field_id"),
                       F.col("r.field_group_id").alias("field_group_id"),
                       F.col("r.name").alias("field_name"),
                       as_of_ts(as_of).alias("loaded_at"))


def silver_tags(pm_pages: DataFrame, as_of: str) -> DataFrame:
    """One row per custom-field tag."""
    rows = _page_entity_rows(pm_pages, "tags", "field_id string, name string, color string")
    return rows.select(F.col("id").alias("tag_id"),
                       F.col("r.field_id").alias("field_id"),
                       F.col("r.name").alias("tag_name"),
                       F.col("r.color").alias("tag_color"),
                       as_of_ts(as_of).alias("loaded_at"))


# ---------------------------------------------------------------------------
# Reference SQL of the silver models, over views named after the landed
# tables.  Ties between copies of an id are broken by the whole row in column
# order, as in :func:`onramp.operators.snapshot.one_per_key`.
# ---------------------------------------------------------------------------

_LOADED = f"{q.ts(DEFAULT_AS_OF)} AS loaded_at"

_DEAL_COLS = ("company_id, deal_url, company_url, dealname, amount, implementation_cost, "
              "daily_routes, closedate, createdate, dealstage, pipeline, hs_lastmodifieddate")
SILVER_DEALS_SQL = f"""
SELECT id AS deal_id, CAST(company_id AS VARCHAR) AS crm_company_id, dealname AS deal_name,
       {q.decimal('amount')} AS deal_amount, {q.decimal('implementation_cost')} AS implementation_cost,
       {q.integer('daily_routes')} AS daily_routes, dealstage AS deal_stage, pipeline,
       {q.iso('closedate')} AS close_date, {q.iso('createdate')} AS create_date,
       {q.iso('hs_lastmodifieddate')} AS last_modified_date, deal_url, company_url, {_LOADED}
FROM {q.pick_one(q.newest('crm_deals'), q.iso('hs_lastmodifieddate') + ' DESC NULLS LAST',
                 q.nulls_last(_DEAL_COLS))}
"""

_CRM_COMPANY_COLS = "company_url, name, domain, current_software, createdate, hs_lastmodifieddate"
SILVER_CRM_COMPANIES_SQL = f"""
SELECT id AS crm_company_id, name AS company_name, domain,
       {q.iso('createdate')} AS create_date, {q.iso('hs_lastmodifieddate')} AS last_modified_date,
       company_url, {_LOADED}
FROM {q.pick_one(q.newest('crm_companies'), q.iso('hs_lastmodifieddate') + ' DESC NULLS LAST',
                 q.nulls_last(_CRM_COMPANY_COLS))}
"""

SILVER_PM_COMPANIES_SQL = f"""
SELECT id AS pm_company_id, crm_id AS crm_company_id, name AS company_name,
       description AS company_description, {_LOADED}
FROM {q.pick_one(q.newest('pm_companies', 'NOT coalesce(is_archived, FALSE)'), '',
                 q.nulls_last('crm_id, name, description, is_archived, updated_at'))}
"""

SILVER_USERS_SQL = f"""
SELECT id AS user_id, email, first_name, last_name,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, {_LOADED}
FROM {q.pick_one(q.newest('pm_users'), '', q.nulls_last('email, first_name, last_name, updated_at'))}
"""

SILVER_TASK_STATUSES_SQL = f"""
SELECT id AS status_id, name AS status_name, icon AS status_icon, state AS status_state, {_LOADED}
FROM {q.pick_one(q.newest('pm_task_statuses'), '', q.nulls_last('name, icon, state'))}
"""

SILVER_TASK_TYPES_SQL = f"""
SELECT id AS type_id, name AS type_name, icon AS type_icon, {_LOADED}
FROM {q.pick_one(q.newest('pm_task_types'), '', q.nulls_last('name, icon'))}
"""

SILVER_LISTS_SQL = f"""
SELECT id AS list_id, subject_id AS project_id, name AS list_name, {_LOADED}
FROM {q.pick_one(q.newest('pm_lists'), '', q.nulls_last('subject_id, name, owner_user_ids, timeframe'))}
"""

_TASK_COLS = ("assigned_company_id, project_id, project_stage_id, assigned_user_id, "
              "created_by_user_id, closed_by_user_id, status_id, type_id, name, description, "
              "number, visibility, jira_key, timeframe, list_ids, foreign_list_ids, "
              "creation_date, close_date, due_date, is_archived, updated_at")
# The landed task rows silver keeps (all landed columns).
KEPT_TASKS_SQL = f"""
SELECT * FROM {q.pick_one(q.newest('pm_tasks', 'NOT coalesce(is_archived, FALSE)'), '',
                          q.nulls_last(_TASK_COLS))}
"""

SILVER_TASKS_SQL = f"""
SELECT id AS task_id, assigned_company_id AS pm_company_id, project_id, project_stage_id,
       assigned_user_id, created_by_user_id, closed_by_user_id, status_id AS task_status_id,
       type_id AS task_type_id, name AS task_title, description AS task_description,
       CAST(number AS BIGINT) AS task_number, visibility, jira_key, timeframe, list_ids,
       foreign_list_ids, {q.iso('creation_date')} AS created_at,
       {q.iso('close_date')} AS completed_at, {_LOADED}
FROM ({KEPT_TASKS_SQL}) k
"""


def _page_entity_sql(entity: str, fields: list[tuple[str, str]]) -> str:
    """Newest-run records of one page entity, one per id, with extracted fields."""
    from onramp.plans.ingest import PM_RECORDS_SQL
    cols = ", ".join(f"json_extract_string(rec, '$.{src}') AS {out}" for src, out in fields)
    return f"""
SELECT json_extract_string(rec, '$.id') AS id, {cols}
FROM (SELECT *, row_number() OVER (PARTITION BY json_extract_string(rec, '$.id') ORDER BY rec) AS k
      FROM ({PM_RECORDS_SQL}) r
      WHERE entity = '{entity}' AND json_extract_string(rec, '$.id') IS NOT NULL
        AND run = (SELECT max(run) FROM ({PM_RECORDS_SQL}) r2 WHERE entity = '{entity}')) x
WHERE k = 1"""


SILVER_COMPANY_USERS_SQL = (
    "SELECT id AS company_user_id, pm_company_id, email, first_name, last_name, "
    "coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name, " + _LOADED + " FROM ("
    + _page_entity_sql("company-users", [("company_id", "pm_company_id"), ("email", "email"),
                                         ("first_name", "first_name"), ("last_name", "last_name")]) + ") c")
SILVER_FIELD_GROUPS_SQL = (
    "SELECT id AS field_group_id, field_group_name, " + _LOADED + " FROM ("
    + _page_entity_sql("field-groups", [("name", "field_group_name")]) + ") g")
SILVER_FIELDS_SQL = (
    "SELECT id AS field_id, field_group_id, field_name, " + _LOADED + " FROM ("
    + _page_entity_sql("fields", [("field_group_id", "field_group_id"), ("name", "field_name")]) + ") f")
SILVER_TAGS_SQL = (
    "SELECT id AS tag_id, field_id, tag_name, tag_color, " + _LOADED + " FROM ("
    + _page_entity_sql("tags", [("field_id", "field_id"), ("name", "tag_name"), ("color", "tag_color")]) + ") t")
