"""Silver models against their reference SQL at sf0.01."""

import pytest

from onramp import jobs
from onramp.plans import silver
from tests.compare import assert_same

CASES = [
    ("silver_deals", silver.SILVER_DEALS_SQL),
    ("silver_crm_companies", silver.SILVER_CRM_COMPANIES_SQL),
    ("silver_pm_companies", silver.SILVER_PM_COMPANIES_SQL),
    ("silver_users", silver.SILVER_USERS_SQL),
    ("silver_task_statuses", silver.SILVER_TASK_STATUSES_SQL),
    ("silver_task_types", silver.SILVER_TASK_TYPES_SQL),
    ("silver_lists", silver.SILVER_LISTS_SQL),
    ("silver_tasks", silver.SILVER_TASKS_SQL),
    ("silver_company_users", silver.SILVER_COMPANY_USERS_SQL),
    ("silver_field_groups", silver.SILVER_FIELD_GROUPS_SQL),
    ("silver_fields", silver.SILVER_FIELDS_SQL),
    ("silver_tags", silver.SILVER_TAGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_silver_matches_sql(spark, scale_root, name, sql):
    root, con = scale_root
    assert_same(getattr(jobs, name)(spark, root), con, sql, name)
