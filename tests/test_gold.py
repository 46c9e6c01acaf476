"""Gold and journey models against their reference SQL at sf0.01."""

import pytest

from onramp import jobs
from onramp.plans import gold, journey
from tests.compare import assert_same

CASES = [
    ("dim_customers", gold.DIM_CUSTOMERS_SQL),
    ("dim_customers_linked", gold.DIM_CUSTOMERS_LINKED_SQL),
    ("dim_users", gold.DIM_USERS_SQL),
    ("dim_task_statuses", gold.DIM_TASK_STATUSES_SQL),
    ("dim_task_types", gold.DIM_TASK_TYPES_SQL),
    ("fact_deals", gold.FACT_DEALS_SQL),
    ("fact_implementation_milestones", gold.FACT_IMPLEMENTATION_MILESTONES_SQL),
    ("customer_journey_summary", journey.CUSTOMER_JOURNEY_SUMMARY_SQL),
    ("journey_one_customer_per_crm_id", journey.JOURNEY_ONE_CUSTOMER_PER_CRM_ID_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_gold_matches_sql(spark, scale_root, name, sql):
    root, con = scale_root
    assert_same(getattr(jobs, name)(spark, root), con, sql, name)
