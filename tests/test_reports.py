"""Reports against their reference SQL on sf0.01 and the odd-rows tables."""

import pytest

from onramp import jobs
from onramp.plans import reports as r
from tests.compare import assert_same

CASES = [
    ("classify_task_milestones", r.CLASSIFY_TASK_MILESTONES_SQL),
    ("milestone_rules_from_table", r.MILESTONE_RULES_FROM_TABLE_SQL),
    ("task_days_to_complete", r.TASK_DAYS_TO_COMPLETE_SQL),
    ("overdue_tasks", r.OVERDUE_TASKS_SQL),
    ("task_timeframe_split", r.TASK_TIMEFRAME_SPLIT_SQL),
    ("task_list_bridge", r.TASK_LIST_BRIDGE_SQL),
    ("list_owner_bridge", r.LIST_OWNER_BRIDGE_SQL),
    ("list_task_counts", r.LIST_TASK_COUNTS_SQL),
    ("customer_stage_counts", r.CUSTOMER_STAGE_COUNTS_SQL),
    ("milestone_completion_rates", r.MILESTONE_COMPLETION_RATES_SQL),
    ("assignee_workload", r.ASSIGNEE_WORKLOAD_SQL),
    ("customer_task_rollup", r.CUSTOMER_TASK_ROLLUP_SQL),
    ("crm_link_conflicts", r.CRM_LINK_CONFLICTS_SQL),
    ("golive_duration_by_cohort", r.GOLIVE_DURATION_BY_COHORT_SQL),
    ("golive_share_over_time", r.GOLIVE_SHARE_OVER_TIME_SQL),
    ("golive_vs_expected", r.GOLIVE_VS_EXPECTED_SQL),
    ("implementation_status_by_month", r.IMPLEMENTATION_STATUS_BY_MONTH_SQL),
    ("onboarding_funnel_counts", r.ONBOARDING_FUNNEL_COUNTS_SQL),
    ("deals_without_onboarding", r.DEALS_WITHOUT_ONBOARDING_SQL),
    ("weekly_onboarding_throughput", r.WEEKLY_ONBOARDING_THROUGHPUT_SQL),
    ("revenue_by_cohort_and_status", r.REVENUE_BY_COHORT_AND_STATUS_SQL),
    ("stalled_onboardings", r.STALLED_ONBOARDINGS_SQL),
    ("milestone_cycle_times", r.MILESTONE_CYCLE_TIMES_SQL),
    ("missing_onboarding_steps", r.MISSING_ONBOARDING_STEPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale_root, name, sql):
    root, con = scale_root
    assert_same(getattr(jobs, name)(spark, root), con, sql, name)


def test_share_live_counts_those_still_waiting(spark):
    # Made-up deals: live after 10 and 30 days, waiting for 20 and 40 days, live before the close, closed later.
    rows = [("1-20", "2025-01-01", "2025-01-11", 10), ("1-20", "2025-01-01", "2025-01-31", 30), ("1-20", "2025-02-22", None, None),
            ("1-20", "2025-02-02", None, None), ("1-20", "2025-02-02", "2025-01-01", -32), ("1-20", "2025-04-01", None, None)]
    journey = spark.createDataFrame(rows, "customer_size_cohort string, c string, g string, days_close_to_golive long").selectExpr(
        "*", "cast(c as timestamp) close_date", "cast(g as timestamp) golive_date")
    got = [tuple(x)[1:] for x in r.golive_share_over_time(journey, "2025-03-14T18:00:00Z").orderBy("days").collect()]
    assert [x[:3] for x in got] == [(10, 4, 1), (30, 2, 1)]
    assert [x[3] for x in got] == pytest.approx([0.25, 0.625])
