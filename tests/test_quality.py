"""Quality checks and snapshot diffs against their reference SQL."""

import pytest

from onramp import jobs
from onramp.plans import quality as qc
from tests.compare import assert_same

CASES = [
    ("run_inventory", qc.RUN_INVENTORY_SQL),
    ("snapshot_freshness", qc.SNAPSHOT_FRESHNESS_SQL),
    ("duplicate_id_report", qc.DUPLICATE_ID_REPORT_SQL),
    ("task_changes_between_runs", qc.TASK_CHANGES_BETWEEN_RUNS_SQL),
    ("deal_changes_between_runs", qc.DEAL_CHANGES_BETWEEN_RUNS_SQL),
    ("task_status_history", qc.TASK_STATUS_HISTORY_SQL),
    ("dangling_reference_report", qc.DANGLING_REFERENCE_REPORT_SQL),
    ("layer_row_counts", qc.LAYER_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, scale_root, name, sql):
    root, con = scale_root
    assert_same(getattr(jobs, name)(spark, root), con, sql, name)
