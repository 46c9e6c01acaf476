"""Plan shape: pushdown, map-side reduction before shuffles, and no Python in the models."""

from onramp import jobs
from onramp.plans import learning, reports


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_reduces_copies_before_the_shuffle_and_pushes_filters(spark, sf001):
    plan = plan_text(jobs.silver_tasks(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line and "ReadSchema: struct<id" in line)
    pushed = scan[scan.index("PushedFilters"):]
    assert "IsNotNull(id)" in pushed and "GreaterThanOrEqual(source_file,ScalarSubquery" in pushed


def test_projection_reaches_the_scan(spark, sf001):
    plan = plan_text(jobs.task_days_to_complete(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "pm_tasks" in line]
    assert scans and all("foreign_list_ids" in s or "source_file" in s for s in scans)
    df = jobs.run_inventory(spark, sf001)
    for line in plan_text(df).split("\n"):
        if "FileScan parquet" in line:
            assert "description" not in line


def test_models_run_without_python(spark, sf001):
    for df in (jobs.Warehouse(spark, sf001).fact_implementation_milestones(),
               jobs.customer_journey_summary(spark, sf001),
               jobs.dangling_reference_report(spark, sf001)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_title_classifier_agrees_with_rules_on_held_out_tasks(spark, sf001):
    tasks = jobs.Warehouse(spark, sf001).silver_tasks().select("task_id", "task_title").checkpoint()
    labelled = reports.classify_task_milestones(tasks)
    model = learning.train_title_classifier(labelled)
    predictions = learning.predict_titles(model, tasks)
    assert learning.holdout_agreement(predictions, labelled) >= 0.95
    bad = predictions.where("confidence < 0 OR confidence > 1 OR predicted_type IS NULL").count()
    assert bad == 0


def test_tracker_pages_reach_python_a_few_at_a_time(spark, sf001):
    plan = plan_text(jobs.late_records(spark, sf001))
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
