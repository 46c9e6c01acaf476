"""Approximate reports against exact brute-force answers."""

import math
from collections import Counter

from pyspark.sql import functions as F

from onramp import jobs
from onramp.functions.text import title_form


def test_quantiles_are_within_rank_tolerance(spark, sf001):
    journey = jobs.journey_one_customer_per_crm_id(spark, sf001)
    values = {}
    for r in journey.where(F.col("days_close_to_golive").isNotNull()).collect():
        values.setdefault(r["customer_size_cohort"], []).append(r["days_close_to_golive"])
    got = {r["customer_size_cohort"]: r for r in jobs.golive_days_quantiles_approx(spark, sf001).collect()}
    assert set(got) == set(values)
    for cohort, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cohort]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cohort][col]
            assert v in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - target) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters_bounds(spark, sf001):
    other = jobs.classify_task_milestones(spark, sf001).where(
        (F.col("milestone_type") == "Other") & F.col("task_title").isNotNull())
    exact = Counter(r["f"] for r in other.select(title_form("task_title").alias("f")).collect())
    n = sum(exact.values())
    got = {r["title_form"]: r["approx_count"] for r in jobs.other_title_heavy_hitters(spark, sf001).collect()}
    for form, count in exact.items():
        if count >= 0.005 * n:
            assert form in got
        if count < 0.004 * n:
            assert form not in got
    for form, approx in got.items():
        assert exact[form] - 0.001 * n <= approx <= exact[form]


def test_distinct_assignees_within_bounds(spark, sf001):
    fact = jobs.Warehouse(spark, sf001).fact_implementation_milestones().where(F.col("pm_company_id").isNotNull())
    exact = {r["pm_company_id"]: (r["tasks"], r["people"]) for r in fact.groupBy("pm_company_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_distinct("assigned_user_id").alias("people")).collect()}
    got = {r["pm_company_id"]: (r["tasks"], r["assignees"]) for r in jobs.approx_distinct_assignees(spark, sf001).collect()}
    assert set(got) == set(exact)
    for company, (tasks, people) in exact.items():
        assert got[company][0] == tasks
        est = got[company][1]
        if people < 20:
            assert est == people
        else:
            assert abs(est - people) <= 0.05 * people
