"""Column functions and rules on small hand-made rows (all values made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from onramp.functions.parsing import decimal_text_to_double, integer_text_to_long, utc_day_diff
from onramp.functions.rules import milestone_type, size_cohort
from onramp.functions.text import company_domain, email_domain, full_name, record_url

DEALS = [
    ("a", None, "closedwon", "no_date"),
    ("b", "", "closedwon", "no_date"),
    ("c", "soon", "closedwon", "no_date"),
    ("d", "2023-06-03T06:00:00Z", "ClosedWon", "kept"),
    ("e", "2023-06-03", "closedwon", "too_old"),
    ("f", "2023-06-03 23:00:00", "closedwon", "too_old"),
    ("g", "2023-06-03T05:00:00-08:00", "closedwon", "too_old"),
    ("h", "2020-01-01", "closedlost", "too_old"),
    ("i", "2024-01-01", "closed won", "not_won"),
    ("j", "2024-01-01", None, "not_won"),
    ("k", "2030-01-01", "closedwon", "kept"),
]


TITLES = [
    ("CS handoff kickoff", "CS Handoff"), ("Analytics handoff", "CS Handoff"),
    ("Welcome email before call", "Welcome Call"), ("Sales handoff kickoff", "Welcome Call"),
    ("Send WELCOME email", "Welcome Email"), ("Claim assignment", "IM Assignment"),
    ("Share project plan", "Project Plan"), ("Data cutover", "Data Pull"),
    ("Data sign-off", "Data Sign Off"), ("Go-live training", "Training"), ("GoLive", "Go Live"),
    ("Sales handoff", "Sales Handoff"), ("Kick off", "Other"), ("go  live", "Other"),
    ("go‐live", "Other"), ("under_score", "Other"), (None, "Other"),
]


def test_title_rules_first_match(spark):
    df = spark.createDataFrame([(t,) for t, _ in TITLES], "title string")
    got = [r["m"] for r in df.select(milestone_type("title").alias("m")).collect()]
    assert got == [label for _, label in TITLES]


@pytest.mark.parametrize("routes,label", [(-1, "1-2 trucks"), (0, "1-2 trucks"), (2, "1-2 trucks"),
                                          (3, "3-14 trucks"), (14, "3-14 trucks"), (15, "15-49 trucks"),
                                          (49, "15-49 trucks"), (50, "50+ trucks"), (None, "Unknown")])
def test_size_cohorts(spark, routes, label):
    df = spark.createDataFrame([(routes,)], "r long")
    assert df.select(size_cohort("r")).first()[0] == label


def test_numeric_text_names_links_and_days(spark):
    df = spark.createDataFrame(
        [("7", "Ann", None, dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2, 0, 1)),
         ("", None, None, None, None), ("n/a", None, None, None, None), ("1,200", None, None, None, None),
         (" 1e3 ", None, None, None, None), ("3.5", None, None, None, None)],
        "t string, first string, last string, a timestamp, b timestamp")
    rows = df.select(decimal_text_to_double("t").alias("d"), integer_text_to_long("t").alias("i"),
                     full_name("first", "last").alias("n"), utc_day_diff("b", "a").alias("days")).collect()
    assert [r["d"] for r in rows] == [7.0, None, None, None, 1000.0, 3.5]
    assert [r["i"] for r in rows] == [7, None, None, None, None, None]
    assert rows[0]["n"] == "Ann " and rows[1]["n"] == " "
    assert rows[0]["days"] == 1
    links = spark.createDataFrame([("5",), (None,)], "id string").select(
        record_url("https://crm.example.invalid/contacts", "4410", "0-2", F.col("id"))).collect()
    assert [r[0] for r in links] == ["https://crm.example.invalid/contacts/4410/record/0-2/5", None]


def test_domains(spark):
    df = spark.createDataFrame([("Ann@Mail.Example ", " WWW.Acme.example "), ("no-at-sign", "www."), (None, "")],
                               "email string, domain string")
    rows = df.select(email_domain("email").alias("e"), company_domain("domain").alias("c")).collect()
    assert [(r["e"], r["c"]) for r in rows] == [("mail.example", "acme.example"), (None, None), (None, None)]


def test_run_ids_and_partition_values(spark):
    from onramp.functions.parsing import run_of_path, run_partition_values, run_time
    df = spark.createDataFrame([("2025-03-14T18:00:10Z",), ("2025-01-02T03:04:05+02:00",)], "t string")
    dt_, hr, run = run_partition_values(F.col("t").try_cast("timestamp"))
    rows = df.select(dt_.alias("dt"), hr.alias("hr"), run.alias("run")).collect()
    assert [tuple(r) for r in rows] == [("2025-03-14", "18", "20250314T180010Z"), ("2025-01-02", "01", "20250102T010405Z")]
    back = df.select(run_time(run).alias("t2"), F.col("t").try_cast("timestamp").alias("t1")).collect()
    assert all(r["t1"] == r["t2"] for r in back)
    paths = spark.createDataFrame([("raw/pm/x/dt=2025-03-14/hr=07/run=20250314T060504Z/f.json.gz",), ("raw/none",)], "p string")
    assert [r[0] for r in paths.select(run_of_path("p")).collect()] == ["20250314T060504Z", None]
