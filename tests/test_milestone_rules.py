"""Rules from a table label titles as testing every rule in order does."""

import re

from onramp.plans.reports import milestone_rules_from_table

# Made-up rules: wildcards, characters that LIKE treats specially, short and empty ones, ties.
RULES = [(5, "call", "welcome%CALL"), (3, "under", "a_b"), (4, "slash", "c\\d"), (6, "short", "qa"), (7, "split", "x%y"),
         (2, "first", "kick-off"), (2, "first", "kickoff"), (8, "call again", "welcome"), (9, "none", None), (1, "long", "data sign%off%done")]
TITLES = ["Welcome the CALL", "call welcome", "a_b", "axb", "C\\D", "cd", "QA", "q a", "x and y", "y and x", "Kickoff welcome call",
          "data sign off: done", "data sign done off", "", None, None, "line\nkick-off", "aaaa", "QA", "é%_\\"]


def _expected(title, rules):
    for _, label, pattern in sorted(r for r in rules if r[2] is not None):
        if title is not None and re.search(".*".join(map(re.escape, pattern.lower().split("%"))), title.lower(), re.S):
            return label
    return "Other"


def test_labels_equal_a_plain_search(spark):
    tasks = spark.createDataFrame(list(enumerate(TITLES)), "task_id long, task_title string")
    for rules in (RULES, [*RULES, (10, "rest", "")], []):
        table = spark.createDataFrame(rules, "priority int, label string, pattern string")
        got = {r["task_id"]: r["milestone_type"] for r in milestone_rules_from_table(tasks, table).collect()}
        assert got == {i: _expected(title, rules) for i, title in enumerate(TITLES)}
