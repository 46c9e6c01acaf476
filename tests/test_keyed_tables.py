"""Tables of a base and later changes: merging, folding, stops between writes."""

import os
import random
import tempfile

from onramp.sources import keyed
from onramp.sources.landing import publish_table

ROWS = "id string, n long, tags array<string>"


def test_many_changes_leave_the_last_row_of_each_key(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MOST_PARTS", 3)
    store, rng, want = tempfile.mkdtemp(prefix="keyed-"), random.Random(5), {}
    for _ in range(6):
        for key in rng.sample("abcdefgh", 3):
            if key in want and rng.random() < 0.4:
                del want[key]
            else:
                want[key] = (rng.choice([None, 1, 2]), rng.choice([None, [], ["x", None]]))
        wanted = spark.createDataFrame([(k, *v) for k, v in want.items()], ROWS)
        got = {r["id"]: (r["n"], r["tags"]) for r in keyed.store_keyed(wanted, store, "t", "id").collect()}
        assert got == want
    assert len(keyed.committed_parts(spark, store, "t")[0]) <= 3


def test_only_changed_rows_are_written_over_a_published_table(spark):
    store = tempfile.mkdtemp(prefix="keyed-")
    rows = [(str(i), i, None) for i in range(50)]
    publish_table(spark.createDataFrame(rows, ROWS), store, "t")
    wanted = spark.createDataFrame([*rows[2:], ("1", 100, ["y"]), ("new", None, None)], ROWS)
    assert keyed.store_keyed(wanted, store, "t", "id").count() == 50
    parts, _ = keyed.committed_parts(spark, store, "t")
    assert {(r["id"], r["_deleted"]) for r in spark.read.parquet(parts[-1]).collect()} == {("0", True), ("1", False), ("new", False)}
    versions = sorted(os.listdir(f"{store}/t"))
    keyed.store_keyed(wanted, store, "t", "id")
    assert [v for v in sorted(os.listdir(f"{store}/t")) if v.startswith("v=")] == [v for v in versions if v.startswith("v=")]


def test_a_part_without_a_commit_is_not_read(spark):
    store = tempfile.mkdtemp(prefix="keyed-")
    rows = spark.createDataFrame([("a", 1, None)], ROWS)
    keyed.store_keyed(rows, store, "t", "id")
    keyed.write_part(keyed.changed_rows(rows, rows.limit(0), "id"), store, "t")
    assert keyed.read_keyed(spark, store, "t", "id").count() == 1
    assert keyed.read_keyed(spark, store, "never_stored", "id") is None
