"""The dataset manifest against a plain Merkle tree, with odd rows and superblocks of every size."""

import hashlib

import pytest
from pyspark.sql import functions as F

from onramp.llm.manifest import dataset_manifest, record_digest

SCHEMA = "doc_id long, text string, lang string, place int, leaf string, tree string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.fixture(scope="module")
def rows():
    rows = [(i, f"text {i} é", "en") for i in range(77)] + [(i, f"text {i}", "de") for i in range(100, 104)]
    return rows + [(200, "alone", "fr"), (None, "no id", None), (201, None, None), (202, "", ""), (203, "same", "es"), (203, "same", "es")]


@pytest.mark.parametrize("bits", [3, 10])
def test_manifest_matches_a_plain_tree(spark, rows, bits):
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") == 5, "changed").otherwise(F.col("text"))
    got = dataset_manifest(docs, record_digest("doc_id", "text"), record_digest("doc_id", text), bits=bits).collect()

    def leaf(doc, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, text)))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree_of([leaf(d, t) for d, t, x in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) if x == lang])
             for lang in langs}
    root = tree_of([trees[lang][-1][0] for lang in langs])[-1][0]
    assert sorted(r["leaf"] for r in got) == sorted(leaf(d, t) for d, t, _ in rows)
    by_leaf = {leaf(d, t): x for d, t, x in rows}
    for r in got:
        assert (r["root"], r["subroot"]) == (root, trees[by_leaf[r["leaf"]]][-1][0])
        node = r["leaf"]
        for step in r["proof"]:
            node = sha(step.replace("*", node))
        assert node == root
        assert r["verified"] == (r["doc_id"] != 5) == (r["folded_root"] == root)


def test_an_empty_table_and_a_single_row(spark):
    docs = spark.createDataFrame([(1, "x", "en", 1, "", "")], SCHEMA)
    only = dataset_manifest(docs, record_digest("text")).first()
    assert only["leaf"] == only["subroot"] == only["root"] == sha("1:x") and only["proof"] == [] and only["verified"]
    assert dataset_manifest(docs.where(F.lit(False)), record_digest("text")).count() == 0
