"""Different texts under one id, and repeated rows, in the operators that remove what is repeated."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from onramp.llm.line_dedup import drop_repeated_lines
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.repeated_text import nearest_smaller, prefix_ranks, remove_repeated_text

SCHEMA = "doc_id long, text string"


def test_lines_of_another_text_with_the_same_id_stay(spark):
    common, own = "a line that many of the texts share", "my own first line that nobody else has"
    rows = [(1, f"{common}\nx"), (1, f"{own}\ny"), (2, common), (3, common), (3, common), (3, f"z\n{common}")]
    got = sorted((r["row"]["doc_id"], r["row"]["text"], r["kept"]) for r in drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect())
    kept = {text: after for _, text, after in got}
    assert len(got) == len(rows) and kept[f"{own}\ny"] == f"{own}\ny" and kept[f"{common}\nx"] == "x"
    # Of the two texts with the largest id, one keeps the line.
    assert sorted((kept[common] == common, kept[f"z\n{common}"] == f"z\n{common}")) == [False, True]


def test_groups_of_texts_with_the_same_id(spark):
    base = " ".join(f"w{k}" for k in range(60))
    rows = [(5, base), (5, "another text that is like none of the others here"), (3, base + " end"), (9, base), (9, base),
            (2, "a third text under an id of its own and nothing else")]
    got = {(r["row"]["doc_id"], r["row"]["text"]): r["component"] for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {rows[0]: 3, rows[1]: 5, rows[2]: 3, rows[3]: 3, rows[5]: 2}


@pytest.mark.parametrize("keep", ["none", "first"])
@pytest.mark.parametrize("gathered", [5_000, 1])
def test_repeated_text_of_texts_with_the_same_id(spark, monkeypatch, keep, gathered):
    import onramp.llm.repeated_text as module
    monkeypatch.setattr(module, "GATHERED_OCCURRENCES", gathered)
    rng, size = random.Random(6), 80
    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))
    passage = prose(150)
    texts = [(i % 4, prose(rng.randint(0, 90)) + passage[rng.randint(0, 40):] + prose(rng.randint(0, 90))) for i in range(12)]
    texts += [(1, prose(400)), (2, None)]
    got = {tuple(r["key"]): r["kept"].decode() for r in remove_repeated_text(
        spark.createDataFrame(texts, SCHEMA), length=size, keep=keep).withColumn("key", F.struct("doc_id", "n_bytes")).collect()}
    # Texts under one id come in the order of a hash, so "first" is compared by what is left in all.
    where = {}
    for i, (_, text) in enumerate(texts):
        for k in range(len(text or "") - size + 1):
            where.setdefault(text[k:k + size], []).append((i, k))
    if keep == "none":
        for i, (doc, text) in enumerate(texts):
            gone = np.zeros(len(text or ""), bool)
            for places in where.values():
                for at, k in places if len(places) > 1 else ():
                    if at == i:
                        gone[k:k + size] = True
            assert got[doc, len(text or "")] == "".join(c for c, g in zip(text or "", gone, strict=True) if not g)
    else:
        left = list(got.values())
        assert all(sum(string in text for text in left) == 1 for string, places in where.items() if len(places) == len(texts) - 2)
        assert texts[-2][1] in left


def test_equal_rows_count_as_one_text(spark):
    # The second text shares only a part, so the copies are compared byte by byte.
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text[100:220] + "x" * 30)], SCHEMA)
    first = sorted(len(r["kept"]) for r in remove_repeated_text(rows, length=50, keep="first").collect())
    assert first == [30, 300, 300]
    assert sorted(len(r["kept"]) for r in remove_repeated_text(rows, length=50, keep="none").collect()) == [0, 0, 30]


def test_suffix_order_and_nearest_smaller():
    rng = np.random.default_rng(3)
    for length in (1, 5, 8, 13, 40):
        data = rng.integers(97, 99, 300).astype(np.uint8)
        strings = [data[k:k + length].tobytes() for k in range(300 - length + 1)]
        order = {string: rank for rank, string in enumerate(sorted(set(strings)))}
        assert prefix_ranks(data, length).tolist() == [order[string] for string in strings]
    values = rng.integers(0, 40, 500)
    assert nearest_smaller(values).tolist() == [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(500)]
