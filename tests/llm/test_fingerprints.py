"""Document fingerprints on made-up texts: equal texts, edited copies, odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from onramp.llm.fingerprints import fingerprints, lexicon, likeness

SCHEMA = "doc_id long, text string, term long, row string, copies int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdefghi", k=rng.randint(3, 8))) for _ in range(3000)]
    return [" ".join(["the", *rng.choices(words, k=rng.choice([8, 40, 400]))]) for _ in range(200)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_lexicon_keeps_the_band(spark, texts):
    counts = {}
    for text in texts:
        for word in set(text.split()):
            counts[word] = counts.get(word, 0) + 1
    table = spark.range(1).select(F.flatten(lexicon(_docs(spark, texts), 0.01, 0.05)).alias("terms")).first()
    band = [(w,) for w, n in counts.items() if 2 <= n <= 10]
    assert set(table["terms"]) == {r[0] for r in spark.createDataFrame(band, "w string").select(F.xxhash64("w")).collect()}


def test_likeness_follows_shared_terms(spark, texts):
    docs = _docs(spark, texts)
    terms = lexicon(docs, most=0.2)  # of so few texts, 5% would leave the short ones without terms
    halves = [" ".join(t.split()[:len(t.split()) // 2] + texts[(i + 1) % 200].split()[:len(t.split()) // 2]) for i, t in enumerate(texts)]
    shuffled = [" ".join(reversed(t.upper().split())) + " ." for t in texts]
    own, half, same = (fingerprints(d, terms, **{n: "text"}).select("doc_id", n) for d, n in (
        (docs, "own"), (_docs(spark, halves), "half"), (_docs(spark, shuffled), "same")))
    other = own.select(((F.col("doc_id") + 100) % 200).alias("doc_id"), F.col("own").alias("other"))
    rows = (own.join(half, "doc_id").join(same, "doc_id").join(other, "doc_id")
            .select("doc_id", *(likeness(F.col("own"), F.col(n)).alias(n) for n in ("half", "same", "other"))).collect())
    assert len(rows) == 200 and all(r["same"] == 1 for r in rows)
    share = []
    for r in rows:
        a, b = set(texts[r["doc_id"]].split()[1:]), set(halves[r["doc_id"]].split()[1:])
        share.append(len(a & b) / len(a | b))
    assert abs(sum(r["half"] for r in rows) / 200 - sum(share) / 200) < 0.1
    assert sum(r["half"] > r["other"] for r in rows) > 190 and sum(r["other"] for r in rows) / 200 < 0.03


def test_odd_rows(spark, texts):
    odd = [None, "", " .\n", "the", "The!", "unheardof wordsonly", "x " * 300_000, texts[0], texts[0]]
    docs = _docs(spark, odd)
    docs = docs.union(docs.where("doc_id = 3"))
    found = fingerprints(docs, lexicon(_docs(spark, texts)), fingerprint="text")
    assert found.columns == [*docs.columns, "fingerprint"]
    got = found.collect()
    by_id = {r["doc_id"]: r["fingerprint"] for r in got}
    assert len(got) == len(odd) + 1
    assert by_id[0] == by_id[1] == by_id[2] and by_id[3] == by_id[4] and by_id[7] == by_id[8]
    assert len({str(by_id[i]) for i in (0, 3, 5, 6, 7)}) == 5
    assert fingerprints(docs.where(F.lit(False)), lexicon(docs.where(F.lit(False))), fingerprint="text").count() == 0
