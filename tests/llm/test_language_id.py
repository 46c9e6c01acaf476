"""Language prediction with few labels, and phrase counts against a plain longest-match loop."""

import random

import numpy as np
from pyspark.sql import functions as F

from onramp.llm.language_id import STRIDE, count_phrases, predict_language, reference_texts

SYLLABLES = {"en": ["the", "ing", "wh", "sh", "and", "er"], "fr": ["eau", "ou", "é", "que", "ai", "er"], "de": ["sch", "ei", "ü", "ung", "cht", "er"]}


def _text(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_a_language_with_two_labelled_documents_is_found(spark):
    rng = random.Random(8)
    labelled = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en"] * 100 + ["fr"] * 100 + ["de"] * 2)]
    unseen = [(i, _text(rng, lang), lang) for i, lang in enumerate(["en", "fr", "de"] * 50)]
    schema = "doc_id long, text string, lang string"
    references = reference_texts(spark.createDataFrame(labelled, schema))
    found = (spark.createDataFrame(unseen, schema).select("lang", predict_language(F.col("text"), references)["lang"].alias("p"))
             .groupBy("lang").agg(F.avg((F.col("lang") == F.col("p")).cast("int"))).collect())
    assert len(found) == 3 and all(share >= 0.9 for _, share in found)


def test_references_hold_whole_texts(spark):
    rows = [(i, f"{'word ' * 30}end{i}.", "en") for i in range(50)] + [(99, "x" * 5000, "en"), (100, "lang " * 900, "de")]
    references = reference_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), chars=2000)
    assert references["de"] == "lang " * 900
    assert all(text in {r[1] for r in rows} for text in references["en"].split("\n"))
    assert 2000 <= len(references["en"]) < 2200


def test_phrase_counts_match_a_plain_loop():
    rng = random.Random(9)
    reference = " ".join(_text(rng, lang, 30) for lang in SYLLABLES).encode()  # holds every byte of the texts
    texts = [_text(rng, lang, n).encode() for lang in SYLLABLES for n in (1, 5, 150)] + [b""]

    def phrases(text):
        count, start = 0, 0
        while start < len(text):
            end = start + 1
            while end <= len(text) and text[start:end] in reference:
                end += 1
            start, count = max(start + 1, end - 1), count + 1
        return count
    bounds = np.cumsum([0, *map(len, texts)])
    got = count_phrases(np.frombuffer(b"".join(texts), np.uint8), bounds, (reference,))[0]
    for text, n in zip(texts, got.tolist(), strict=True):
        assert n == sum(phrases(text[i:i + STRIDE]) for i in range(0, len(text), STRIDE))
