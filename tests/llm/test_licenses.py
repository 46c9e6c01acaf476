"""Licence notices against a plain search over all runs of pieces."""

import random
import re
from collections import Counter

from onramp.llm.licenses import license_notices, scan_licenses


def _bigrams(words):
    return Counter(zip(words, words[1:], strict=False))


def _best(text, notice, least):
    """Likeness and first line of the best run, -1 for a whole text, and the lines that match by themselves."""
    def words(part):
        return re.findall(r"[^\W_]+", part.lower())
    pieces = [(n, words(piece)) for n, line in enumerate(text.split("\n")) for piece in re.split(r"(?<=[.!?:;,])\s+", line)]
    pieces, wanted, found, own = [p for p in pieces if p[1]], _bigrams(words(notice)), [], set()
    for first in range(len(pieces)):
        for last in range(first, len(pieces)):
            run = _bigrams([word for _, part in pieces[first:last + 1] for word in part])
            alike = 2 * (run & wanted).total() / max(1, run.total() + wanted.total())
            if alike >= least:
                whole = "\n" in text and last - first == len(pieces) - 1
                found.append((alike, 1 if whole else -pieces[first][0]))
                own |= {pieces[first][0]} if pieces[first][0] == pieces[last][0] else set()
    return found and (round(max(found)[0], 9), -max(found)[1], len(own))


def test_best_run_of_all(spark):
    rng = random.Random(8)
    notices = {"X": "a b c a b d e f. a b c", "Y": "c d e f", "Z": "a a a b b"}
    texts = ["".join(rng.choice("abcdefg") + rng.choice([" ", " ", " ", ", ", ". ", "\n"]) for _ in range(rng.randint(1, 40)))
             for _ in range(150)] + list(notices.values())
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame(list(notices.items()), "license string, notice string")
    for least in (0.6, 0.8):
        got = {(r["doc_id"], r["license"]): (round(r["likeness"], 9), r["line"], r["n_lines"])
               for r in scan_licenses(table, known, least).collect()}
        best = {(i, name): _best(text, notice, least) for i, text in enumerate(texts) for name, notice in notices.items()}
        assert got == {key: found for key, found in best.items() if found}


def test_notice_with_many_words_in_between(spark):
    # Made-up notice of 600 words in lines of ten, with 150 other words in the middle.
    words = [f"w{k}" for k in range(600)]
    def lines(words):
        return "\n".join(" ".join(words[k:k + 10]) for k in range(0, len(words), 10))
    text = "\n".join(["code before it"] * 40 + [lines(words[:300]), lines([f"new{k}" for k in range(150)]), lines(words[300:])])
    notice = spark.createDataFrame([("X", " ".join(words))], "license string, notice string")
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), notice).collect()
    assert [(round(r["likeness"], 2), r["line"]) for r in found] == [(0.89, 40)]


def test_repeated_rows_and_very_long_texts(spark):
    full = dict(license_notices()[-5:])["GPL-3.0"]
    rows = [(1, "Released under the MIT License.")] * 3 + [(2, "plain words " * 1_000_000 + "\n" + full)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["line"]) for r in found) == [(1, "MIT", 0), (2, "GPL-3.0", 1)]
