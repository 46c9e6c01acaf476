"""Language of a text by cross-parsing against labelled reference texts.

Each language has the suffix automaton of a reference text: from its start it can
read exactly the strings that occur in that text.  A document is cut, from left to
right, into the longest phrases that the automaton can read.  A long
reference needs fewer phrases than a short one for any text, so each count is divided by
what the reference needs for unseen text of its own language.  The lowest quotient wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.text_arrays import LOWER, text_slices

REFERENCE_DOCUMENTS = 100
REFERENCE_CHARS = 60_000
STRIDE = 256
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def _plain(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one space for whatever lies between them, and the new bounds."""
    data = LOWER[data]
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    data = np.where(letter, data, 32)[keep]
    return data.astype(np.uint8), np.concatenate(([0], np.cumsum(keep)))[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads all substrings of ``text``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        state, new = last, len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = link[state]
                link[target] = split
                target = split
            link[new] = target
        last = new
    return moves


@lru_cache(maxsize=2)
def _automata(references: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All languages' transitions in one table, the start states, and the column of each byte.

    Column 0 is for bytes that no reference has; entry 0 means that there is no transition.
    """
    known = sorted(set(b"".join(references)))
    column = np.zeros(256, np.int64)
    column[known] = np.arange(1, len(known) + 1)
    automata = [suffix_automaton(text) for text in references]
    starts = np.cumsum([1] + [len(a) for a in automata[:-1]])
    table = np.zeros((1 + sum(map(len, automata)), len(known) + 1), np.int32)
    for start, automaton in zip(starts.tolist(), automata, strict=True):
        for state, moves in enumerate(automaton, start):
            for symbol, target in moves.items():
                table[state, column[symbol]] = target + start
    return table, starts, column


def count_phrases(data: np.ndarray, bounds: np.ndarray, references: tuple[bytes, ...]) -> np.ndarray:
    """Phrases that each reference (rows) needs for each document (columns).

    Texts are read in strides of 256 bytes side by side; a phrase ends with its stride.
    """
    table, starts, column = _automata(references)
    symbols, width, flat = column[data], table.shape[1], table.ravel()
    sizes = np.diff(bounds)
    strides = -(-sizes // STRIDE)
    rows = np.repeat(np.arange(len(sizes)), strides)
    offset = (np.arange(len(rows)) - np.repeat(np.cumsum(strides) - strides, strides)) * STRIDE
    lengths = np.minimum(sizes[rows] - offset, STRIDE)
    order = np.argsort(-lengths, kind="stable")
    at, lengths, rows = (bounds[rows] + offset)[order], lengths[order], rows[order]
    phrases = np.ones((len(references), len(rows)), np.int64)
    state = np.repeat(starts[:, None], len(rows), axis=1)
    active = np.searchsorted(-lengths, -np.arange(STRIDE), "left")
    for step, n in enumerate(active.tolist()):
        if not n:
            break
        symbol = symbols[at[:n] + step]
        following = flat[state[:, :n] * width + symbol]
        stuck = following == 0
        phrases[:, :n] += stuck
        again = flat[starts[:, None] * width + symbol]
        state[:, :n] = np.where(stuck, np.where(again == 0, starts[:, None], again), following)
    return np.array([np.bincount(rows, weights=p, minlength=len(sizes)) for p in phrases])


def reference_texts(labelled: DataFrame, documents: int = REFERENCE_DOCUMENTS,
                    chars: int = REFERENCE_CHARS) -> dict[str, str]:
    """A reference text per language from ``labelled`` (doc_id, text, lang).

    The model is fitted on a bounded sample: whole texts of at most ``documents``
    documents of each language, chosen by a hash, until they have ``chars`` characters
    together.  Texts of more than a tenth of that come last, so that one document
    doesn't stand for its language.  Rows without a language or text are left out.
    """
    long = F.length("text") > chars // 10
    by_chance = Window.partitionBy("lang").orderBy(long, F.when(long, F.length("text")), F.xxhash64(F.lit(5), "doc_id"), "text")
    rows = (labelled.where("lang is not null and text is not null").select("lang", "doc_id", "text")
            .withColumn("place", F.row_number().over(by_chance)).where(F.col("place") <= documents)
            .where(~long | (F.col("place") == 1)).orderBy("lang", "place").select("lang", "text").collect())
    texts: dict[str, list[str]] = {}
    for row in rows:
        known = texts.setdefault(row["lang"], [])
        if sum(map(len, known)) < chars:
            known.append(row["text"])
    return {lang: "\n".join(parts) for lang, parts in texts.items()}


def phrase_rate(reference: bytes) -> float:
    """Phrases per byte that half of ``reference`` needs for its other half."""
    half = len(reference) // 2
    unseen = np.frombuffer(reference[half:], np.uint8)
    if not half:
        return 1.0
    return float(count_phrases(unseen, np.array([0, len(unseen)]), (reference[:half],))[0, 0]) / len(unseen)


def predict_language(text: Column, references: dict[str, str]) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``lang`` is ``und`` with score 0 for texts that are null or without letters,
    and for all texts if there is no reference.  The score is the share of
    (normalised) phrases that the best language saves against the second best (1 if it
    is the only one).  Ties go to the first language by name.
    """
    names = sorted(references)
    plain = []
    for name in names:
        data = np.frombuffer(references[name].encode(), np.uint8)
        plain.append(_plain(data, np.array([0, len(data)]))[0].tobytes())

    rates = np.array([[phrase_rate(reference)] for reference in plain])

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for part in text_slices(texts):
            data, bounds = _plain(part.data, part.bounds)
            if not names:
                langs += ["und"] * (part.last - part.first)
                scores += [0.0] * (part.last - part.first)
                continue
            phrases = count_phrases(data, bounds, tuple(plain)) / rates
            best = phrases.argmin(axis=0)
            ordered = np.sort(phrases, axis=0)
            saved = 1 - ordered[0] / np.maximum(ordered[1], 1e-9) if len(names) > 1 else np.ones(phrases.shape[1])
            ascii_letters = np.concatenate(([0], np.cumsum((data > 96) & (data < 123))))[bounds]
            for row, letters in enumerate(np.diff(ascii_letters).tolist()):
                known = letters or any(map(str.isalpha, texts[part.first + row].as_py() or ""))
                langs.append(names[best[row]] if known else "und")
                scores.append(float(saved[row]) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])
    return predict(text)
