"""Fingerprints of documents from terms of middling frequency (I-Match with random lexicons).

The lexicon holds the terms whose inverse document frequency lies in a band: very common
terms say little, and very rare ones are often typing errors.  A document's distinct terms
in the lexicon are sorted and hashed.  One such hash changes with any term, so it is taken
over several random subsets of the lexicon, too.  Each draw is thinned out to a quarter
again and again: documents of any length meet subsets that hold one or two of their terms,
and the share of these with equal hashes tells how many terms two documents share.

Only DataFrame functions are used, no Python workers.  A fingerprint is a column of the
row that holds the text, so texts are neither shuffled nor taken apart.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS, DEPTHS = 16, 5


def _terms(text: Column) -> Column:
    """Hashes of the distinct runs of letters and digits in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> Column:
    """The terms that a share of ``least`` to ``most`` of all ``docs`` holds, as a constant column.

    The inverse document frequency of these terms lies between ``-ln(most)`` and
    ``-ln(least)``.  There are at most as many as a document has on average, divided by
    ``least``, however many documents there are, so they fit into each task.  The constant
    is a hash table: term hashes in as many lists as there are terms.
    """
    n = docs.count()
    rows = (docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
            .where(F.col("count").between(least * n, most * n)).select("term").collect())
    table: list[list[int]] = [[] for _ in range(max(1, len(rows)))]
    for row in rows:
        table[row["term"] % len(table)].append(row["term"])
    return F.from_json(F.lit(json.dumps(table)), "array<array<bigint>>")


def fingerprints(docs: DataFrame, terms: Column, **texts: str) -> DataFrame:
    """Add a fingerprint for each text column, as in ``print="text"``, with the ``terms`` of a ``lexicon``.

    A fingerprint is a list per depth of hashes, null where a subset of the lexicon has
    none of the text's terms.  Equal texts have equal fingerprints.  A text without a term
    in the lexicon gets that of a single term made from all its terms; null counts as
    empty.  Each row of ``docs`` stays, with its columns.
    """
    def known(term: Column) -> Column:
        return F.array_contains(F.get(terms, F.pmod(term, F.size(terms)).cast("int")), term)

    def added(name: str, depth: int | str) -> str:
        return f"{name}: {depth}"

    # Each step is a select of its own, as an expression used twice would be computed twice.
    steps = docs.withColumns({added(name, "all"): _terms(F.col(f"`{text}`")) for name, text in texts.items()})
    steps = steps.withColumns({added(name, "known"): F.sort_array(F.filter(added(name, "all"), known)) for name in texts})
    steps = steps.withColumns({added(name, 0): F.array(
        F.when(F.size(added(name, "known")) > 0, F.col(added(name, "known")))
        .otherwise(F.array(F.xxhash64(F.sort_array(added(name, "all")))))) for name in texts})
    for depth in range(1, DEPTHS + 1):
        steps = steps.withColumns({added(name, depth): _thinned(
            F.array_repeat(F.col(added(name, 0))[0], DRAWS) if depth == 1 else F.col(added(name, depth - 1)), 4 ** depth)
            for name in texts})
    return steps.select(*(F.col(f"`{c}`") for c in docs.columns), *(F.array(*(
        F.transform(added(name, depth), lambda some: F.when(F.size(some) > 0, F.hash(some))) for depth in range(DEPTHS + 1)))
        .alias(name) for name in texts))


def _thinned(draws: Column, share: int) -> Column:
    """Of each draw, the terms that belong to one ``share``-th of all, another one for each draw."""
    return F.transform(draws, lambda some, draw: F.filter(some, lambda term: F.pmod(F.xxhash64(term, draw), F.lit(share)) == 0))


def likeness(one: Column, other: Column) -> Column:
    """How much of their terms two fingerprints share, from 0 to 1 (equal fingerprints).

    This is the share of equal hashes among the subsets that hold terms of either
    document.  Depths count more where more subsets hold none: there, a subset seldom
    holds two terms, so one changed term doesn't hide another that is shared.
    """
    equal, held = F.lit(0.0), F.lit(0.0)
    for depth in range(DEPTHS + 1):
        a, b = one[depth], other[depth]
        same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda v: v))
        empty = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda v: v.isNull()))
        weight = empty + F.lit(0.01)
        equal, held = equal + same * weight, held + (F.size(a) - empty) * weight
    return F.least(equal / held, F.lit(1.0))
