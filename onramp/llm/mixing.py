"""Mix the sources of a corpus to target weights by repeating whole documents.

The words of each source are summed, each source gets a target, and target over
words is the source's repetition rate.  A document is taken floor(rate) times,
and once more with a probability equal to the remaining fraction.

The draws are hashes, so reruns and lost executors repeat them.  Documents of a
source are dealt by hash into strata of about a thousand and, in order of size,
share the stratum's draw: each is still taken with its probability, but long and
short documents are taken evenly, which keeps a source's words near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from onramp.llm.working import broadcast_if_small, document_key, keyed_rows, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
STRATUM_DOCUMENTS = 1_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    # Each word leaves one character, so no array of words is built.
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, WORD, "x"), r"[\x20\x09-\x0D]+", "")),
                      F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times all words.  A target stops at ``most`` times its
    source; the excess goes to the others by weight until no target is above.
    ``sizes`` has one row per source, so ordering it in one task is cheap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(Window.partitionBy())
    limit = F.col("source_size") * F.lit(float(most))
    weighted = sizes.select("source", "source_size", weight.alias("weight"), (total * share).alias("total"),
                            limit.alias("limit"))
    # In order of limit per weight, sources fill up one after the other.  The first one
    # whose limit is above the level left for it has the highest such level, and it holds
    # for all that follow.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = weighted.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(
        Window.partitionBy())
    return levels.select("source", "source_size",
                         F.least("limit", F.coalesce(open_level * F.col("weight"), "limit")).alias("target"))


def copies_to_take(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``doc`` (its key), ``source``,
    ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``.
    A null source is a source of its own; documents without words are never
    taken; rows that repeat a document share its draw.
    """
    sizes = stored(docs.select("doc_id", document_key().alias("doc"), "source", word_count(F.col("text")).alias("size")))
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")))
    targets = source_targets(totals.select("source", "source_size"), weights, share, most)
    counts = totals.select(F.col("source").alias("of_source"), "documents")
    sources = stored(targets.join(counts, F.col("source").eqNullSafe(F.col("of_source"))).drop("source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    stratum = F.pmod(F.xxhash64(F.lit(seed), "doc"), F.ceil(F.col("documents") / STRATUM_DOCUMENTS))
    draw = F.pmod(F.xxhash64(F.lit(seed), "source", "stratum"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    place = F.dense_rank().over(Window.partitionBy("source", "stratum").orderBy("size", "doc"))
    fraction = F.col("rate") - F.floor("rate")
    once_more = F.floor(F.col("draw") + F.col("place") * fraction) - F.floor(F.col("draw") + (F.col("place") - 1) * fraction)
    return (sizes.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("rate", rate).withColumn("stratum", stratum)
            .withColumn("draw", draw).withColumn("place", place)
            .select("doc_id", "doc", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.floor("rate") + once_more).otherwise(0).cast("long").alias("copies")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    taken = (copies_to_take(docs, weights, share, most, seed).where("copies > 0")
             .select("doc", "source", "size", "copies").distinct())
    # Rows can share a key across sources and sizes, and each source and size has its own number of copies.
    rows = keyed_rows(docs).withColumn("words", word_count(F.col("row.text"))).alias("rows")
    same = ((F.col("rows.doc") == F.col("taken.doc")) & (F.col("words") == F.col("taken.size"))
            & F.col("row.source").eqNullSafe(F.col("taken.source")))
    return (rows.join(taken.alias("taken"), same)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
