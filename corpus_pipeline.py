"""Documents to training sequences: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, root) and returns the
documents that go on, with their columns; the last returns the packed pieces.  ``run``
applies them to the documents of a folder and stores what each step returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.line_dedup import drop_repeated_lines
from onramp.llm.mixing import mix_sources
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.packing import pack_documents
from onramp.llm.quality_rules import judge_documents
from onramp.llm.queries import tokenizer_file
from onramp.llm.working import stored


def passing_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, their own and their source's."""
    return judge_documents(docs).where("kept").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that others share; ``n_chars`` follows the text."""
    def changed(row: Column) -> Column:
        row = row.withField("text", F.col("kept"))
        return row.withField("n_chars", F.length("kept").cast("long")) if "n_chars" in docs.columns else row

    lines = drop_repeated_lines(docs)
    return lines.select(F.when(F.col("n_dropped") > 0, changed(F.col("row"))).otherwise(F.col("row")).alias("row")).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, also if rows repeat a doc_id or have none."""
    # An id can stand for several texts, so id and text together are the key; only equal rows share one.
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("whole"),
                       F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    return near_duplicate_groups(rows).where("doc = component").dropDuplicates(["doc"]).select("row.whole.*")


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in training sequences, with their token ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", passing_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
