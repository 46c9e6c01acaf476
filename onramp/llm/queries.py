"""The corpus operators applied to the tables of a folder.

Each function takes the session and a folder with ``documents.parquet`` (or
``embeddings.parquet``) and returns one row per document or vector, with digests in
place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onramp.llm.cover_tree import linked_vectors
from onramp.llm.language_id import predict_language, reference_texts
from onramp.llm.licenses import scan_licenses
from onramp.llm.line_dedup import drop_repeated_lines
from onramp.llm.mixing import copies_to_take
from onramp.llm.near_duplicates import near_duplicate_groups
from onramp.llm.packing import pack_documents
from onramp.llm.quality_rules import MEASURES, judge_documents
from onramp.llm.repeated_text import remove_repeated_text
from onramp.llm.token_counts import section_token_counts


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the 200-byte strings that occur anywhere else."""
    return (remove_repeated_text(_documents(spark, root), length=200, keep="none")
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                    F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    return (copies_to_take(_documents(spark, root))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in each document."""
    return scan_licenses(_documents(spark, root))


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Each document without lines that other documents share."""
    return (drop_repeated_lines(_documents(spark, root), min_chars=20, min_documents=3)
            .select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line, from whole documents encoded once."""
    return section_token_counts(_documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return (near_duplicate_groups(_documents(spark, root), width=3, percent=85)
            .select("row.doc_id", "n_shingles", F.col("component").alias("component_id"),
                    (F.col("doc") == F.col("component")).alias("kept")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, and whether it and its source pass the quality rules."""
    return judge_documents(_documents(spark, root)).select("row.doc_id", *MEASURES, "base_failed", "kept", "host_failure_rate")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out from learning."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    references = reference_texts(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), references).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json")).drop("ids")


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.9."""
    return (linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), cosine=0.9)
            .select("vec_id", "n_links", F.col("component").alias("component_id"),
                    (F.col("vec_id") == F.col("component")).alias("kept")))
