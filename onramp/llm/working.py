"""Shared pieces: lineage cuts in the cluster's shared folder, document keys, checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onramp.session import shared_dir

BROADCAST_ROWS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs only the running step.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """``doc_id``, or for documents without one a hash of the text.

    Rows that repeat a document share its key.
    """
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def text_version() -> Column:
    """Hash of the text, which tells apart different texts that share a ``doc_id``."""
    return F.xxhash64("text")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one struct ``row``, beside ``doc``, so that no name can clash."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"),
                       document_key().alias("doc"))


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count shows at most ``most`` rows; else leave the join to Spark.

    ``df`` should be stored already, as it is counted first.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
