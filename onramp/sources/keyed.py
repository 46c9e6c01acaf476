"""Stored tables with one row per key that grow by what changed.

Such a table is a base part and a few later parts that hold only rows that came, went or
changed since.  Readers take each key from the newest part that has it.  A commit names
all parts of a version, so a part that a stopped job left behind is never read.  Once
there are ``MOST_PARTS`` of them, they are folded into a new base.  A table stored by
:func:`onramp.sources.landing.publish_table` can serve as the base.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from onramp.sources.landing import DATA, committed_markers, mark_committed, new_version

MOST_PARTS = 12
DELETED = "_deleted"


def merge_parts(spark: SparkSession, parts: list[str], key: str) -> DataFrame:
    """The rows of a table that consists of a base and later changes, in order."""
    base = spark.read.parquet(parts[0])
    with_flag = StructType([*base.schema.fields, StructField(DELETED, BooleanType())])
    changes = None
    for number, part in enumerate(parts[1:]):
        rows = (spark.read.schema(with_flag).parquet(part)
                .select(key, F.lit(number).alias("part"), F.struct(*base.columns, DELETED).alias("row")))
        changes = rows if changes is None else changes.unionByName(rows)
    if changes is None:
        return base
    newest = changes.groupBy(key).agg(F.max_by("row", "part").alias("row"))
    return (base.join(newest.select(key), key, "left_anti").select(*base.columns)
            .unionByName(newest.select("row.*").where(~F.col(DELETED)).drop(DELETED)))


def changed_rows(stored: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """What turns ``stored`` into ``wanted``: new and changed rows, and keys to delete."""
    columns = wanted.columns
    old = stored.select(F.col(key).alias("k"), F.struct(*columns).alias("old"))
    new = wanted.select(F.col(key).alias("k"), F.struct(*columns).alias("new"))
    differing = new.join(old, "k", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    return differing.select(*[F.col("k").alias(c) if c == key else F.col("new")[c].alias(c) for c in columns],
                            F.col("new").isNull().alias(DELETED))


def write_part(rows: DataFrame, store: str, name: str) -> str:
    """Store rows as a part that belongs to no version yet; returns its folder."""
    folder = f"{store.rstrip('/')}/{name}/part={new_version()}"
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def add_part(spark: SparkSession, parts: list[str], part: str, store: str, name: str, key: str) -> list[str]:
    """The parts of a table after the changes in ``part``; the same if it is empty."""
    if spark.read.parquet(part).isEmpty():
        return parts
    parts = [*parts, part]
    return parts if len(parts) <= MOST_PARTS else [write_part(merge_parts(spark, parts, key), store, name)]


def commit_parts(spark: SparkSession, store: str, name: str, parts: list[str], note: dict | None = None) -> None:
    """Make ``parts`` the current version; ``note`` is kept with it."""
    mark_committed(spark, f"{store.rstrip('/')}/{name}/v={new_version()}", json.dumps({"parts": parts, "note": note}))


def committed_parts(spark: SparkSession, store: str, name: str) -> tuple[list[str], dict | None]:
    """Parts and note of the current version; no parts if there is none."""
    newest = committed_markers(spark, f"{store.rstrip('/')}/{name}/v=*").orderBy(F.desc("folder")).first()
    if newest is None:
        return [], None
    if newest["content"] is None:
        return [f"{newest['folder']}/{DATA}"], None
    content = json.loads(newest["content"])
    return content["parts"], content["note"]


def read_keyed(spark: SparkSession, store: str, name: str, key: str) -> DataFrame | None:
    """The current rows of a stored table, or None when it was never stored."""
    parts, _ = committed_parts(spark, store, name)
    return merge_parts(spark, parts, key) if parts else None


def apply_changes(changes: DataFrame, store: str, name: str, key: str) -> None:
    """Store rows (with a ``_deleted`` flag) over those of the same key.  Without any, nothing is committed."""
    spark = changes.sparkSession
    parts, _ = committed_parts(spark, store, name)
    if parts:
        after = add_part(spark, parts, write_part(changes, store, name), store, name, key)
    else:
        after = [write_part(changes.where(~F.col(DELETED)).drop(DELETED), store, name)]
    if after != parts:
        commit_parts(spark, store, name, after)


def store_keyed(wanted: DataFrame, store: str, name: str, key: str) -> DataFrame:
    """Bring a stored table to the rows of ``wanted``, writing only those that differ; returns it."""
    spark = wanted.sparkSession
    stored = read_keyed(spark, store, name, key)
    changes = wanted.withColumn(DELETED, F.lit(False)) if stored is None else changed_rows(stored, wanted, key)
    apply_changes(changes, store, name, key)
    return read_keyed(spark, store, name, key)
