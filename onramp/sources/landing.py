"""Publish tables as versions.

Every write goes to a new folder ``<store>/<table>/v=<version>/``: first the data under
``data/``, then a one-record completion marker under ``commit/``.  Readers take the newest
version that has its marker, so a half-written version is never read.  (Spark's own file
listing hides names starting with ``_``, so the marker is a plain folder.)
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "commit"
DATA = "data"
MARKER_SCHEMA = "folder string, committed_at string, content string"


def new_version() -> str:
    """A version id that sorts in creation order."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def mark_committed(spark: SparkSession, folder: str, content: str | None = None) -> None:
    """Write the completion marker of a version folder (after its data)."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    (spark.createDataFrame([(folder, stamp, content)], MARKER_SCHEMA).coalesce(1)
          .write.mode("errorifexists").json(f"{folder}/{COMMIT}"))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, which may hold ``*``, matches a file or folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def committed_markers(spark: SparkSession, pattern: str) -> DataFrame:
    """Version folders matching a glob that carry a completion marker: (folder, content) rows."""
    if not any_path(spark, f"{pattern}/{COMMIT}"):
        return spark.createDataFrame([], "folder string, content string")
    return spark.read.schema(MARKER_SCHEMA).json(f"{pattern}/{COMMIT}").select("folder", "content")


def publish_table(df: DataFrame, store: str, name: str, content: str | None = None) -> str:
    """Store a table as a new committed Parquet version; returns its data folder.

    ``content`` is a note kept in the version's completion marker.
    """
    folder = f"{store.rstrip('/')}/{name}/v={new_version()}"
    df.write.mode("errorifexists").parquet(f"{folder}/{DATA}")
    mark_committed(df.sparkSession, folder, content)
    return f"{folder}/{DATA}"


def current_table_folder(spark: SparkSession, store: str, name: str) -> str | None:
    """Data folder of the newest committed version of a stored table, or None."""
    marks = committed_markers(spark, f"{store.rstrip('/')}/{name}/v=*")
    row = marks.orderBy(F.col("folder").desc()).limit(1).collect()
    return f"{row[0]['folder']}/{DATA}" if row else None


def read_table_version(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The current version of a stored table, or None when it was never published."""
    folder = current_table_folder(spark, store, name)
    return spark.read.parquet(folder) if folder else None
