"""Access to the landed tables of one warehouse folder.

Each landed table is one Parquet dataset named after the table
(``<root>/<name>.parquet``).  Landed record tables carry ``source_file``, the
path the record was landed under, from which the run id is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onramp.functions.parsing import run_of_path
from onramp.schemas import LANDED_JSON
from onramp.sources.runs import load_runs

CRM_TABLES = ("crm_deals", "crm_companies")
PM_TABLES = ("pm_companies", "pm_users", "pm_task_statuses", "pm_task_types",
             "pm_lists", "pm_tasks")
LANDED_TABLES = CRM_TABLES + PM_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder."""
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed record table with its ``run`` column derived from ``source_file``."""
    df = read_table(spark, root, name)
    return df.withColumn("run", run_of_path("source_file"))


class Tables:
    """Lazy, named access to the tables under one folder.

    Each table is opened once; every plan built from this object shares the
    same relation, so its schema is read once and equal sub-plans are
    recognised (and their exchanges reused) by the optimizer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._open: dict[tuple[str, str], DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._open:
            self._open[key] = read_table(self.spark, self.root, name)
        return self._open[key]

    def landed(self, name: str) -> DataFrame:
        key = ("landed", name)
        if key not in self._open:
            self._open[key] = self.raw(name).withColumn("run", run_of_path("source_file"))
        return self._open[key]


class LandedFiles(Tables):
    """The same tables, with landed records read from the JSON files under ``base``.

    Only the newest published run of an entity is read.  An entity without any
    is an empty table; one with too many unreadable lines fails.
    """

    def __init__(self, spark: SparkSession, root: str, base: str):
        super().__init__(spark, root)
        self.base = base

    def landed(self, name: str) -> DataFrame:
        key = ("landed", name)
        if key not in self._open:
            system, entity, schema = LANDED_JSON[name]
            self._open[key], _ = load_runs(self.spark, self.base, system, entity, schema, f"{self.base}/loaded", newest_only=True)
        return self._open[key]
