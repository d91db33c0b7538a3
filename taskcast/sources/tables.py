"""Explicit schemas of the task tables and readers that apply them.

Reading with a declared schema keeps the jobs independent of whatever types a
file happens to carry and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ(), True) for name, typ in cols])


TASK_REQUESTS = _schema(
    ("taskid", LongType),
    ("taskname", StringType),
    ("status", StringType),
    ("submit_time", LongType),
    ("start_time", LongType),
    ("updated_time", LongType),
    ("task_parameters", StringType),
)

TASK_PRODUCTION = _schema(
    ("taskid", LongType),
    ("taskname", StringType),
    ("status", StringType),
    ("submit_time", LongType),
    ("start_time", LongType),
    ("output_formats", StringType),
    ("ttcr_timestamp", LongType),
    ("ttcj_timestamp", LongType),
)

TASK_RUNS = _schema(
    ("taskid", LongType),
    ("taskname", StringType),
    ("status", StringType),
    ("workinggroup", StringType),
    ("creationdate", LongType),
    ("starttime", LongType),
    ("endtime", LongType),
)

PREDICTION_LINES = _schema(
    ("line_id", LongType),
    ("run_time", LongType),
    ("line", StringType),
)

SCHEMAS: dict[str, StructType] = {
    "task_requests": TASK_REQUESTS,
    "task_production": TASK_PRODUCTION,
    "task_runs": TASK_RUNS,
    "prediction_lines": PREDICTION_LINES,
}

TASK_TABLES = ("task_requests", "task_production", "task_runs")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one task table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class TaskTables:
    """The task tables of one data folder, read lazily with explicit schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "task_requests")

    @property
    def production(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "task_production")

    @property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "task_runs")

    @property
    def prediction_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "prediction_lines")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
