"""Partitioned JDBC extraction of a task table with filters pushed to the database.

Each source is read over ``num_partitions`` parallel connections split on a
numeric column (normally the task id), with the projection and the time-window,
status and prefix predicates expressed as DataFrame filters so Spark's JDBC
source compiles them into the ``WHERE`` clause of every partition query.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    filters: Iterable[Column] = (),
    properties: dict[str, str] | None = None,
    custom_schema: str | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in parallel with pushed-down filters and column pruning.

    ``custom_schema`` (JDBC option ``customSchema``) forces the id to long and
    the JSON column to text regardless of the database types; ``rename`` maps
    database column names onto the library's names (for example the run table
    may call the task id ``task_number``).
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("pushDownPredicate", "true")
    )
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    for cond in filters:
        df = df.where(cond)
    df = df.select(*columns)
    for old, new in (rename or {}).items():
        df = df.withColumnRenamed(old, new)
    return df
