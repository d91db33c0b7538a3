"""Avro snapshots of extracted sources.

The Avro source ships with Spark but is registered only under its class name
in some distributions, so the class name is used directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taskcast.sources.storage import write_dataset

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_snapshot(df: DataFrame, target: str, force: bool = False) -> str:
    """Write ``df`` as a new Avro version at ``target``; returns the version folder."""
    return write_dataset(df, target, force, fmt=AVRO)


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an Avro snapshot folder; with ``schema`` ids come back as long and JSON as text."""
    reader = spark.read.format(AVRO)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
