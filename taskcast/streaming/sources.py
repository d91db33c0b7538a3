"""Streaming reads of the task tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskcast.sources.tables import SCHEMAS


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``data_dir``.

    Matches ``<name>.parquet`` either as a file or as a folder of part files;
    new files that appear later are picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single-file table: watch its folder for that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
