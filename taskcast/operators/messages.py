"""Request messages for the task database service.

A message is a JSON object whose ``body`` is itself a JSON *string*. Rows are
grouped by a batch key before folding into a map, so an empty input yields no
message at all (a global aggregate would emit one empty message), and a large
result can be split over ``buckets`` messages by ``pmod(taskid, buckets)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(df: DataFrame, bucket: Column, key: Column, value: Column) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v"))))
    return df.groupBy(bucket.alias("bucket")).agg(F.map_from_entries(entries).alias("m"))


def threshold_message(thresholds: DataFrame, owner: str) -> DataFrame:
    """One ``set_ttcr`` message holding every group key -> threshold_s."""
    folded = _folded(thresholds, F.lit(0), F.col("group_key"), F.col("threshold_s"))
    body = F.to_json(F.struct(F.col("m").alias("ttcr_dict")))
    msg = F.to_json(F.struct(F.lit("set_ttcr").alias("action"), F.lit(owner).alias("owner"), body.alias("body")))
    return folded.select(msg.alias("message"))


def eta_messages(etas: DataFrame, owner: str, buckets: int = 1) -> DataFrame:
    """``set_ttcj`` messages mapping task id text -> eta_s, one per non-empty bucket."""
    b = F.pmod(F.col("taskid"), F.lit(buckets)).cast("int")
    folded = _folded(etas, b, F.col("taskid").cast("string"), F.col("eta_s"))
    body = F.to_json(F.struct(F.col("m").alias("ttcj_dict")))
    msg = F.to_json(F.struct(F.lit("set_ttcj").alias("action"), F.lit(owner).alias("owner"), body.alias("body")))
    return folded.select("bucket", msg.alias("message"))


def eta_block_messages(etas: DataFrame, process_id: int | None = None, buckets: int = 1) -> DataFrame:
    """Prediction blocks ``{"body": "{taskid: eta_s}", "process_id": n}``.

    ``process_id`` is left out when it is None or 0.
    """
    b = F.pmod(F.col("taskid"), F.lit(buckets)).cast("int")
    folded = _folded(etas, b, F.col("taskid").cast("string"), F.col("eta_s"))
    pid = F.lit(process_id if process_id else None).cast("long")
    msg = F.to_json(F.struct(F.to_json(F.col("m")).alias("body"), pid.alias("process_id")))
    return folded.select("bucket", msg.alias("message"))
