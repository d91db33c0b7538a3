"""Keyed tables that streams maintain: whole versions, and changes merged into them now and then.

Each micro-batch of a ``foreachBatch`` sink writes ``<letter><batch_id>-<id>``: ``c``
for the batch's own rows, ``b`` for a complete table after it. A folder counts
only once Spark's ``_SUCCESS`` commit marker exists. A replayed batch writes a
fresh attempt, of which readers take the last, so a restart from the stream
checkpoint neither loses nor doubles anything and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from taskcast.sources.storage import committed_versions, version_name

PREFIX, CHANGES = "b", "c"
#: Change folders after which they are merged into a new complete table.
MERGE_EVERY = 20


def previous_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest committed version of a batch before ``batch_id``, or None."""
    earlier = [path for order, path in committed_versions(spark, root, PREFIX) if order < batch_id]
    return spark.read.parquet(earlier[-1]) if earlier else None


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    done = committed_versions(spark, root, PREFIX)
    return spark.read.parquet(done[-1][1]) if done else None


def write_version(df: DataFrame, root: str, batch_id: int, prefix: str = PREFIX) -> str:
    """Write the complete table after ``batch_id``, or its changes; returns the folder."""
    path = f"{root.rstrip('/')}/{version_name(prefix, batch_id)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _parts(spark: SparkSession, root: str) -> list[str]:
    """Folders that together hold the table: the newest complete one and the changes since."""
    whole = committed_versions(spark, root, PREFIX)[-1:]
    since = whole[0][0] if whole else -1
    changes = {order: path for order, path in committed_versions(spark, root, CHANGES) if order > since}
    return [*(path for _, path in whole), *changes.values()]


def current_table(spark: SparkSession, root: str, merged: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The table after all batches; ``merged`` makes one row of a key's rows."""
    parts = _parts(spark, root)
    return merged(reduce(DataFrame.unionByName, map(spark.read.parquet, parts))) if parts else None


def add_changes(batch: DataFrame, root: str, batch_id: int, merged: Callable[[DataFrame], DataFrame]) -> None:
    """Write the rows of one batch, and a new complete table once enough changes have come together."""
    write_version(merged(batch), root, batch_id, CHANGES)
    if len(_parts(batch.sparkSession, root)) > MERGE_EVERY:
        write_version(current_table(batch.sparkSession, root, merged), root, batch_id)
