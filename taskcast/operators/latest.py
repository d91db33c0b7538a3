"""Pick one row per key by an ordering, without windows or self-joins.

``max`` over a struct compares its fields left to right with null lowest, so
one partial aggregation per key returns the winning row deterministically:
the ordering columns decide first and the remaining columns break exact ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (nulls lowest), remaining columns as tie-break."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    return df.groupBy(*keys).agg(F.max(packed).alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in df.columns if c not in keys]
    )


REQUEST_COLUMNS = ("taskid", "updated_time", "status", "taskname", "submit_time", "start_time")


def latest_requests(requests: DataFrame, with_parameters: bool = False) -> DataFrame:
    """Current row per task request: greatest updated_time, then greatest status text.

    Only the columns reports use are shuffled; the multi-kilobyte JSON text is
    carried along only when ``with_parameters`` asks for it.
    """
    cols = [*REQUEST_COLUMNS, "task_parameters"] if with_parameters else list(REQUEST_COLUMNS)
    return latest_per_key(requests.select(*cols), "taskid", ["updated_time", "status"])
