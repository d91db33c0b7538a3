"""Running totals and order statistics per group that survive a hot group.

A window over a whole group would put a hot group into one task. Here groups are
cut into ranges of 65,536 values (or ranks): a short table of totals per range
gives what lies before each range, and windows only cover one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskcast.operators.quantiles import RANGE_BITS


def running_sums(df: DataFrame, keys: Sequence[str], value: str, amount: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``amount`` over the group's rows up to ``value``, and ``name_total``.

    Keys must not be null; ``value`` is a whole number, unique within its group.
    """
    ranged = df.withColumn("_range", F.shiftright(value, RANGE_BITS))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum(amount).alias("_sum"))
    zero = F.lit(0).cast(ranges.schema["_sum"].dataType)
    ranges = ranges.select(
        *keys, "_range", F.coalesce(F.sum("_sum").over(earlier), zero).alias("_before"), F.sum("_sum").over(group).alias(f"{name}_total")
    )
    inside = F.sum(amount).over(Window.partitionBy(*keys, "_range").orderBy(value))
    return ranged.withColumn(name, inside).join(ranges, [*keys, "_range"]).withColumn(name, F.col("_before") + F.col(name)).drop("_range", "_before")


def values_at_ranks(counts: DataFrame, wanted: DataFrame, key: str, value: str) -> DataFrame:
    """(key, rank, value): which value of its group stands at each ``wanted`` (key, rank), from 0.

    ``counts`` holds (key, value, n, upto): how often a value occurs and how many
    rows of its group are not above it.
    """
    start, end = F.col("upto") - F.col("n"), F.col("upto")
    block = lambda rank: F.shiftright(rank, RANGE_BITS)
    held = counts.where("n > 0").select(key, value, start.alias("_at"), F.explode(F.sequence(block(start), block(end - 1))).alias("_block"))
    held = held.withColumn("_at", F.greatest("_at", F.shiftleft("_block", RANGE_BITS)))
    asked = wanted.distinct().select(key, F.lit(None).cast("long").alias(value), F.col("rank").alias("_at"), block(F.col("rank")).alias("_block"))
    both = held.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    last = F.last(value, ignorenulls=True).over(Window.partitionBy(key, "_block").orderBy("_at"))
    return both.withColumn(value, last).where("_asked").select(key, F.col("_at").alias("rank"), value)
