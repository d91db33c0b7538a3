"""Exact and approximate per-group percentiles that survive skewed groups.

``exact_percentiles`` returns, per group, the row count and the exact
percentile at each probability with linear interpolation at rank p*(n-1) of
the ascending values (the NumPy / SQL ``percentile_cont`` definition).

One plan serves every size. Values are counted per (group, value), which
spreads a hot group over all partitions. The counts are summed per group and
fixed-width range of values; running sums over these ranges show which one
holds each wanted rank. Only the values of those ranges are then put in order.
A range has at most 65,536 different whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# A range spans 2**16 values; in milliseconds, about a minute.
RANGE_BITS = 16


def _interpolate(x0: Column, x1: Column, h: Column, r0: Column, r1: Column) -> Column:
    """Linear interpolation at fractional rank h between ranks r0 <= h <= r1.

    Written as Spark's ``percentile`` aggregate evaluates it, so both return
    bit-identical doubles.
    """
    return F.when(r0 == r1, x0).otherwise((r1 - h) * x0 + (h - r0) * x1)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    transform: Callable[[Column], Column] = lambda c: c.cast("double"),
    count_name: str = "n",
    weight: str | None = None,
    member_of: str | None = None,
) -> DataFrame:
    """Per-group exact percentiles of an integral or double ``value`` column.

    ``weight`` names an optional positive integral column giving how many
    times each row's value occurs (a pre-aggregated value count).
    ``member_of`` names an optional array column: a row then counts in one group
    for each of its elements, and the element is a key of the result under the
    same name. Counts are copied to the elements, not rows.

    Nulls in ``value`` are ignored; null keys form their own group. The
    percentile is interpolated between ``transform(v)`` of the two neighbouring
    order statistics, so ``transform=lambda c: c / 1000.0`` yields seconds from
    milliseconds exactly as a percentile over the seconds column would.
    Returns ``[member_of] + keys + [count_name] + names``.
    """
    keys = list(keys)
    groups = [member_of, *keys] if member_of else keys
    times = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    if isinstance(df.schema[value].dataType, DoubleType):
        data, span = df.select(*groups, F.col(value).alias("_v"), times.alias("_c")), F.floor(F.col("_v") / (1 << RANGE_BITS))
    else:
        data, span = df.select(*groups, F.col(value).cast("long").alias("_v"), times.alias("_c")), F.shiftright("_v", RANGE_BITS)
    # The joins below imply these tests too; with them here, both uses of the counts are one scan.
    usable = F.col("_v").isNotNull() & span.isNotNull()
    if member_of:
        usable &= F.col(member_of).isNotNull() & (F.size(member_of) > 0)
    counts = data.where(usable).groupBy(*groups, "_v").agg(F.sum("_c").alias("_c")).withColumn("_range", span)

    ranges = counts.groupBy(*groups, "_range").agg(F.sum("_c").alias("_c"))
    if member_of:
        ranges = ranges.withColumn(member_of, F.explode(member_of)).groupBy(*groups, "_range").agg(F.sum("_c").alias("_c"))
    group = Window.partitionBy(*groups)
    ranges = ranges.withColumn("_end", F.sum("_c").over(group.orderBy("_range"))).withColumn(count_name, F.sum("_c").over(group))

    # Each probability needs the order statistics at floor(h) and ceil(h).
    at = [F.lit(float(p)) * (F.col(count_name) - 1) for p in probs]
    wanted = F.array_distinct(F.array(*[f(h).cast("long") for h in at for f in (F.floor, F.ceil)]))

    def ranks_in(ranks: Column | str, end: Column) -> Column:
        return F.filter(ranks, lambda r: (r >= end - F.col("_c")) & (r < end))

    held = ranges.withColumn("_ranks", ranks_in(wanted, F.col("_end"))).where(F.size("_ranks") > 0)
    held = held.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.col("_range").alias("_held"), (F.col("_end") - F.col("_c")).alias("_below"), count_name, "_ranks",
    )
    same = F.col("_range") == F.col("_held")
    for i, g in enumerate(groups):
        same &= F.array_contains(g, F.col(f"_g{i}")) if g == member_of else F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = counts.join(held, same).select(
        *[F.col(f"_g{i}").alias(g) for i, g in enumerate(groups)], "_range", "_v", "_c", "_below", count_name, "_ranks"
    )
    if member_of:  # rows of one value can come from different arrays
        inside = inside.groupBy(*groups, "_range", "_v", "_below", count_name, "_ranks").agg(F.sum("_c").alias("_c"))
    end = F.col("_below") + F.sum("_c").over(Window.partitionBy(*groups, "_range").orderBy("_v"))
    picked = inside.withColumn("_end", end).select(*groups, count_name, "_v", F.explode(ranks_in("_ranks", F.col("_end"))).alias("_rank"))
    found = picked.groupBy(*groups, count_name).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    results = []
    for h, name in zip(at, names, strict=True):
        low, high = F.floor(h).cast("long"), F.ceil(h).cast("long")
        x0, x1 = transform(F.element_at("_at", low)), transform(F.element_at("_at", high))
        results.append(_interpolate(x0, x1, h, low, high).alias(name))
    return found.select(*groups, count_name, *results)


def approx_percentile(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    prob: float,
    name: str,
    accuracy: int = 10_000,
    count_name: str = "n",
) -> DataFrame:
    """Per-group approximate percentile with rank error at most n/accuracy.

    Uses Spark's mergeable quantile sketch, so every group's state is bounded
    by ``accuracy`` regardless of its size and partial aggregation applies.
    """
    return df.groupBy(*keys).agg(
        F.count("*").alias(count_name),
        F.percentile_approx(value, prob, accuracy).alias(name),
    )
