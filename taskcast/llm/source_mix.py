"""Mix documents of many sources to target shares by Pareto order sampling.

Targets are in words. A source whose target is 1.6 times its size gives each
document one certain copy; the remaining 0.6 of its words come from a sample.
For that, every document gets a random number u with odds u / (1 - u), divided
by its inclusion odds, and the documents of lowest rank are taken until the
source's target is met. Preferred documents have higher inclusion odds, yet the
sample's size is fixed. The random numbers follow from the document's id and the
seed, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskcast.llm.steps import stored

#: Parts of the rank scale whose words are summed before any documents are ordered.
RANK_PARTS = 1 << 10
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space (null: 0)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code-point order, null last, take the weights in turn, also those
    without words, whose target is 0. They share
    ``total_share`` of all words by weight; none gets more than ``most_copies``
    times its size, and what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most_copies))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    filled = sources.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    # Sources that fill up first are full; the first that does not sets the level of all others.
    final = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.coalesce(F.least("limit", final * F.col("weight")), F.col("limit"))
    return filled.select("source", "source_size", target.alias("target"))


def mixed_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: float = 2,
    preference: Column | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` in column ``row``, with size, source_size, target and copies (0 or more).

    ``preference`` multiplies a document's inclusion odds (positive; default 1).
    A null source is a source of its own. Documents without words are never
    taken. Rows with equal ids are taken or left together.
    """
    preference = F.lit(1.0) if preference is None else preference
    u = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = u / (1 - u) / F.greatest(preference.cast("double"), F.lit(1e-9))
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), (odds / (1 + odds)).alias("rank"))
    sizes = stored(sized.select("source", "size", "rank"), "sizes")

    targets = stored(source_targets(sizes, weights, total_share, most_copies), "targets").where("source_size > 0")
    targets = targets.withColumn("certain", F.floor(F.col("target") / F.col("source_size")))
    sizes = sizes.where("size > 0")
    targets = targets.withColumn("wanted", F.col("target") - F.col("certain") * F.col("source_size"))

    part = F.floor(F.col("rank") * RANK_PARTS).cast("int")
    words = sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
    last = words.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where("before <= wanted and wanted < before + words").select("of", "part", "before", "wanted")
    # Only the documents of each source's last part are put in order one by one.
    tail = sizes.withColumn("in_part", part).join(stored(last, "last"), F.col("source").eqNullSafe(F.col("of")) & (F.col("in_part") == F.col("part")))
    upto = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(upto) - F.col("size") / 2
    ends = tail.withColumn("taken", middle <= F.col("wanted")).groupBy("source").agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("inside"), F.min("part").alias("part"))
    cut = F.coalesce("inside", F.col("part") / F.lit(float(RANK_PARTS)))
    cuts = targets.join(ends.select(F.col("source").alias("of"), cut.alias("cut")), F.col("source").eqNullSafe(F.col("of")), "left")
    cuts = stored(cuts.select(F.col("source").alias("of"), "source_size", "target", "certain", F.coalesce("cut", F.lit(-1.0)).alias("cut")), "cuts")

    extra = F.when(F.col("inside_cut"), 1).otherwise(0)
    chosen = sized.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").withColumn("inside_cut", F.col("rank") <= F.col("cut"))
    copies = F.when(F.col("size") > 0, F.col("certain") + extra).otherwise(0).cast("int")
    return chosen.select("row", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"), copies.alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as it is taken, with its own columns only."""
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
