"""Small helpers shared by the corpus operators: durable intermediate tables and id maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskcast.sources.storage import new_run_dir

#: Rows of two or three numbers that may be sent to every executor (about 60 MB in memory).
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so nothing above is computed again.

    A lost executor costs the tasks it was running, not the finished steps.
    ``options`` are those of the Parquet writer.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, lists: str | None = None) -> DataFrame:
    """``df``, sent to all executors if its counted rows are few; else left to a shuffled join.

    Where a column holds ``lists`` of any length, their elements are counted.
    """
    rows = df.agg(F.sum(F.size(lists))).first()[0] or 0 if lists else df.count()
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    The component is its smallest node. Each round merges every node into its
    smallest neighbour and keeps the edges that still join different nodes, so
    the table at least halves per round and no group is gathered in one place.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    merged = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.min("b").alias("p")).select(F.col("a").alias("node"), F.least("a", "p").alias("parent")), "parents")
        merged.append(parents)
        of = lambda column: parents.select(F.col("node").alias(column), F.col("parent").alias(f"p{column}"))
        edges = stored(edges.join(of("a"), "a").join(of("b"), "b").where("pa <> pb").select(F.col("pa").alias("a"), F.col("pb").alias("b")).distinct(), "edges")
    if not merged:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = merged[0].select("node", F.col("parent").alias("component"))
    for parents in merged[1:]:
        step = parents.select(F.col("node").alias("component"), F.col("parent"))
        labels = labels.join(step, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
    return stored(labels, "components")
