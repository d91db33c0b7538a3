"""Exact search for the vectors of largest inner product, with a vector-approximation file.

Beside the vectors lies a file of cells: for each coordinate one byte, the cell it
falls in. A search scans only the cells, which bound every vector's score from
both sides, and keeps the vectors that may be among a query's best. Exact vectors
are then read in the order of their bounds: first each query's most promising
ones, then only those that could still displace one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskcast.llm.steps import small_side, stored

#: Coordinates are whole numbers of this part of one.
SCALE = 1024
#: Components from here on take no part: products of such vectors may not fit in 64 bits.
TOO_LARGE = 65_536
#: Cells on each side of zero, so that a cell's number fits in a byte.
CELLS = 127
#: Queries that one pass over the cells answers.
QUERY_BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are numbers that can be scored."""
    scored = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    return F.coalesce((F.size(vector) > 0) & scored, F.lit(False))


def approximation_file(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame, int]:
    """Whole-number vectors (id, vector), their cells (id, cells), and the width of a cell."""
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    vectors = vectors.where(F.col("id").isNotNull() & usable(F.col("v")))
    whole = stored(vectors.select("id", F.transform("v", lambda x: F.floor(x * SCALE).cast("long")).alias("vector")), "vectors")
    most = whole.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1
    width = -(-int(most) // CELLS)
    return whole, stored(whole.select("id", F.transform("vector", lambda x: F.floor(x / width).cast("byte")).alias("cells")), "cells"), width


def _matrix(column, dtype) -> np.ndarray:
    values = np.asarray(column.flatten())
    return values.reshape(len(column), -1).astype(dtype)


class Candidates:
    """For each query, the vectors scanned so far whose bounds let them be among its ``k`` best."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, width: int):
        self.ids, self.queries, self.k, self.width = ids, queries.astype(float), k, width
        # A coordinate lies up to width - 1 above its cell's lower edge; large sums are rounded.
        rounding = np.abs(self.queries).sum(axis=1) * (CELLS + 1) * width * 2.0**-40
        self.up = (width - 1) * np.maximum(self.queries, 0).sum(axis=1) + rounding
        self.down = (width - 1) * np.minimum(self.queries, 0).sum(axis=1) - rounding
        self.sure = np.full(len(ids), -np.inf)
        self.held = [(np.empty(0, np.int64), np.empty(0), np.empty(0)) for _ in ids]

    def scan(self, ids: np.ndarray, cells: np.ndarray) -> None:
        """Take in one block of cells."""
        low = self.queries @ (cells.astype(float) * self.width).T
        for q, own in enumerate(self.ids):
            new = np.flatnonzero((low[q] + self.up[q] >= self.sure[q]) & (ids != own))
            if not len(new):
                continue
            block = ids[new], low[q, new] + self.up[q], low[q, new] + self.down[q]
            found, most, least = (np.concatenate(pair) for pair in zip(self.held[q], block, strict=True))
            if len(least) >= self.k:
                self.sure[q] = np.partition(least, -self.k)[-self.k]
            keep = most >= self.sure[q]
            self.held[q] = found[keep], most[keep], least[keep]


def exact_scores(pairs: DataFrame, vectors: DataFrame, asked) -> DataFrame:
    """(query_id, vec_id, score) of ``pairs``; each vector is read once for all queries that want it."""

    def score(batches: Iterable) -> Iterator:
        import pyarrow as pa

        ids, queries = asked.value
        for batch in batches:
            if batch.num_rows:
                vec_ids, vector, wanted = batch.columns
                query_ids = np.asarray(wanted.flatten())
                row = np.repeat(np.arange(batch.num_rows), np.asarray(wanted.value_lengths()))
                products = np.einsum("ij,ij->i", _matrix(vector, np.int64)[row], queries[np.searchsorted(ids, query_ids)])
                yield pa.RecordBatch.from_pydict({"query_id": query_ids, "vec_id": np.asarray(vec_ids)[row], "score": products})

    wanted = stored(pairs.groupBy(F.col("vec_id").alias("id")).agg(F.collect_list("query_id").alias("wanted")), "wanted")
    read = vectors.join(small_side(wanted, lists="wanted"), "id").select("id", "vector", "wanted")
    return stored(read.mapInArrow(score, "query_id long, vec_id long, score long"), "scores")


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query with other rows.

    ``is_query`` is a condition on the column ``id``. Vectors take no part if they
    are null or empty, or hold a null, a number that isn't finite or one of 65,536
    or more; all others must have one length. Ids must be unique; rows without one
    take no part. Ties go to the smaller id; with fewer rows there are fewer ranks.
    """
    whole, cells, width = approximation_file(vectors, id_col, vector_col)
    context = whole.sparkSession.sparkContext
    queries = whole.where(is_query)
    # Queries are answered in blocks of bounded size, each in one pass over the cells.
    blocks = -(-queries.count() // QUERY_BLOCK)
    of_query = Window.partitionBy("query_id")
    scores = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by("id")
        if not rows.num_rows:
            continue
        asked = context.broadcast((np.asarray(rows.column("id")), _matrix(rows.column("vector").combine_chunks(), np.int64)))

        def search(batches: Iterable, asked=asked) -> Iterator:
            import pyarrow as pa

            found = Candidates(*asked.value, k, width)
            for batch in batches:
                if batch.num_rows:
                    found.scan(np.asarray(batch.column(0)), _matrix(batch.column(1), np.int8))
            vec_id, most, least = (np.concatenate(parts) for parts in zip(*found.held, strict=True))
            query_id = np.repeat(found.ids, [len(ids) for ids, _, _ in found.held])
            yield pa.RecordBatch.from_pydict({"query_id": query_id, "vec_id": vec_id, "most": most, "least": least})

        found = cells.mapInArrow(search, "query_id long, vec_id long, most double, least double")
        place = F.row_number().over(of_query.orderBy(F.desc("least")))
        sure = F.max(F.when(F.col("place") == k, F.col("least"))).over(of_query)
        open_ = found.withColumn("place", place).withColumn("sure", sure).where("sure is null or most >= sure")
        open_ = stored(open_.select("query_id", "vec_id", "most", F.row_number().over(of_query.orderBy(F.desc("most"), "vec_id")).alias("turn")), "open")

        first = exact_scores(open_.where(F.col("turn") <= k), whole, asked)
        last = first.groupBy("query_id").agg(F.min("score").alias("last"))
        second = exact_scores(open_.where(F.col("turn") > k).join(last, "query_id").where("most >= last"), whole, asked)
        scores += [first, second]
    if not scores:
        scores = [queries.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("score"))]
    rank = F.row_number().over(of_query.orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, scores).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
