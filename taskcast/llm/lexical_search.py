"""Ranked search for words: the best documents of each query, over a length-stratified index.

A document's length enters its scores only through its normaliser m, a whole
number, so documents of equal m form a stratum. In a stratum a word's share of a
score depends on its count alone and is computed once per count. The largest
count of each word bounds what any document of the stratum can score; strata are
visited in order of these bounds until none can still enter a query's result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskcast.llm.steps import stored
from taskcast.llm.words import ONLY_LETTERS, distinct, text_words

#: Queries answered in one pass over the documents; only their words are indexed.
QUERY_BLOCK = 4096
#: Index entries (a word in a document) that one task holds.
TASK_ENTRIES = 300_000
#: Documents in one batch of the index.
ROWS = 4096


def entries(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """(id, n, word, tf) of each document that has words: its length, and which of ``words`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterable) -> Iterator:
        import pyarrow as pa

        wanted = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                lengths, places, counts = np.zeros(part.num_rows, np.int64), [], []
                for k, held in enumerate(text_words(part.column(1), ONLY_LETTERS)):
                    lengths[k] = len(held)
                    at = np.searchsorted(wanted, held)
                    at[at == len(wanted)] = 0
                    found = np.bincount(at[wanted[at] == held]) if len(wanted) else np.empty(0, np.int64)
                    places.append(np.flatnonzero(found).astype(np.int32))
                    counts.append(found[places[-1]].astype(np.int32))
                ends = pa.array(np.r_[0, np.cumsum([len(p) for p in places])].astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (places, counts)]
                rows = pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths), *lists], names=["id", "n", "word", "tf"])
                yield rows.filter(pa.array(lengths > 0))

    return stored(docs.mapInArrow(count, "id long, n long, word array<int>, tf array<int>"), "entries")


class Stratum:
    """Documents of one normaliser: their entries by word, with each entry's share of a score."""

    def __init__(self, m: int, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        self.ids = ids
        order = np.argsort(word, kind="stable")
        self.doc, word, tf = doc[order], word[order], tf[order].astype(np.int64)
        counts, which = np.unique(tf, return_inverse=True)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * m)
        self.share = weights[word] * impact[which]
        self.start = np.searchsorted(word, np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, word, self.share)

    def scores(self, words: np.ndarray) -> np.ndarray:
        """Every document's score for a query of these words; sums stay exact below 2^53."""
        spans = [slice(self.start[w], self.start[w + 1]) for w in words if self.start[w] < self.start[w + 1]]
        if not spans:
            return np.zeros(len(self.ids))
        return np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.share[s] for s in spans]), len(self.ids))


def best(strata: list[Stratum], words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best documents with a score above 0, ties to the smaller id."""
    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    bounds = np.array([s.most[words].sum() for s in strata])
    for at in np.argsort(-bounds, kind="stable"):
        least = max(1, scores[-1]) if len(scores) == k else 1
        if bounds[at] < least:
            break
        found = strata[at].scores(words)
        keep = np.flatnonzero(found >= least)
        ids, scores = np.concatenate([ids, strata[at].ids[keep]]), np.concatenate([scores, found[keep].astype(np.int64)])
        order = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[order], scores[order]
    return ids, scores


def _answers(docs: DataFrame, asked, k: int) -> DataFrame:
    """(item_id, doc_id, score) of the best documents of each part of the index, for one block of queries."""
    items = {}
    for item, held in zip(asked.column(0).to_pylist(), (w for chunk in asked.column(1).chunks for w in text_words(chunk, ONLY_LETTERS)), strict=True):
        items.setdefault(item, []).append(held)
    items = {item: distinct(np.concatenate(held)) for item, held in items.items()}
    words = distinct(np.concatenate([np.empty(0, np.uint64), *items.values()]))
    index = entries(docs, words)
    n_docs, length, n_entries = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.size("word")), F.lit(0))).first()
    frequency = np.zeros(len(words), np.int64)
    held = index.select(F.explode("word").alias("word")).groupBy("word").count().toArrow()
    frequency[np.asarray(held.column("word"))] = np.asarray(held.column("count"))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    queries = [(item, np.searchsorted(words, held)) for item, held in items.items()]
    shared = docs.sparkSession.sparkContext.broadcast((weights, queries))

    def search(batches: Iterable) -> Iterator:
        import pyarrow as pa

        weights, queries = shared.value
        rows = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        m, ids = np.asarray(rows.column("m")), np.asarray(rows.column("id"))
        word, tf = (rows.column(c).combine_chunks() for c in ("word", "tf"))
        ends = np.r_[0, np.cumsum(np.asarray(word.value_lengths()))]
        word, tf = np.asarray(word.flatten()), np.asarray(tf.flatten())
        cuts = np.r_[0, np.flatnonzero(m[1:] != m[:-1]) + 1, len(m)]
        strata = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            inside = slice(ends[a], ends[b])
            strata.append(Stratum(int(m[a]), ids[a:b], np.repeat(np.arange(b - a), np.diff(ends[a : b + 1])), word[inside], tf[inside], weights))
        found = [(item, *best(strata, held, k)) for item, held in queries]
        yield pa.RecordBatch.from_arrays(
            [pa.array([item for item, ids, _ in found for _ in ids], pa.int64()), np.concatenate([x[1] for x in found]), np.concatenate([x[2] for x in found])], names=["item_id", "doc_id", "score"]
        )

    m = 10 + F.expr(f"90 * n * {n_docs}L div {max(1, length)}L")
    # Neighbouring strata lie in one task; one that is too large for it is split by id.
    ordered = index.where(F.size("word") > 0).select(m.alias("m"), "id", "word", "tf").repartitionByRange(max(1, -(-n_entries // TASK_ENTRIES)), "m", "id").sortWithinPartitions("m")
    return ordered.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of each item, ties to the smaller id.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z count as a-z. Only documents that share a word with an item and
    score above 0 are ranked. Texts that are null or have no words take no part;
    items of one id are one query of all their words. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    blocks, found = -(-items.count() // QUERY_BLOCK), None
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if asked.num_rows:
            answers = _answers(docs, asked, k)
            found = answers if found is None else found.union(answers)
    if found is None:
        found = docs.select(F.col("id").alias("item_id"), F.col("id").alias("doc_id"), F.col("id").alias("score")).where("false")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
