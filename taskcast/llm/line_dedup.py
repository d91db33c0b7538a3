"""Drop lines that many documents repeat, with an index of line hashes that grows batch by batch.

The index holds sorted runs of line keys on levels. Each new batch is counted,
merge-anti-joined with the runs, and its unseen keys become a run of their own;
counts of keys that a run already has are kept beside the runs. When a level is
full, its runs, which share no key, are merged into one run of the next level.
The work per batch follows the batch and the few runs, not the number of batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.steps import small_side, stored

SPACES = b" \t\n\x0b\x0c\r"
#: Runs of one level that are merged into one of the next.
LEVEL_RUNS = 3
KEY = ("high", "low")


def line_keys(text: str, least_length: int) -> Iterator[tuple[int, int] | None]:
    """128-bit key of each line (white space at both ends cut, A-Z lower-cased), None if it is too short."""
    import xxhash

    for line in text.encode().lower().split(b"\n"):
        line = line.strip(SPACES)
        if len(line) < least_length or not line.isascii() and len(line.decode()) < least_length:
            yield None
        else:
            key = xxhash.xxh3_128_intdigest(line)
            yield (key >> 64) - (1 << 63), (key & ((1 << 64) - 1)) - (1 << 63)


class LineIndex:
    """Levelled runs of (high, low, n, keeper): a key, the documents it was first seen in, the largest id."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (high, low, id), one row for each document that holds the line."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
        if self.runs():
            batch = stored(batch, "batch")
            known = reduce(DataFrame.union, [run.select(*KEY) for run in self.runs()])
            self.repeats.append(stored(batch.join(known, list(KEY), "left_semi"), "repeats"))
            batch = batch.join(known, list(KEY), "left_anti")
        self.levels[0].append(stored(batch.sortWithinPartitions(*KEY), "run"))
        self._compact()

    def _compact(self) -> None:
        for k, level in enumerate(self.levels):
            if len(level) >= LEVEL_RUNS:
                merged = reduce(DataFrame.union, level).repartition(*KEY).sortWithinPartitions(*KEY)
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(stored(merged, "run"))
                self.levels[k] = []

    def frequent(self, least_documents: int) -> DataFrame:
        """(high, low, keeper) of the keys found in so many documents."""
        everything = reduce(DataFrame.union, self.runs() + self.repeats)
        totals = everything.groupBy(*KEY).agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
        return totals.where(F.col("n") >= least_documents).drop("n")


def without_repeated_lines(
    docs: DataFrame, least_documents: int = 5, least_length: int = 40, batches: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_lines, n_dropped, text) of every document.

    A line goes if at least ``least_documents`` documents hold its key and it has
    at least ``least_length`` characters, but it stays, with its repeats, in the
    document of largest id. Other lines stay in order. A null text is one empty
    line. Ids must be unique and not null; they are dealt to the batches in order.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def keys(rows: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in rows:
            found = [(k, *key) for k, text in enumerate(batch.column(1)) for key in set(line_keys(text.as_py(), least_length)) - {None}]
            at, high, low = (pa.array([f[i] for f in found], pa.int64()) for i in range(3))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), high, low], names=["id", "high", "low"])

    first, last = docs.agg(F.min("id"), F.max("id")).first()
    lines = docs.mapInArrow(keys, "id long, high long, low long")
    share = (F.col("id") - F.lit(first or 0)) / F.lit(max(1, (last or 0) - (first or 0)))
    lines = stored(lines.withColumn("batch", F.least(F.floor(share * batches), F.lit(batches - 1)).cast("int")), "lines")
    index = LineIndex()
    for k in range(batches):
        index.add(lines.where(F.col("batch") == k).drop("batch"))

    frequent = small_side(stored(index.frequent(least_documents), "frequent"))
    gone = lines.join(frequent, list(KEY)).where("id <> keeper").groupBy("id").agg(F.collect_list(F.struct(*KEY)).alias("gone"))
    docs = docs.join(small_side(stored(gone, "gone"), lists="gone"), "id", "left")

    def keep(rows: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in rows:
            n_lines, n_dropped, texts = [], [], []
            for text, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                lines = text.split("\n")
                n_lines.append(len(lines))
                if gone:
                    drop = {(g["high"], g["low"]) for g in gone}
                    lines = [line for line, key in zip(lines, line_keys(text, least_length), strict=True) if key not in drop]
                n_dropped.append(n_lines[-1] - len(lines))
                texts.append("\n".join(lines) if gone else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())], names=["doc_id", "n_lines", "n_dropped", "text"])

    return docs.select("id", "text", "gone").mapInArrow(keep, "doc_id long, n_lines long, n_dropped long, text string")
