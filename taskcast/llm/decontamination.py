"""Find benchmark items inside documents: size-partitioned MinHash containment search.

An item is in a document when the document holds at least 3/4 of the item's
distinct five-word shingles. A document may be thousands of times longer than
an item, so only the item's side is sketched: items are partitioned by size, and
each partition keeps the smallest hashes of its items' sets, one more than a
match may miss. A document that contains an item must then hold one of its
sketched shingles, so looking up the document's shingles finds every match;
each one found is verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.words import WIDTH, combine, distinct, text_words

#: Shingles of items that are searched for in one pass over the documents (64 MB).
BLOCK_SHINGLES = 8_000_000
#: Slots of the table that rules out most shingles at once.
FILTER_BITS = 22


def missable(size):
    """Shingles that a match may lack: 4 * shared >= 3 * size."""
    return size // 4


class SizePartition:
    """Items of one range of set sizes, found by their sketches."""

    def __init__(self, numbers: list[int], sets: list[np.ndarray]):
        self.numbers, self.sets = numbers, sets
        length = missable(max(map(len, sets))) + 1
        sketches = [s[:length] for s in sets]  # sets are sorted by hash, so these are the smallest
        keys = np.concatenate(sketches)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items with a sketched shingle among ``shingles``."""
        first, last = np.searchsorted(self.keys, shingles, "left"), np.searchsorted(self.keys, shingles, "right")
        return distinct(np.concatenate([self.owners[a:b] for a, b in zip(first, last, strict=True)] or [self.owners[:0]]))


class ItemIndex:
    """Search structure for a block of items with shingles of one width."""

    def __init__(self, width: int, items: list[tuple[int, np.ndarray]]):
        self.width = width
        by_size: dict[int, tuple[list, list]] = {}
        for number, shingles in items:
            numbers, sets = by_size.setdefault(len(shingles).bit_length(), ([], []))
            numbers.append(number)
            sets.append(shingles)
        self.partitions = [SizePartition(*x) for x in by_size.values()]
        self.known = np.zeros(1 << FILTER_BITS, bool)
        for p in self.partitions:
            self.known[self._slots(p.keys)] = True

    @staticmethod
    def _slots(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def search(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item number, shared shingles, the item's shingles) of each item that the words contain."""
        shingles = combine(words, self.width)
        some = shingles[self.known[self._slots(shingles)]]
        if not len(some):
            return
        some, whole = distinct(some), None
        for p in self.partitions:
            for k in p.candidates(some):
                whole = distinct(shingles) if whole is None else whole
                item = p.sets[k]
                at = np.minimum(np.searchsorted(whole, item), len(whole) - 1)
                shared = int((whole[at] == item).sum())
                if shared >= len(item) - missable(len(item)):
                    yield p.numbers[k], shared, len(item)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, list[ItemIndex]]]:
    """(item ids, indexes) of consecutive blocks of items, of bounded size each."""
    import pyarrow as pa

    ids, by_width, held = [], {}, 0
    for row in items.toLocalIterator():
        words = next(text_words(pa.array([row["text"]], pa.string())))
        if not len(words):
            continue
        width = min(WIDTH, len(words))
        shingles = distinct(combine(words, width))
        by_width.setdefault(width, []).append((len(ids), shingles))
        ids.append(row["item"])
        held += len(shingles)
        if held >= BLOCK_SHINGLES:
            yield ids, [ItemIndex(*x) for x in by_width.items()]
            ids, by_width, held = [], {}, 0
    if ids:
        yield ids, [ItemIndex(*x) for x in by_width.items()]


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) of every item found in a document.

    An item of fewer than five words must stand in the document as one run; a
    null or empty item is in none, a null or empty document has none. Repeated
    rows are reported once each. Ids keep their types. A benchmark too large for
    one pass is searched for in blocks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    doc_type, item_type = docs.schema["doc_id"].dataType, items.schema["item"].dataType
    schema = f"doc_id {doc_type.simpleString()}, item long, shared long, item_shingles long"
    found = []
    for ids, indexes in _item_blocks(items):
        shared = spark.sparkContext.broadcast(indexes)

        def search(batches: Iterable, shared=shared) -> Iterator:
            import pyarrow as pa

            for batch in batches:
                hits = [(k, *hit) for k, words in enumerate(text_words(batch.column(1))) for index in shared.value for hit in index.search(words)]
                rows, *columns = (np.array([h[i] for h in hits], np.int64) for i in range(4))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, columns)], names=["doc_id", "item", "shared", "item_shingles"])

        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {item_type.simpleString()}")
        found.append(docs.mapInArrow(search, schema).join(F.broadcast(names), "item"))  # at most one block of items
    if not found:
        found = [docs.where("false").select("doc_id", F.lit(None).cast(item_type).alias("item_id"), F.lit(0).cast("long").alias("shared"), F.lit(1).cast("long").alias("item_shingles"))]
    result = reduce(DataFrame.unionByName, [f.select("doc_id", "item_id", "shared", "item_shingles") for f in found])
    return result.withColumn("containment", F.col("shared") / F.col("item_shingles"))


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, that contain no item.

    One pass over the documents for each block of items, without a join.
    """
    spark = docs.sparkSession
    at = docs.columns.index(text_col)
    for _, indexes in _item_blocks(items.select(F.lit(0).alias("item"), F.col(item_text_col).cast("string").alias("text"))):
        shared = spark.sparkContext.broadcast(indexes)

        def clean(batches: Iterable, shared=shared) -> Iterator:
            import pyarrow as pa

            for batch in batches:
                keep = [not any(True for index in shared.value for _ in index.search(words)) for words in text_words(batch.column(at))]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
