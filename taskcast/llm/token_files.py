"""Token-id files: a corpus as flat unsigned integers that training jobs map into memory.

A folder holds, for each part, three little-endian files:

* ``<part>.ids``: the token ids of its documents end to end, unsigned 16-bit
  where the vocabulary allows it, else 32-bit;
* ``<part>.offsets``: signed 64-bit position of each document's first id in the
  part, plus the part's length at the end;
* ``<part>.docs``: the documents' ids, signed 64-bit.

``manifest`` is a Parquet table with one row per part: file names, counts, id
width and ``base``, the number of ids in all earlier parts. Documents ascend by
id through the parts, so ``base + offset`` is a position in the whole corpus.

Each attempt of a task writes files of its own name, and only the attempt whose
manifest row Spark commits is ever read; a lost executor costs a repeated task.
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: New words after which one Python worker forgets those it has not met since (two such generations take about 60 MB).
CACHED_WORDS = 150_000
MANIFEST = "part int, file string, n_docs long, n_tokens long, id_bytes int"


class _Spelling(dict):
    """How a tokenizer's model sees each letter (byte-level vocabularies rename bytes)."""

    def __init__(self, pre_tokenizer):
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, letter: str) -> str:
        self[letter] = "".join(piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(letter))
        return self[letter]


class WordEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes, encoding each word once.

    For tokenizers that never join text across a space and ignore ASCII case,
    as the word-level BPE vocabularies do: the ids of a text are then the ids
    of its space-separated pieces end to end, and a run of ASCII letters is one
    unit of its model. Both are tried on a sample text; other tokenizers are
    given whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        probe = "One two, 3four\tFIVE  six-7\n\nEight. nine"
        apart = [i for w in probe.lower().replace("\n", " ").split(" ") for i in self._ids(w)]
        self.by_word = apart == self._ids(probe)
        units = re.findall(r"[a-z]+|[^a-z\s]", probe.lower())
        self.by_letters = self.tokenizer.pre_tokenizer is not None and [i for u in units for i in (self._unit(u) if u.isalpha() else self._ids(u))] == apart
        self.spelled = _Spelling(self.tokenizer.pre_tokenizer)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.pack = partial(array, "H" if self.width == 2 else "I")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _unit(self, letters: str) -> list[int]:
        return [token.id for token in self.model.tokenize(letters)]

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encoded(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        if self.by_letters and word[:-1].isalpha() and word.islower():
            if word.isalpha():
                unit = word if word.isascii() else "".join(map(self.spelled.__getitem__, word))
                return self.pack(self._unit(unit)).tobytes()
            return self[word[:-1]] + self[word[-1]]  # one more character is a unit of its own
        return self.pack(self._ids(word)).tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or "<|" in text:  # special tokens are matched in the text as it stands
            return np.array(self._ids(text), f"<u{self.width}").tobytes()
        whole = text
        if "\u03a3" not in text:  # the one letter whose lower case depends on its place
            text = text.lower()
        if not (text.isascii() or is_normalized("NFC", whole) and is_normalized("NFC", text)):
            return np.array(self._ids(whole), f"<u{self.width}").tobytes()  # marks are composed before letters change case
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer_json)


def _file_system(folder: str):
    """The store of ``folder``; a plain path is the shared file system's."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame,
    tokenizer_json: str,
    folder: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the files; returns the manifest.

    ``folder`` must be new and visible to all executors. A null or empty text
    is a document of just the end id; equal document ids follow each other in
    any order; rows without an id are refused. An empty table gives no parts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterable) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder = _encoder(shared.value)
        store, root = _file_system(folder)
        part = TaskContext.get().partitionId()
        name, files = f"part-{part:06d}-{uuid.uuid4().hex}", None
        end, at, n_docs = np.array([end_id], f"<u{encoder.width}").tobytes(), 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                store.create_dir(root, recursive=True)
                files = [store.open_output_stream(f"{root}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
            ids, offsets, docs_in = files
            starts = np.empty(batch.num_rows, "<i8")
            for k, text in enumerate(batch.column(1)):
                starts[k] = at
                coded = encoder.encode(text.as_py() or "") + end
                ids.write(coded)
                at += len(coded) // encoder.width
            offsets.write(starts.tobytes())
            docs_in.write(np.asarray(batch.column(0)).astype("<i8").tobytes())
            n_docs += batch.num_rows
        if files:
            files[1].write(np.array([at], "<i8").tobytes())
            for f in files:
                f.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [n_docs], "n_tokens": [at], "id_bytes": pa.array([encoder.width], pa.int32())}
            )

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.raise_error("document without an id").cast("long")).alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, MANIFEST)
    parts.write.parquet(f"{folder}/parts")
    # One row per part, so this window is small at any scale.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = spark.read.schema(MANIFEST).parquet(f"{folder}/parts").withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    bases.coalesce(1).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def open_part(folder: str, file: str, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, offsets, docs) of one part, mapped into memory where the store is a file system."""
    from pyarrow import fs

    store, root = _file_system(folder)
    kinds = (("ids", f"<u{id_bytes}"), ("offsets", "<i8"), ("docs", "<i8"))
    if isinstance(store, fs.LocalFileSystem):
        return tuple(np.memmap(f"{root}/{file}.{kind}", dtype, "r") for kind, dtype in kinds)
    return tuple(np.frombuffer(store.open_input_file(f"{root}/{file}.{kind}").read(), dtype) for kind, dtype in kinds)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from the files: doc_id, start, n_tokens, ids_crc32, file, offset.

    ``start`` counts the ids of all documents before it in the corpus;
    ``ids_crc32`` is the checksum of its ids as unsigned 32-bit integers.
    """

    def read(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = open_part(folder, row["file"], row["id_bytes"])
                for first in range(0, len(docs), 10_000):
                    cuts = offsets[first : first + 10_001]
                    n = len(cuts) - 1
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": docs[first : first + n].astype(np.int64),
                            "start": cuts[:-1] + row["base"],
                            "n_tokens": np.diff(cuts),
                            "ids_crc32": pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.int64()),
                            "file": [row["file"]] * n,
                            "offset": cuts[:-1],
                        }
                    )

    parts = spark.read.parquet(f"{folder}/manifest")
    n = max(1, parts.count())
    row = F.row_number().over(Window.orderBy("part")) - 1  # a task for each file
    return (
        parts.withColumn("task", row.cast("int"))
        .repartitionById(n, "task")
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, file string, offset long")
    )
