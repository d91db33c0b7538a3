"""Pack documents into token sequences of fixed length, with a proof of how few are needed.

Pieces of documents are dealt to partitions, which pack them by best-fit
decreasing: longest first, each into the fullest sequence with room for it.
Dual-feasible functions give every partition a lower bound of its sequences. If it
is met, no packing of these pieces is better. Partitions that miss it keep their
full sequences only and exchange the other pieces, as every partition does with
its emptiest sequence; what was exchanged is dealt and packed anew until nothing
more is gained.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.steps import stored

#: Pieces that one partition packs.
TASK_PIECES = 200_000
#: New words after which a Python worker forgets those it has not met since.
CACHED_WORDS = 300_000
#: Dual-feasible functions that round to parts of a sequence, by the number of parts.
PARTS = range(1, 12)
#: White space as the vocabularies' split pattern has it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space as far as no word takes its last space.
UNITS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Without these, each space starts a unit and each line end is one.
RUNS = ("  ", "\n\n", " \n", "\n ", "\0", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n"))

#: Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as letters from U+0100 on.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 0x100 + k for k, byte in enumerate(HIDDEN)}

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


class ByteEncoder(dict):
    """Token ids of texts for byte-level vocabularies, which never join text across the start of a word.

    Each word is encoded once, and a run of letters is one unit of the model;
    tokenizers that do join words are given whole texts.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        probe = "One two,  3four\tFIVE \n six-7's\n\nEight. nine \n"
        self.by_word = self.tokenizer.pre_tokenizer is not None and [i for w in UNITS.findall(probe) for i in np.frombuffer(self._encoded(w), "<u4")] == self._ids(probe)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self._encoded(word)
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def _encoded(self, word: str) -> bytes:
        if not word:
            return b""
        letters = word[word[0] == " " :]
        if letters.isalpha():
            return array("I", [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        signs = letters.lstrip(LETTERS) if letters.isascii() else letters[-1]
        if letters[: -len(signs)].isalpha() and not any(map(str.isalnum, signs)):
            return self[word[: -len(signs)]] + self[signs]  # signs after letters are a unit of their own
        return array("I", self._ids(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as unsigned 32-bit integers."""
        if not self.by_word or "<|" in text:  # special tokens are matched in the text as it stands
            return array("I", self._ids(text)).tobytes()
        if any(run in text for run in RUNS):
            return b"".join(map(self.__getitem__, UNITS.findall(text)))
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteEncoder:
    """One encoder per Python worker, kept from task to task."""
    return ByteEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every text's ids and ``end_id``, cut only if over ``capacity``.

    All pieces of a cut document but the first are full. A null or empty text is
    its end id alone. ``ids_crc32`` is the checksum of a piece's ids as unsigned
    32-bit integers; the ids themselves follow from ``start`` and ``length``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa

        encoder, end = _encoder(shared.value), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(*batch.columns, strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc.as_py(), k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """No packing of pieces of these lengths has fewer sequences.

    For each threshold, pieces longer than the rest of a sequence count as a whole
    one and pieces up to the threshold as nothing. That sum, and its roundings to
    parts of a sequence, never exceed 1 for pieces that fit in one sequence.
    """
    held = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    most = 0
    thresholds = np.flatnonzero(held[: capacity // 2 + 1])
    for least in [0, *thresholds[:: 1 + len(thresholds) // 512].tolist()]:
        counted = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        most = max(most, -(-int((held * counted).sum()) // capacity))
        for parts in PARTS:
            over = (parts + 1) * counted
            exact = over % capacity == 0
            # In units of one sequence over ``parts * capacity``.
            value = np.where(exact, counted * parts, over // capacity * capacity)
            most = max(most, -(-int((held * value).sum()) // (parts * capacity)))
    return most


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece and the room left in each sequence, by best-fit decreasing."""
    sequence, offset, room = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # a bit for each room that some sequence has
    sizes = lengths.tolist()
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[k]
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            s = with_room[left].pop()
            if not with_room[left]:
                rooms ^= 1 << left
        else:
            left, s = capacity, len(room)
            room.append(0)
        sequence[k], offset[k] = s, capacity - left
        room[s] = left = left - size
        with_room[left].append(s)
        rooms |= 1 << left
    return sequence, offset, np.array(room, np.int64)


def _settled(sequence: np.ndarray, room: np.ndarray, met: bool) -> np.ndarray:
    """Which pieces stay where they are; the others are exchanged."""
    stays = np.full(len(room), met) | (room == 0)
    if met and len(room):
        stays[np.argmax(room)] = room.max() == 0
    return stays[sequence]


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each, and where.

    ``length`` must lie from 1 to ``capacity``. Sequences have no gaps before
    their end. Equal rows are packed apart; an empty table gives no sequences.
    """
    schema = pieces.schema
    results = "sequence_id long, offset long, settled boolean"

    def packer(turn: int, last: bool):
        def pack(batches: Iterable) -> Iterator:
            import pyarrow as pa
            from pyspark import TaskContext

            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            rows = pa.Table.from_batches(batches)
            lengths = np.asarray(rows.column("length"))
            sequence, offset, room = best_fit(lengths, capacity)
            settled = np.ones(len(lengths), bool) if last else _settled(sequence, room, len(room) == fewest(lengths, capacity))
            first = turn << 54 | TaskContext.get().partitionId() << 32
            for name, column in (("sequence_id", first + sequence), ("offset", offset), ("settled", settled)):
                rows = rows.append_column(name, pa.array(column))
            yield from rows.to_batches(10_000)

        return pack

    fits = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(F.raise_error("a piece is empty or longer than a sequence").cast("long"))
    pieces = pieces.withColumn("length", fits)
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, rest, turn, before = [full], pieces.where(F.col("length") < capacity), 1, None
    while n := rest.count():
        tasks = -(-n // TASK_PIECES)
        # Once one partition holds all that is left, or another exchange gained nothing, this packing stays.
        last = tasks == 1 and turn > 1 or before is not None and n > 0.9 * before
        dealt = rest.repartition(tasks, F.xxhash64(*schema.names, F.lit(turn)))
        rows = stored(dealt.mapInArrow(packer(turn, last), f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema)}, {results}"), "packed")
        done.append(rows.where("settled").drop("settled"))
        rest, turn, before = rows.where("not settled").select(*schema.names), turn + 1, n
    everything = done[0]
    for part in done[1:]:
        everything = everything.union(part)
    return everything
