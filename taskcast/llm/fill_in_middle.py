"""Fill-in-middle training texts, cut from documents that stay compressed.

A document is stored as independent zstandard frames with the number of units
(lines) before each. To cut it at a unit, only the frame that holds the cut is
decompressed; all other frames are moved as they are. The rearranged document is
again a row of frames, which any zstandard reader takes as one stream, so even a
very long text is never held whole to write it out or to take its digest.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.steps import stored

#: Characters after which a frame ends at the next end of a line.
FRAME_CHARS = 1 << 16
#: Documents in one batch of results.
ROWS = 1024
#: What starts the part before the gap, the part after it, and the middle to be learned.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))

FRAMES = "id long, draws string, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"
RESULT = "id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>"

#: A frame in a task: units and characters in it, and its compressed text.
Frame = tuple[int, int, bytes]


@lru_cache(maxsize=1)
def _codec():
    import zstandard

    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def compressed(text: str) -> Frame:
    """One frame; its units are lines with their ends."""
    return text.count("\n") + (text[-1:] not in ("", "\n")), len(text), _codec()[0].compress(text.encode())


def read(data: bytes) -> str:
    return _codec()[1].decompress(data).decode()


def frames_of(text: str) -> Iterator[Frame]:
    """The text in frames that end where a line does; an empty text has none."""
    at = 0
    while at < len(text):
        end = text.find("\n", at + FRAME_CHARS - 1) + 1 or len(text)
        yield compressed(text[at:end])
        at = end


def split(frames: list[Frame], unit: int) -> tuple[list[Frame], list[Frame]]:
    """The frames before and after the end of the ``unit``-th unit; at most one is read."""
    upto = [0]
    for units, _, _ in frames:
        upto.append(upto[-1] + units)
    k = bisect_right(upto, unit) - 1
    if upto[k] == unit:
        return frames[:k], frames[k:]
    text = read(frames[k][2])
    at = len(text) - len(text.split("\n", unit - upto[k])[-1])
    return [*frames[:k], compressed(text[:at])], [compressed(text[at:]), *frames[k + 1 :]]


def frame_file(docs: DataFrame, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text (null: empty) in frames, with the units and characters before each, and the document's random draws."""
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def write(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part, rows, marked = batch.slice(first, ROWS), [], []
                for text in part.column(2):
                    text, row, units, chars = text.as_py() or "", [], 0, 0
                    for n, length, data in frames_of(text):
                        row.append({"units": units, "chars": chars, "data": data})
                        units, chars = units + n, chars + length
                    row.append({"units": units, "chars": chars, "data": b""})  # the totals
                    rows.append(row)
                    marked.append(MARKERS.search(text) is not None)
                kind = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(marked, pa.bool_()), pa.array(rows, kind)], names=["id", "draws", "marked", "frames"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), draws.alias("draws"), F.col(text_col).cast("string").alias("text"))
    return stored(texts.mapInArrow(write, FRAMES), "frames")


def rearranged(frames: list[Frame], draws: str, marked: bool, rate: int, suffix_first: int) -> tuple[str, int | None, int | None, list[bytes]]:
    """(form, prefix_chars, middle_chars, frames) of one document."""
    n = sum(units for units, _, _ in frames)
    h1, h2, h3, h4 = (int(draws[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not n or marked or h3 % 100 >= rate:
        return "plain", None, None, [data for _, _, data in frames]
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    before, rest = split(frames, first)
    middle, after = split(rest, last - first)
    parts = {PREFIX: before, SUFFIX: after, MIDDLE: middle}
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if h4 % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    output = [data for marker in order for data in (compressed(marker)[2], *(data for _, _, data in parts[marker]))]
    return form, sum(chars for _, chars, _ in before), sum(chars for _, chars, _ in middle), output


def fill_in_middle(file: DataFrame, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every document of a frame file, rearranged: id, n, form, prefix_chars, middle_chars, output.

    Two random cuts between lines give prefix, middle and suffix, each behind its
    marker; ``suffix_first`` per cent have the suffix first (form ``spm``, else
    ``psm``). A document stays ``plain`` with null counts if it is empty, holds a
    marker itself, or is not among the ``rate`` per cent that are rearranged.
    ``output`` is the new text as frames in order. Draws follow from the id alone:
    reruns agree, and rows with equal ids and equally many lines are cut alike.
    """

    def transform(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(first, ROWS), []
                for draws, marked, stored_frames in zip(*(c.to_pylist() for c in part.columns[1:]), strict=True):
                    frames = [(b["units"] - a["units"], b["chars"] - a["chars"], a["data"]) for a, b in zip(stored_frames, stored_frames[1:], strict=False)]
                    rows.append((stored_frames[-1]["units"], *rearranged(frames, draws, marked, rate, suffix_first)))
                n, form, prefix, middle, output = zip(*rows, strict=True)
                arrays = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.list_(pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return file.mapInArrow(transform, RESULT)


def restored(form: str, output: list[bytes]) -> Iterator[str]:
    """The original text, piece by piece, from a rearranged one."""
    parts: dict[str, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    part = parts[PREFIX]
    for data in output:
        marker = read(data) if form != "plain" and len(data) < 64 else None
        if marker in parts:
            part = parts[marker]
        else:
            part.append(data)
    return (read(data) for kept in parts.values() for data in kept)


def _each_output(rearranged_docs: DataFrame, columns: str, of) -> DataFrame:
    """Replace ``output`` by ``columns``, which ``of(form, output)`` gives for each document."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                made = [of(form.as_py(), output.as_py()) for form, output in zip(part.column("form"), part.column("output"), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(x, pa.string()) for x in zip(*made, strict=True))], names=[*part.schema.names[:-1], *names])

    return rearranged_docs.mapInArrow(run, f"{RESULT.rpartition(',')[0]}, {columns}")


def texts(rearranged_docs: DataFrame) -> DataFrame:
    """The result of :func:`fill_in_middle` with its texts in column ``text``."""
    return _each_output(rearranged_docs, "text string", lambda form, output: ("".join(map(read, output)),))


def digests(rearranged_docs: DataFrame) -> DataFrame:
    """SHA-256 of each new text and of the original rebuilt from it, frame by frame."""

    def of(form: str, output: list[bytes]) -> tuple[str, str]:
        new, old = hashlib.sha256(), hashlib.sha256()
        for data in output:
            new.update(read(data).encode())
        for text in restored(form, output):
            old.update(text.encode())
        return new.hexdigest(), old.hexdigest()

    return _each_output(rearranged_docs, "output_sha256 string, restored_sha256 string", of)
