"""Vectorised word and word-shingle hashes of whole texts, for use inside Arrow tasks.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A word's
hash is a polynomial over its bytes modulo 2^64 taken from running sums, so a
block of text costs a few NumPy passes and no Python work per word. Texts are
read in blocks of bounded size cut at white space; memory does not follow the
length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 5
BLOCK_BYTES = 1 << 19
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Turns all ASCII but letters and digits into spaces.
ONLY_LETTERS = np.arange(256, dtype=np.uint8)
ONLY_LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = 0x20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[SPACES] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & 0xFFFFFFFFFFFFFFFF, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_VALUES = _byte_values()
_POWERS = _powers(_BASE, BLOCK_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)
_SALTS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def _blocks(data: np.ndarray) -> Iterator[np.ndarray]:
    """Consecutive pieces of ``data`` that end at white space where they can."""
    at = 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        if end < len(data):
            gaps = np.flatnonzero(SPACES[data[at:end]])
            while not len(gaps) and end < len(data):  # one word longer than a block
                start, end = end, min(len(data), end + BLOCK_BYTES)
                gaps = np.flatnonzero(SPACES[data[start:end]]) + (start - at)
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        yield data[at:end]
        at = end


def _word_hashes_of_block(data: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    inside = np.empty(len(data) + 2, np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = ~SPACES[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _POWERS, _INVERSES
    if len(data) >= len(powers):
        powers = _powers(_BASE, len(data) + 1)
        inverses = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    if stems:
        ends = np.stack([ends, *(np.minimum(ends, starts + n) for n in stems)])
    hashes = (sums[ends] - sums[starts]) * inverses[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(byte position, 64-bit hash) of each word of the UTF-8 bytes ``data``.

    With ``stems``, the hashes have a row for whole words and one for each
    number of leading bytes.
    """
    starts, hashes, at = [], [], 0
    for block in _blocks(data):
        s, h = _word_hashes_of_block(block, stems)
        starts.append(s + at)
        hashes.append(h)
        at += len(block)
    if not starts:
        return np.empty(0, np.int64), np.empty((1 + len(stems), 0) if stems else 0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes, axis=-1)


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words."""
    n = len(words) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    for k in range(width if n > 0 else 0):
        total += words[k : k + n] * _SALTS[k % len(_SALTS)]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    keep = np.empty(len(values), bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct shingles; fewer words than ``width`` are one shingle, no words none."""
    if not len(words):
        return words
    return distinct(combine(words, min(width, len(words))))


def text_words(column, bytes_as: np.ndarray | None = None, stems: tuple[int, ...] = ()) -> Iterator[np.ndarray]:
    """Word hashes of each text of an Arrow string column, in row order (null: no words).

    Neighbouring short texts are hashed together. ``bytes_as`` replaces each byte first;
    ``stems`` is as in ``word_hashes``.
    """
    import pyarrow as pa

    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    valid = np.ones(len(column), bool) if not column.null_count else np.asarray(column.is_valid())
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        first, end = int(offsets[row]), int(offsets[last])
        piece = data[first:end] if bytes_as is None else bytes_as[data[first:end]]
        bounds = offsets[row : last + 1] - first
        if last - row > 1 and len(piece):
            starts, hashes = _hashes_apart(piece, bounds, stems)
        else:
            starts, hashes = word_hashes(piece, stems)
        cuts = np.searchsorted(starts, bounds)
        for k in range(last - row):
            yield hashes[..., cuts[k] : cuts[k + 1]] if valid[row + k] else hashes[..., :0]
        row = last


def _hashes_apart(piece: np.ndarray, bounds: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts that lie end to end, none reaching into the next."""
    n = len(bounds) - 1
    spread = np.full(len(piece) + n, 0x20, np.uint8)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    spread[np.arange(len(piece)) + owner] = piece
    starts, hashes = word_hashes(spread, stems)
    texts = np.searchsorted(bounds[:-1] + np.arange(n), starts, "right") - 1
    return starts - texts, hashes
