"""Fill-in-middle texts, sequence packing and ranked word search against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from taskcast.llm import fill_in_middle, lexical_search, sequence_packing

SCHEMA = "doc_id long, text string, n string, size string, row string, id string, m string, length string"


def texts() -> list[str | None]:
    draw = random.Random(8)
    out = [None, "", "\n", "\n\n a", "one line", "one\ntwo\n", "holds <S> itself\nx", "Ünï ñandú 漢字\n🙂 mixed CASE", "a  b \n\tc", "x" * 200_000, "same\ntext", "same\ntext", "<|endoftext|> b", "  "]
    words = [f"w{k}" for k in range(60)] + ["Der", "der", "ñ", "12"]
    for n in (3, 30, 300, 1000, 40_000):
        out += [" ".join(draw.choices(words, k=n)).replace(" w7 ", "\n") for _ in range(6)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # Columns whose names the operators use themselves must not disturb them.
    return spark.createDataFrame([(k, t, *"abcdef") for k, t in enumerate(texts())], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_middles_match_plain_cutting(docs, empty):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    file = fill_in_middle.frame_file(docs)
    for rate in (100, 40):
        want = {}
        for k, text in enumerate(texts()):
            text, draws = text or "", hashlib.sha256(f"7:{k}".encode()).hexdigest()
            h = [int(draws[i : i + 8], 16) for i in (0, 8, 16, 24)]
            lines = re.findall(r"[^\n]*\n|[^\n]+", text)
            a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
            p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
            if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
                want[k] = (len(lines), "plain", None, None, text, sha(text), sha(text))
            else:
                new = f"<S>{s}<P>{p}<M>{m}" if h[3] % 100 < 50 else f"<P>{p}<S>{s}<M>{m}"
                want[k] = (len(lines), "spm" if new[1] == "S" else "psm", len(p), len(m), new, sha(new), sha(text))
        rows = fill_in_middle.fill_in_middle(file, rate=rate)
        new = {r.id: r.text for r in fill_in_middle.texts(rows).collect()}
        found = {r.id: (r.n, r.form, r.prefix_chars, r.middle_chars, new[r.id], r.output_sha256, r.restored_sha256) for r in fill_in_middle.digests(rows).collect()}
        assert found == want
    assert {"psm", "spm", "plain"} == {v[1] for v in want.values()}
    assert fill_in_middle.digests(fill_in_middle.fill_in_middle(fill_in_middle.frame_file(empty))).count() == 0


def test_only_frames_with_a_cut_are_read():
    text = "".join(f"line {k} of a long text\n" for k in range(20_000))
    frames = list(fill_in_middle.frames_of(text))
    assert len(frames) > 4
    broken = [(units, chars, data if k == 2 else b"unreadable") for k, (units, chars, data) in enumerate(frames)]
    at = frames[0][0] + frames[1][0] + 5
    before, after = fill_in_middle.split(broken, at)
    assert sum(f[0] for f in before) == at and sum(f[0] for f in after) == 20_000 - at
    assert sum(f[1] for f in before) == len("".join(text.splitlines(keepends=True)[:at]))


def test_ranking_matches_plain_scoring(spark, docs, empty):
    pool = texts()
    items = [(0, "w1 w2 der"), (1, None), (2, "..."), (3, "same text"), (4, "w3"), (4, "W4 w3"), (5, "absent"), (6, " ".join(f"w{k}" for k in range(60)))]
    table = spark.createDataFrame(items, "item_id long, text string")
    lower = lambda text: re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = {k: Counter(terms(t)) for k, t in enumerate(pool) if terms(t)}
    n_docs, length = len(held), sum(c.total() for c in held.values())
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    want = set()
    for item, words in wanted.items():
        scores = []
        for k, count in held.items():
            m, score = 10 + 90 * count.total() * n_docs // length, 0
            for w in words & set(count):
                df = sum(w in c for c in held.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * count[w] // (1000 * count[w] + 8 * m))
            if score > 0:
                scores.append((-score, k))
        want |= {(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in lexical_search.ranked(docs, table).collect()} == want
    assert lexical_search.ranked(empty, table).count() == 0
    assert lexical_search.ranked(docs, table.where("false")).count() == 0


def test_strata_beyond_the_bound_are_not_scored(monkeypatch):
    weights = np.array([5])
    one = lambda m, tf: lexical_search.Stratum(m, np.arange(3) + m, np.arange(3), np.zeros(3, int), np.full(3, tf), weights)
    strata, scored = [one(500, 1), one(10, 9), one(900, 1)], []
    plain = lexical_search.Stratum.scores
    monkeypatch.setattr(lexical_search.Stratum, "scores", lambda self, words: scored.append(self) or plain(self, words))
    ids, _ = lexical_search.best(strata, np.array([0]), 3)
    assert ids.tolist() == [10, 11, 12] and scored == [strata[1]]


@pytest.mark.parametrize("task_pieces", [200_000, 40])
def test_packing_is_whole_and_close_to_the_bound(spark, docs, empty, monkeypatch, task_pieces):
    from tokenizers import Tokenizer

    monkeypatch.setattr(sequence_packing, "TASK_PIECES", task_pieces)
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, text = Tokenizer.from_file(str(path)), path.read_text(encoding="utf-8")
    rows = sequence_packing.packed(sequence_packing.token_pieces(docs, text, 2, 1024), 1024).collect()
    of, inside = defaultdict(list), defaultdict(list)
    for r in rows:
        of[r.doc_id].append(r)
        inside[r.sequence_id].append((r.offset, r.length))
    assert len(of) == len(texts())
    for k, t in enumerate(texts()):
        ids, at = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for n, r in enumerate(sorted(of[k], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert r.length == 1024 or n == 0
            at += r.length
        assert at == len(ids) and (len(of[k]) == 1 or len(ids) > 1024)
    for spans in inside.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(inside) <= sequence_packing.fewest(np.array([r.length for r in rows]), 1024) + 1
    assert sequence_packing.packed(sequence_packing.token_pieces(empty, text, 2, 1024), 1024).count() == 0


def test_bound_holds_and_is_met():
    def least(sizes, capacity):  # tries every placement
        best = len(sizes)
        for places in product(range(len(sizes)), repeat=len(sizes)):
            loads = Counter()
            for size, place in zip(sizes, places, strict=True):
                loads[place] += size
            if max(loads.values()) <= capacity:
                best = min(best, len(loads))
        return best

    draw = random.Random(4)
    for _ in range(60):
        sizes = [draw.randint(1, 10) for _ in range(draw.randint(1, 6))]
        assert sequence_packing.fewest(np.array(sizes), 10) <= least(sizes, 10) <= len(sequence_packing.best_fit(np.array(sizes), 10)[2])
    assert sequence_packing.fewest(np.array([6, 6, 6, 4]), 10) == 3
    assert sequence_packing.fewest(np.array([4] * 6), 10) == 3  # 24 of 30 used, yet two in each at most


def test_byte_encoder_equals_the_tokenizer():
    encoder = sequence_packing.ByteEncoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8"))
    draw = random.Random(2)
    letters = ["a", "B", "s", "'", "1", ",", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u00e9", "\u2003", "\u3000", "\u6f22", "\U0001f642", "\u0301", "\u00b2", "\u2028"]
    for k in range(6000):
        text = "".join(draw.choices(letters if k % 2 else [*"abcdéfg'1, ", "\n"], k=12))
        assert list(np.frombuffer(encoder.encode(text), "<u4")) == encoder._ids(text), ascii(text)
