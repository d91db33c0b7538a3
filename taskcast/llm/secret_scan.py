"""Find secrets in texts: known patterns, and values in a credential's place that are hard to guess.

How hard a value is to guess comes from the cheapest way to compose it: dynamic
programming cuts it into common words, dates, repeats, keyboard walks and spans
tried letter by letter, and adds up each part's guesses. ``password: sunshine1``
is cheap and says little; a random token has no cheap parts.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A name and its separator, whatever the name is.
NAMED = re.compile(r"""(?<![\w-])([\w-]++)["']?\x20*[:=]\x20*""", re.ASCII)
#: Names that credentials go by, alone or as a part of a longer name: DB_PASS, auth-token-2, clientSecret.
#: Their values count only if they are hard to guess.
CONTEXT = re.compile(
    r"""(?:password|passwd|secret|token|api[_-]?key
    |(?:(?<![a-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z])))
     (?:pass|pwd|passphrase|credentials?|auth|bearer|private[_-]?key|access[_-]?key|client[_-]?id|session))
    (?:(?![a-z])|(?-i:(?<=[a-z])(?=[A-Z])))""",
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
VALUE = re.compile(r"""["']?([^\s"',;]{8,})""")
KINDS = ("assign", "access", "hex", "guess")

#: Words that people build passwords from, the most common first.
WORDS = """password admin welcome letmein dragon monkey sunshine princess football master shadow hello secret login
 qwerty love summer winter spring autumn test user guest root default change access server database example
 none null true false string value token here your company""".split()
RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
#: Letters of the shortest and the longest word that is looked for in a value.
WORD_LETTERS = (3, 24)
#: Rows of keys that fingers walk along.
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?")
#: Base-10 logarithm of the guesses from which a value counts as a secret.
HARD = 10.0
#: Guesses to try another part are multiplied by this for each cut.
CUT = log10(2)


def word_ranks(tokenizer_json: str) -> dict[str, int]:
    """Ranks of the whole words in a word-level vocabulary, whose ids follow their frequency, behind ``WORDS``."""
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    whole = (token.removesuffix("</w>") for token in sorted(vocabulary, key=vocabulary.get) if token.endswith("</w>"))
    found = [word for word in whole if word.isalpha() and len(word) >= WORD_LETTERS[0] and word not in RANKS]
    return RANKS | {word: rank for rank, word in enumerate(found, len(RANKS) + 1)}


def _letters(span: str) -> float:
    """log10 of the number of characters of the kinds in use."""
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10), (lambda c: not c.isalnum(), 33))
    return log10(sum(n for test, n in kinds if any(map(test, span))) or 100)


def _parts(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, log10 of the guesses) of every cheap part."""
    low = value.lower().translate(str.maketrans("@4301$5", "aaeoiss"))
    plain = value.lower()
    n = len(value)
    least, most = WORD_LETTERS
    for text in {low, plain}:
        for at in range(n):
            for end in range(at + least, min(n, at + most) + 1):
                if rank := ranks.get(text[at:end]):
                    yield at, end, log10(rank + 1) + (0 if value[at:end] == text[at:end] else log10(4))
    same = [n] * n  # where the run of equal characters ends that holds each one
    for k in range(n - 2, -1, -1):
        same[k] = same[k + 1] if value[k] == value[k + 1] else k + 1
    for k in range(n):
        if m := DATE.match(value, k):
            yield k, m.end(), log10(200 * (365 if m.end() - k > 4 else 1))
        if same[k] - k >= 3:
            yield k, same[k], log10(95 * (same[k] - k))
        for row in KEY_ROWS:
            for way in (1, -1):
                end, at = k + 1, row.find(plain[k])
                while end < n and at >= 0 and 0 <= at + way < len(row) and plain[end] == row[at + way]:
                    end, at = end + 1, at + way
                if end - k >= 3:
                    yield k, end, log10(50 * (end - k))


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` takes; 0 for none."""
    ends: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _parts(value, ranks):
        ends.setdefault(end, []).append((start, cost))
    per_letter = _letters(value) if value else 0.0
    # best[k]: for the first k characters. Letter by letter needs no cut between letters.
    best, by_letter = [0.0], [False]
    for end in range(1, len(value) + 1):
        cost, spelled = best[end - 1] + per_letter + (0 if by_letter[end - 1] or end == 1 else CUT), True
        for start, part in ends.get(end, ()):
            whole = best[start] + part + (CUT if start else 0)
            if whole < cost:
                cost, spelled = whole, False
        best.append(cost)
        by_letter.append(spelled)
    return best[-1]


def secret_spans(text: str, ranks: dict[str, int] = RANKS) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every secret, by start, then kind; positions in characters."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(w in text.lower() for w in ("pass", "secret", "token", "api")) else []
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        base, end = list(found), 0
        for m in NAMED.finditer(text):
            if m.start() < end or not (name := CONTEXT.search(m[1])) or not (value := VALUE.match(text, m.end())):
                continue
            if not any(a <= value.start(1) and value.end() <= b for a, b, _ in base) and guess_cost(value[1], ranks) >= HARD:
                end = value.end()
                found.append((m.start() + name.start(), end, 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, ranks: dict[str, int] = RANKS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document the spans of its secrets, counts by kind and a digest of the pattern matches.

    ``assign``, ``access`` and ``hex`` are patterns; ``guess`` spans are values in
    a credential's place whose guess cost is at least 10^10. ``hardest`` is the
    greatest log10 guess cost of an assigned value, null without one. A null
    text counts as empty. ``ranks`` has the words that make a value easy to guess,
    each with its place by frequency.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def scan(batches: Iterable) -> Iterator:
        import pyarrow as pa

        ranks = shared.value
        for batch in batches:
            rows = []
            for cell in batch.column(1):
                text = cell.as_py() or ""
                spans = secret_spans(text, ranks)
                base = [s for s in spans if s[2] < 3]
                values = [guess_cost(ASSIGN.match(text, s[0])[2], ranks) for s in base if s[2] == 0]
                counts = [sum(s[2] == kind for s in base) for kind in range(3)]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), max(values, default=None)))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "hardest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, hardest double")
