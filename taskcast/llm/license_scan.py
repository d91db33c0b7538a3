"""Find licence notices by templates whose markup says which wording may differ.

A template is a notice's text with two kinds of regions: ``<<optional>> ... <<end>>``
may be left out, ``<<any N>>`` stands for up to N words (names, years). ``v|version``
is either word, and ``<<or>>`` parts whole wordings of one notice. A template is
compiled into an automaton over words; a text matches if all mandatory wording
stands in it exactly and in order. Case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskcast.llm.license_texts import TEXTS

#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_CC_BY_NC = "licensed under <<optional>> a|the <<end>> creative commons attribution {} <<optional>> public <<end>> license"
_CC_BY_NC_VERSION = (
    "licensed under <<optional>> a|the <<end>> creative commons attribution {} 1|2|3|4 0|5"
    " <<optional>> international|unported|generic <<end>> <<optional>> public <<end>> <<optional>> license <<end>>"
)

#: Whole licence texts, and notices as their licences word them, with the regions that may differ marked.
TEMPLATES = TEXTS | {
    "apache-2": "licensed under the apache license <<optional>> v|version <<end>> 2|v2 <<optional>> 0 <<end>> <<optional>> the license <<end>>",
    "cc-by-nc": " <<or>> ".join(notice.format(kind) for notice in (_CC_BY_NC, _CC_BY_NC_VERSION) for kind in ("noncommercial", "non commercial")),
    "cc-by-nc-4": "licensed under <<optional>> the <<end>> cc by nc 4 0 <<optional>> license <<end>>",
    "gpl-3": "<<optional>> licensed <<end>> under <<optional>> the terms of <<end>> the gnu general public license <<any 8>> version 3 <<optional>> 0 <<end>>"
    " <<or>> <<optional>> licensed <<end>> under <<optional>> the terms of <<end>> the gnu general public license v3 <<optional>> 0 <<end>>",
    "mit-notice": "released under the <<optional>> terms of the <<end>> mit license",
    "mpl-2": "subject to the terms of the mozilla public license v|version 2 0",
}

#: Bytes of words: digits, lower-case letters and everything outside ASCII. Others part words.
_WORD_BYTES = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))


def text_words(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.encode().lower().translate(_WORD_BYTES).split()


class Template:
    """Automaton of a template. State k stands before token k; the last state accepts."""

    def __init__(self, markup: str):
        self.tokens: list[tuple[bytes, ...]] = []  # the words that each may be
        self.skips: dict[int, int] = {}  # from the start of an optional region to its end
        self.gaps: dict[int, int] = {}  # words that may stand before token k
        opened = None
        for part in re.findall(r"<<[^>]*>>|[^\s<]+", markup.lower()):
            if part == "<<optional>>":
                opened = len(self.tokens)
            elif part == "<<end>>":
                self.skips[opened] = len(self.tokens)
            elif part.startswith("<<any"):
                self.gaps[len(self.tokens)] = int(part[5:-2])
            else:
                self.tokens.append(tuple(part.encode().split(b"|")))
        free = {k for a, b in self.skips.items() for k in range(a, b)}
        pieces, piece = [], []
        for k, token in enumerate([*self.tokens, None]):
            if token is None or len(token) > 1 or k in free or k in self.gaps or k in self.skips:
                pieces.append(b" ".join(piece))
                piece = []
            if token is not None and len(token) == 1 and k not in free:
                piece.append(token[0])
        #: The longest run of mandatory words, which every match holds.
        self.anchor = b" " + max([*pieces, b" ".join(piece)], key=len) + b" "
        self.first = {word for k in self._open({0: 0}) for word in self.tokens[k]}

    def _open(self, states: dict[int, int]) -> dict[int, int]:
        """Add the states behind optional regions that begin here."""
        for k in sorted(states):
            while k in self.skips:
                k = self.skips[k]
                states.setdefault(k, 0)
        return states

    def match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, or None."""
        states, end = self._open({0: 0}), None  # state: words skipped in its gap
        for at in range(start, len(words) + 1):
            if len(self.tokens) in states:
                end = at
            if at == len(words) or not states:
                break
            after: dict[int, int] = {}
            for k, skipped in states.items():
                if k < len(self.tokens) and words[at] in self.tokens[k]:
                    after[k + 1] = 0
                if skipped < self.gaps.get(k, 0) and at > start:
                    after[k] = min(after.get(k, skipped + 1), skipped + 1)
            states = self._open(after)
        return end

    def find(self, words: list[bytes], padded: bytes) -> list[tuple[int, int]]:
        """(start, end) in words of every match in a text that holds the anchor, none inside another."""
        if self.anchor not in padded:
            return []
        found, last = [], 0
        for start, word in enumerate(words):
            if word in self.first and (end := self.match(words, start) or 0) > last:
                found.append((start, end))
                last = end
        return found


def compile_templates(templates: dict[str, str]) -> list[tuple[str, Template]]:
    """(label, automaton) for every wording of every template."""
    return [(label, Template(wording)) for label, markup in templates.items() for wording in markup.split("<<or>>")]


def phrase_places(padded: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers where a phrase stands; ``padded`` has one space before, between and after words."""
    at, counted, words = padded.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        words += padded.count(b" ", counted, at)
        yield words
        counted, at = at, padded.find(b" " + phrase + b" ", at + 1)


def license_notices(
    docs: DataFrame,
    templates: dict[str, str] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every document: its words, phrase places, labels of phrases and of templates, and a score.

    ``notices`` lists the template matches with their first and last word;
    ``score`` is the share of the words that phrases and notices cover. A null
    text or one without words has none of them, null places and score 0.
    """
    schema = (
        "doc_id {}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double,"
        " notices array<struct<label: string, first: long, last: long>>"
    )
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def scan(batches: Iterable) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        compiled = compile_templates(templates)
        named = {phrase.encode(): label for phrase, label in phrases.items()}
        types = to_arrow_schema(result)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = text_words(text.as_py() or "")
                padded = b" " + b" ".join(words) + b" "
                places = [(at, at + phrase.count(b" ") + 1, label) for phrase, label in named.items() for at in phrase_places(padded, phrase)]
                notices = [(label, a, b) for label, t in compiled for a, b in t.find(words, padded)]
                base = {label for _, _, label in places}
                covered = {k for a, b, _ in places for k in range(a, b)} | {k for _, a, b in notices for k in range(a, b)}
                rows.append(
                    (
                        len(words),
                        len(places),
                        min((p[0] for p in places), default=None),
                        max((p[0] for p in places), default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(base | {n[0] for n in notices})),
                        len(covered) / max(1, len(words)),
                        [{"label": n, "first": a, "last": b - 1} for n, a, b in notices],
                    )
                )
            columns = [pa.array([r[i] for r in rows], types.field(i + 1).type) for i in range(8)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=types.names)

    from pyspark.sql.types import StructType

    result = StructType.fromDDL(schema.format(docs.schema["doc_id"].dataType.simpleString()))
    return docs.mapInArrow(scan, result)
