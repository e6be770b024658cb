"""License notices in documents: exact phrases, and short notices with a few edits.

A text is reduced to its words, in lower case and joined by single spaces.
Exact phrases are looked up in that.  For a notice that may differ by up to k
edits, one of k + 1 pieces of it must occur unchanged; an automaton finds all
pieces of all notices in one pass, and only around them the notice is matched
with bounded errors, which verifies the edits and gives the span.

Words are runs of digits, letters and non-ASCII characters.  Null and empty
texts have no words and no labels.  Repeated rows are scanned each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.worker_state import kept_in_process

# Phrases whose words must stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Short notices found with up to MAX_EDITS characters inserted, deleted or replaced.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
MAX_EDITS = 3
_FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, notices array<struct<label:string,start:long,words:long,edits:long>>"
)
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("notices", pa.list_(pa.struct([
        ("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("edits", pa.int64())
    ]))),
])


def _word_bytes() -> bytes:
    """Translation of bytes: A-Z to a-z, and everything outside words to a space."""
    table = np.full(256, 32, np.uint8)
    keep = np.r_[48:58, 97:123, 128:256]
    table[keep] = keep
    table[65:91] = np.arange(97, 123)
    return table.tobytes()


WORD_BYTES = _word_bytes()


class Notice(NamedTuple):
    text: str
    label: str
    edits: int

    def pieces(self) -> list[tuple[int, str]]:
        """``edits`` + 1 pieces of the notice with their places; an altered notice keeps one."""
        cuts = np.linspace(0, len(self.text), self.edits + 2).astype(int)
        return [(int(a), self.text[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Found(NamedTuple):
    label: str
    start: int  # word
    words: int
    edits: int


class NoticeSearch:
    """Automaton over the pieces of all notices, and their bounded-error patterns."""

    def __init__(self, notices: dict[str, str], max_edits: int):
        import ahocorasick

        self.notices = [Notice(t, label, min(max_edits, len(t) // 8)) for t, label in notices.items()]
        self.patterns = [
            regex.compile(rf"(?b)(?:\b{regex.escape(n.text, special_only=True)}\b){{e<={n.edits}}}") for n in self.notices
        ]
        at: dict[str, list] = {}
        for i, notice in enumerate(self.notices):
            for place, piece in notice.pieces():
                at.setdefault(piece, []).append((i, place))
        self.automaton = ahocorasick.Automaton()
        for piece, places in at.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def regions(self, text: str) -> Iterator[tuple[int, int, int]]:
        """(notice, start, end) of the text around each piece; overlapping ones are joined."""
        last: dict[int, list[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for i, place in places:
                notice = self.notices[i]
                low = max(0, end + 1 - length - place - notice.edits - 1)
                high = low + len(notice.text) + 2 * notice.edits + 2
                if i in last and low <= last[i][1]:
                    last[i][1] = max(last[i][1], high)
                    continue
                if i in last:
                    yield (i, *last[i])
                last[i] = [low, high]
        for i, (low, high) in last.items():
            yield i, low, high

    def matches(self, i: int, text: str, low: int, high: int) -> Iterator[regex.Match]:
        """All matches of a notice in a region: the closest one, then those before and after it."""
        left = [(low, high)]
        while left:
            low, high = left.pop()
            if match := self.patterns[i].search(text, low, high):
                yield match
                left += [(low, match.start()), (match.end(), high)]

    def find(self, text: str) -> list[Found]:
        """All notices of a text of single-spaced words."""
        found = []
        for i, low, high in self.regions(text):
            for match in self.matches(i, text, low, min(high, len(text))):
                inner = match.group().strip()
                start = text.count(" ", 0, match.start() + match.group().find(inner))
                found.append(Found(self.notices[i].label, start, inner.count(" ") + 1, sum(match.fuzzy_counts)))
        return sorted(found, key=lambda f: (f.start, f.label))


def phrase_starts(text: bytes, phrase: str) -> list[int]:
    """Words at which a phrase starts in a text of words with a space around each."""
    found, wanted, at, word, counted = [], f" {phrase} ".encode(), -1, 0, 0
    while (at := text.find(wanted, at + 1)) >= 0:
        word += text.count(b" ", counted, at)
        counted = at
        found.append(word)
    return found


def scan_text(text: bytes, phrases: dict[str, str], search: NoticeSearch) -> tuple:
    words = text.translate(WORD_BYTES).split()
    joined = b" ".join(words)
    spaced = b" " + joined + b" "
    starts = {label: phrase_starts(spaced, phrase) for phrase, label in phrases.items()}
    places = [s for found in starts.values() for s in found]
    base = {label for label, found in starts.items() if found}
    notices = search.find(joined.decode())
    # Confidence: certain for an exact phrase, less by the edits of the closest notice.
    score = 1.0 if base else max((1 - 0.15 * n.edits - 0.05 for n in notices), default=0.0)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
        ",".join(sorted(base | {n.label for n in notices})), score, [n._asdict() for n in notices],
    )


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  max_edits: int = MAX_EDITS) -> DataFrame:
    """Per document row: words, places of exact phrases, labels, a score from 0 to 1, and the notices.

    ``first_word`` and ``last_word`` are the first and last word at which an
    exact phrase starts.  Notices carry label, first word, length and edits.
    """

    def run(batches):
        key = f"notices {max_edits} {sorted(notices.items())}"
        search = kept_in_process(key, lambda: NoticeSearch(notices, max_edits))
        for batch in batches:
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            columns = zip(*(scan_text(t.as_py(), phrases, search) for t in texts), strict=True)
            columns = list(columns) or [[]] * (len(_SCHEMA) - 1)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(_SCHEMA)[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], schema=_SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _FOUND)
