"""Personal data in documents: fixed patterns, and a conditional random field for other spellings.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers as they are usually written.  A linear-chain conditional random field
over word-shape features finds spellings that the patterns miss, such as
``(212) 555-0142`` or ``jane @ mail.example.com``.  It is trained from a small
labelled table, decoded by Viterbi in numpy batches, and adds spans that do not
touch those of the patterns.  A span must hold a digit or an @, so the chain
runs over the stretches of words around those, which grow while a span may go on
beyond them; all of a text is searched.

Null and empty texts hold nothing.  Repeated rows are searched each.  Time and memory
grow with the length of a text, whatever runs of digits or characters it holds.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# The same addresses, found without trying every start within a long run of characters:
# an e-mail address from its @ to both sides, an IP address from the first digit of a run.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_NOT_DIGITS = re.compile(r"[^0-9]")
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_")
_MARKED = re.compile("[0-9@]+")
# Characters of text on both sides of a digit or @ that the chain sees at least.
_CONTEXT = 32
# Tokens at a cut whose labels may depend on what follows it.
_EDGE = 3
# Characters that the chain labels at once, unless one stretch has more.
_BATCH_CHARS = 200_000
_REST_OF_WORD = re.compile(r"\S*")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in match.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = _NOT_DIGITS.sub("", match)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and luhn(digits)


def _plausible(kind: str, match: str) -> bool:
    """Whether a span found by its shape can be of its kind at all."""
    digits = _NOT_DIGITS.sub("", match)
    if kind == "email":
        return "@" in match and "." in match
    if kind == "ip":
        return len(re.findall("[0-9]+", match)) == 4
    return 7 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Ranges that the e-mail pattern matches."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Ranges that the kind's pattern matches, in time that grows with the text alone."""
    if kind == "email":
        return _addresses(text)
    return (m.span() for m in (_IP if kind == "ip" else PATTERNS[kind]).finditer(text))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind."""
    found = (Span(kind, a, b) for kind in PATTERNS for a, b in _matches(kind, text) if _valid(kind, text[a:b]))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


# --- the labelled table

# Written forms of each kind, d standing for a digit; made up, with reserved names and numbers.
_FORMS = {
    "phone": ["(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd.ddd.dddd", "+d (ddd) ddd-dddd", "+dd ddd ddd dddd", "(0dd) dddd dddd"],
    "email": ["{w}@{w}.example.com", "{w}.{w}@{w}.example.org", "{w} @ {w}.example.com", "{w}dd @ {w}.example.net"],
    "ip": ["ddd.ddd.dd.dd", "dd.dd.ddd.d", "dd . ddd . dd . ddd"],
    "card": ["dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddddddddddddddd"],
    # Digits that are not personal data.
    "": ["dddd", "d.d", "dd-dd-dddd", "d,ddd.dd", "dd:dd", "version d.d.d", "page dd of ddd", "dddd-dddd", "{w}dd", "dd%",
         '"dd{w}dddd{w}ddd{w}d"', "{w} = ddddd", "section d.dd", "@{w}", "ddddddd", "d d d d", "ddd dd dddd", "{w} @ dd"],
}


def labelled_examples(rows: int = 600) -> list[tuple[str, list[Span]]]:
    """A small labelled table: texts of random words around one written form each."""
    rng = np.random.default_rng(23)

    def word() -> str:
        return "".join(rng.choice(list("abcdefghijklmnoprstuvwz"), rng.integers(2, 9)))

    def fill(form: str) -> str:
        form = re.sub(r"\{w\}", lambda _: word().upper(), form)
        form = re.sub("d", lambda _: str(rng.integers(0, 10)), form)
        return re.sub("[A-Z]+", lambda m: m.group().lower(), form)

    forms = [(kind, form) for kind, all_forms in _FORMS.items() for form in all_forms]
    found = []
    for i in range(rows):
        kind, form = forms[i % len(forms)]
        # Letters of a form are words only in braces; those of plain ones are kept apart from d.
        value = fill(form) if kind or "{w}" in form else re.sub(r"(?<![a-z])d+(?![a-z])", lambda m: fill(m.group()), form)
        before = " ".join(word() for _ in range(rng.integers(0, 3))) + rng.choice([" ", ": ", ". ", ", "])
        after = rng.choice(["", ".", ",", " "]) + " " + " ".join(word() for _ in range(rng.integers(0, 3)))
        spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
        found.append((before + value + after, spans))
    return found


# --- the chain

# O, then begin and inside of each kind.
_LABELS = 1 + 2 * len(KINDS)
_FEATURE_BITS = 12


def _shape(token: str) -> str:
    if token[0].isdigit():
        return "9" * min(len(token), 5)
    return ("a" if token.islower() else "A") if token[0].isalpha() else token


def shape_features(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Character ranges of a text's tokens, and hashed features of the shapes around each."""
    found = list(_TOKEN.finditer(text))
    shapes = ["", "", *(_shape(m.group()) for m in found), "", ""]
    gaps = [False, *(a.end() != b.start() for a, b in zip(found, found[1:], strict=False)), False]

    def features() -> Iterator[str]:
        for i in range(len(found)):
            a, b, c, d, e = shapes[i : i + 5]
            left, right = gaps[i], gaps[i + 1]
            yield from (
                f"0{c}", f"1{b}{left}", f"2{d}{right}", f"3{b}|{c}|{left}", f"4{c}|{d}|{right}", f"5{a}|{b}|{c}",
                f"6{c}|{d}|{e}", f"7{b}|{c}|{d}|{left}{right}",
            )

    size = 1 << _FEATURE_BITS
    values = (int.from_bytes(hashlib.blake2b(f.encode(), digest_size=4).digest()) % size for f in features())
    return [m.span() for m in found], np.fromiter(values, np.int64).reshape(-1, 8)


def token_labels(ranges: list[tuple[int, int]], spans: Iterable[Span]) -> list[int]:
    labels = [0] * len(ranges)
    for span in spans:
        inside = [i for i, (a, b) in enumerate(ranges) if a < span.end and b > span.start]
        for i in inside:
            labels[i] = 2 * KINDS.index(span.kind) + (1 if i == inside[0] else 2)
    return labels


def _allowed() -> np.ndarray:
    """Inside follows only begin or inside of its kind."""
    moves = np.zeros((_LABELS, _LABELS))
    for kind in range(len(KINDS)):
        moves[:, 2 * kind + 2] = -1e4
        moves[[2 * kind + 1, 2 * kind + 2], 2 * kind + 2] = 0
    return moves


class Chain(NamedTuple):
    """Weights of a feature for each label, and of a label after another."""

    emit: np.ndarray
    move: np.ndarray


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(s) for s in sequences])
    out = np.zeros((len(sequences), max(1, lengths.max(initial=0)), *sequences[0].shape[1:]), np.int64)
    for row, s in zip(out, sequences, strict=True):
        row[: len(s)] = s
    return out, lengths


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_chain(examples: list[tuple[str, list[Span]]], steps: int = 60, rate: float = 0.3) -> Chain:
    """Maximise the conditional likelihood with Adam, by forward-backward on all examples at once."""
    read = [shape_features(text) for text, _ in examples]
    x, lengths = _padded([f for _, f in read])
    y, _ = _padded([np.array(token_labels(r, s)) for (r, _), (_, s) in zip(read, examples, strict=True)])
    n, longest = y.shape
    real = np.arange(longest) < lengths[:, None]
    truth = np.eye(_LABELS)[y] * real[..., None]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    weights = [np.zeros((1 << _FEATURE_BITS, _LABELS)), np.zeros((_LABELS, _LABELS))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        move = weights[1] + _allowed()
        scores = weights[0][x].sum(axis=2)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(
                real[:, t, None], _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t], ahead[:, t - 1]
            )
        for t in range(longest - 2, -1, -1):
            after = _log_sum(move + (scores[:, t + 1] + back[:, t + 1])[:, None], 2)
            back[:, t] = np.where(real[:, t + 1, None], after, 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        double = ahead[:, :-1, :, None] + move + (scores + back)[:, 1:, None] - total[:, None, None, None]
        expected = (np.exp(np.minimum(double, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        emit = np.zeros_like(weights[0])
        np.add.at(emit, x.reshape(-1), np.repeat((truth - single).reshape(-1, _LABELS), x.shape[2], axis=0))
        for w, g, (m, v) in zip(weights, (emit, pairs - expected), moments, strict=True):
            g = g / n - 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Chain(weights[0], weights[1] + _allowed())


def viterbi(chain: Chain, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """The most likely labels of each sequence of features."""
    x, lengths = _padded(sequences)
    scores = sum(chain.emit[x[:, :, feature]] for feature in range(x.shape[2]))
    n, longest = scores.shape[:2]
    best, came = scores[:, 0], np.zeros((n, longest, _LABELS), np.int64)
    # Past its end a sequence stays on its best labels.
    stay = np.arange(_LABELS)
    for t in range(1, longest):
        options = best[:, :, None] + chain.move
        going = (t < lengths)[:, None]
        came[:, t] = np.where(going, options.argmax(axis=1), stay)
        best = np.where(going, options.max(axis=1) + scores[:, t], best)
    labels = np.zeros((n, longest), np.int64)
    labels[:, -1] = best.argmax(axis=1)
    for t in range(longest - 1, 0, -1):
        labels[:, t - 1] = came[np.arange(n), t, labels[:, t]]
    return [row[:k] for row, k in zip(labels, lengths, strict=True)]


def _word_start(text: str, at: int) -> int:
    while at > 0 and not text[at - 1].isspace():
        at -= 1
    return max(at, 0)


def _word_end(text: str, at: int) -> int:
    return _REST_OF_WORD.match(text, at).end()


def stretches(text: str) -> list[tuple[int, int]]:
    """Ranges of whole words around those with a digit or an @; near ones are joined."""
    found: list[list[int]] = []
    for m in _MARKED.finditer(text):
        low, high = max(0, m.start() - _CONTEXT), m.end() + _CONTEXT
        if not found or low > found[-1][1]:
            found.append([_word_start(text, low), 0])
        if high > found[-1][1]:
            found[-1][1] = _word_end(text, high)
    return [(a, b) for a, b in found]


def _alike(pending: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Batches of ranges of similar length, which hold a bounded number of characters with their padding."""
    batch: list[tuple[int, int, int]] = []
    for item in sorted(pending, key=lambda p: p[2] - p[1]):
        if len(batch) == 256 or (len(batch) + 1) * (item[2] - item[1]) > _BATCH_CHARS:
            yield batch
            batch = []
        batch.append(item)
    yield batch


def chain_spans(chain: Chain, texts: list[str]) -> list[list[Span]]:
    """Spans that the chain finds in each text."""
    spans: list[list[Span]] = [[] for _ in texts]
    pending = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
    while pending:
        wider = []
        for batch in filter(None, _alike(pending)):
            read = [shape_features(texts[i][base:end]) for i, base, end in batch]
            for (i, base, end), (ranges, _), labels in zip(batch, read, viterbi(chain, [f for _, f in read]), strict=True):
                text, size = texts[i], end - base
                before, after = base > 0 and labels[:_EDGE].any(), end < len(text) and labels[-_EDGE:].any()
                if before or after:
                    wider.append((i, _word_start(text, base - size) if before else base, _word_end(text, end + size) if after else end))
                    continue
                for at in np.flatnonzero(labels % 2):
                    last = at
                    while last + 1 < len(labels) and labels[last + 1] == labels[at] + 1:
                        last += 1
                    a, b = base + ranges[at][0], base + ranges[last][1]
                    if _plausible(kind := KINDS[labels[at] // 2], text[a:b]):
                        spans[i].append(Span(kind, a, b))
        pending = wider
    return [_apart(found) for found in spans]


def _apart(spans: list[Span]) -> list[Span]:
    """The spans without those that overlap an earlier or longer one: stretches that grew may share some."""
    found: list[Span] = []
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if not found or span.start >= found[-1].end:
            found.append(span)
    return found


def find_spans(texts: list[str], chain: Chain) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text the spans of the patterns, and those with what the chain adds."""
    base = [pattern_spans(text) for text in texts]
    every = []
    for known, added in zip(base, chain_spans(chain, texts), strict=True):
        starts, ends = [s.start for s in known], [0, *accumulate((s.end for s in known), max)]
        # Of the known spans that start before this one ends, none reaches into it.
        new = [s for s in added if ends[bisect_left(starts, s.end)] <= s.start]
        every.append(sorted(known + new, key=_order))
    return base, every


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


_COUNTS = [f"n_{kind}" for kind in KINDS]
FOUND = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_sha256 string, spans string"


def trained_chain() -> Chain:
    return train_chain(labelled_examples())


def personal_data(documents: DataFrame, chain: Chain | None = None) -> DataFrame:
    """Per document row: matches of each pattern, a digest of their spans, and all spans.

    Spans are kind:start:end in characters, the end exclusive, by start and
    kind; ``base_sha256`` covers the patterns' spans alone.
    """
    chain = chain or trained_chain()

    def run(batches):
        for batch in batches:
            base, every = find_spans(_texts(batch.column("text")), chain)
            counts = [pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(digests, pa.string()),
                 pa.array([_joined(s) for s in every], pa.string())],
                ["doc_id", *_COUNTS, "base_sha256", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping ones, replaced by its kind in brackets."""
    parts, at = [], 0
    for span in spans:
        if span.start >= at:
            parts += [text[at : span.start], f"[{span.kind}]"]
        at = max(at, span.end)
    return "".join(parts) + text[at:]


def redact_documents(documents: DataFrame, chain: Chain | None = None) -> DataFrame:
    """The documents with personal data replaced in ``text`` and ``n_chars`` brought up to date.

    Null texts stay null.  Other columns are kept as they are.
    """
    chain = chain or trained_chain()
    columns = documents.columns

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            _, spans = find_spans([t or "" for t in texts], chain)
            clean = [None if t is None else redact(t, s) for t, s in zip(texts, spans, strict=True)]
            yield batch.set_column(columns.index("text"), batch.schema.field("text"), pa.array(clean, batch.schema.field("text").type))

    redacted = documents.mapInArrow(run, documents.schema)
    if "n_chars" not in columns:
        return redacted
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", n_chars)
