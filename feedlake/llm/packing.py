"""Packing token sequences into fixed training windows, with a bounded number open.

Every partition tokenizes its documents in order and keeps at most
``open_windows`` unfinished windows.  A document, or what is left of it after
whole windows are cut off, goes into the open window it fills best.  When it
fits none, the fullest window takes the document's head and is emitted; a gap
under ``MIN_PIECE`` tokens is padded instead, as a shorter fragment is of no use
in training.  Windows still open at the end of a partition are merged with those
of neighbouring partitions; the last tokens of a merge are cut into windows of
power-of-two lengths, which need no padding.

Null texts count as empty: an empty document is its end token.  Repeated rows
are packed each, and so are rows without a doc_id.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from string import ascii_uppercase, punctuation
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import stored
from feedlake.llm.worker_state import kept_in_process

WINDOW = 4096
OPEN_WINDOWS = 64
MIN_PIECE = 16
END_TOKEN = 2
# Partitions whose open windows are merged in one task.
_MERGED_PARTITIONS = 16
_CACHED_WORDS = 400_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
    ("merge", pa.int64()),
])


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    The vocabulary's tokens never cross white space, so a text's ids are those
    of its words in a row, and known words are looked up instead of encoded.
    Where the tokenizer ignores case and parts letters from punctuation, which
    is tried out first, a new word needs encoding only if its stem is new.  Words
    not met for a whole generation of ``_CACHED_WORDS`` new ones are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.recent: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ignores_case = self._ids(ascii_uppercase) == self._ids(ascii_uppercase.lower()) and all(
            self._ids(f"{a}b") == self._ids(f"{a.lower()}b") for a in ascii_uppercase
        )
        self.parted = "".join(
            p for p in punctuation if all(self._ids(a + p) == self._ids(a) + self._ids(p) for a in "az09")
        ).encode()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: bytes) -> bytes:
        if len(self.recent) > _CACHED_WORDS:
            self.recent, self.older = {b"": b""}, self.recent
        found = text.split()
        ids = list(map(self.recent.get, found))
        if None in ids:
            self._look_up({w for w, i in zip(found, ids, strict=True) if i is None})
            ids = map(self.recent.get, found)
        return b"".join(ids)

    def _parts(self, word: bytes) -> tuple[bytes, bytes]:
        """A word's stem and the punctuation after it.

        A word that holds one of the vocabulary's added tokens, in any case, is left as it is.
        """
        small = word.lower()
        if any(token in small for token in self.added):
            return word, b""
        word = small if self.ignores_case else word
        stem = word.rstrip(self.parted)
        return (stem, word[len(stem) :]) if stem[-1:].isalnum() else (word, b"")

    def _look_up(self, missing: set[bytes]) -> None:
        """Bring words into ``recent``, from the generation before it or the tokenizer."""
        recent, older = self.recent, self.older
        parts = {}
        for word in missing:
            if word in older:
                recent[word] = older[word]
            else:
                parts[word] = self._parts(word)
        new = []
        for part in {p for pair in parts.values() for p in pair if p not in recent}:
            if part in older:
                recent[part] = older[part]
            else:
                new.append(part)
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        recent.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded, strict=True))
        recent.update((word, recent[stem] + recent[rest]) for word, (stem, rest) in parts.items())


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * tokens]), self._replace(
            start=self.start + tokens, ids=self.ids[4 * tokens :]
        )


class Packer:
    """The open windows of one partition, by their free tokens."""

    def __init__(self, window: int, open_windows: int):
        self.window, self.limit = window, open_windows
        self.open: list[tuple[int, list[Piece]]] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the windows this finishes."""
        while piece.length >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        while piece.length:
            fitting = [(free, i) for i, (free, _) in enumerate(self.open) if free >= piece.length]
            if fitting:
                free, pieces = self.open.pop(min(fitting)[1])
            elif len(self.open) < self.limit:
                free, pieces = self.window, []
            else:
                free, pieces = self.open.pop(min((free, i) for i, (free, _) in enumerate(self.open))[1])
                if free >= MIN_PIECE:
                    head, piece = piece.cut(free)
                    pieces.append(head)
                yield pieces
                continue
            pieces.append(piece)
            if free == piece.length:
                yield pieces
            else:
                self.open.append((free - piece.length, pieces))
            return


def _rows(windows: list[tuple[int, list[Piece]]], merge: int | None = None) -> pa.RecordBatch:
    """Rows of the pieces of numbered windows; with their ids when they are yet to be merged."""
    columns: list[list] = [[] for _ in _SCHEMA]
    for number, pieces in windows:
        offset = 0
        for p in pieces:
            row = (p.doc_id, p.start, p.length, crc32(p.ids), p.doc_tokens, number, offset,
                   None if merge is None else p.ids, merge)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += p.length
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _SCHEMA, strict=True)], schema=_SCHEMA
    )


def merged_windows(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Fill windows with the pieces in a row; the rest goes into power-of-two lengths."""
    left = sum(p.length for p in pieces)
    current: list[Piece] = []
    size = free = 0
    for piece in pieces:
        while piece.length:
            if not free:
                size = free = window if left >= window else 1 << (left.bit_length() - 1)
            head, piece = piece.cut(min(free, piece.length))
            current.append(head)
            free -= head.length
            if not free:
                yield current
                current, left = [], left - size


def pack(documents: DataFrame, tokenizer_path: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS,
         end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which window.

    ``tokenizer_path`` is a tokenizers JSON file whose pre-tokenizer splits at
    white space; it is read here and travels with the tasks.  ``window`` is a
    power of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_token], "<u4").tobytes()

    def fill(batches):
        encoder = kept_in_process(f"encoder {crc32(tokenizer_json.encode())}", lambda: Encoder(tokenizer_json))
        packer = Packer(window, open_windows)
        partition = TaskContext.get().partitionId()
        number = partition << 32
        for batch in batches:
            done = []
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = encoder.encode(text.as_py()) + end
                for pieces in packer.add(Piece(doc_id, 0, ids, len(ids) // 4)):
                    done.append((number, pieces))
                    number += 2
            yield _rows(done)
        yield _rows([(0, pieces) for _, pieces in packer.open], merge=partition // _MERGED_PARTITIONS)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist()
        pieces = sorted((Piece(**r) for r in rows), key=lambda p: (p.doc_id is None, p.doc_id, p.start, p.ids))
        # Odd numbers, so they differ from those of windows finished earlier.
        first = (table["merge"][0].as_py() << 32) + 1
        windows = [(first + 2 * i, w) for i, w in enumerate(merged_windows(pieces, window))]
        return pa.Table.from_batches([_rows(windows)]).select(_SCHEMA.names[:7])

    placed = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(fill, PIECES + ", ids binary, merge long")
    )
    finished = placed.where("merge is null").drop("ids", "merge")
    return finished.unionByName(placed.where("merge is not null").groupBy("merge").applyInArrow(merge, PIECES))
