"""The fields that JSON texts hold: where each value stands and of what type it is.

Nesting has no fixed depth and the way a number is written matters, which Spark's own
JSON functions do not keep, so texts are read in Arrow batches.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# The step from an array to its elements.
ELEMENT = "[]"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
_FIELDS = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())]))


def json_fields(text: str) -> list[tuple[tuple[str, ...], str]]:
    """The distinct (path, type) of all values in a JSON text, in order.

    A number is an integer if it is written without fraction and exponent.  Of a
    repeated key the last value counts.  A half surrogate pair in a key becomes ``?``.
    """
    # Only the type of a number counts, so its digits are not read.
    value = json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
    found, level = set(), {(): [value]}
    while level:
        below = defaultdict(list)
        for path, values in level.items():
            found.update((path, _TYPES[type(v)]) for v in values)
            for v in values:
                if isinstance(v, dict):
                    for key, inner in v.items():
                        below[*path, key.encode("utf-8", "replace").decode()].append(inner)
                elif v and isinstance(v, list):
                    below[*path, ELEMENT].extend(v)
        level = below
    return sorted(found)


def with_json_fields(df: DataFrame, text: str) -> DataFrame:
    """Replace the column ``text``, which holds valid JSON, by ``fields``: array<struct<path, type>>."""
    kept = [c for c in df.columns if c != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"path": path, "type": kind} for path, kind in json_fields(t.as_py())] for t in batch.column(text)
            ]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _FIELDS)], names=[*kept, "fields"])

    types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept)
    return df.select(*kept, text).mapInArrow(read, f"{types}, fields array<struct<path: array<string>, type: string>>")
