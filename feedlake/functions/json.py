"""JSON checks and text forms as Column expressions.

Strict validity runs on the JVM: Spark's JSON reader ignores anything after
the first value (``{"a":1} x`` parses), so a text is taken as one JSON value
only when wrapping it as ``[t]`` gives a one-element array *and* ``[t,0]`` a
two-element one.  If ``[t]`` closed early inside ``t``, ``[t,0]`` would close at
the same place with the same single element, so both hold only for a single
complete value, surrounding white space allowed.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options that turn off what Spark accepts beyond the JSON standard.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # The reader's own limits would reject numbers of over 1,000 digits and strings of over 20 million characters.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

_JSON_WS_THEN_BRACE = r"^[ \t\n\r]*\{"


def is_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value (RFC 8259), else false.

    NaN, Infinity, single quotes, trailing commas, trailing text and raw
    control characters inside strings are rejected; duplicate object keys are
    allowed, as the RFC allows them.  Values nested deeper than the reader's
    limit of 1,000 levels are rejected too.
    """

    def elements(end: str) -> Column:
        return F.size(F.from_json(F.concat(F.lit("["), text, F.lit(end)), "array<string>", STRICT_JSON))

    return F.coalesce((elements("]") == 1) & (elements(",0]") == 2), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one strict JSON value and that value is an object."""
    return is_json_value(text) & F.coalesce(text.rlike(_JSON_WS_THEN_BRACE), F.lit(False))


# Control characters that Spark's JSON writer escapes as ``\u00XX`` with
# letters in the hex digits (the others get short escapes or digit-only codes).
_HEX_LETTER_CONTROLS = ("0B", "0E", "0F", "1A", "1B", "1C", "1D", "1E", "1F")


def lower_unicode_escapes(json_col: Column) -> Column:
    """Rewrite ``\\u00XX`` escapes with lower-case hex digits.

    Only escapes preceded by an even number of backslashes are rewritten, so an
    escaped backslash followed by the letters ``u00..`` is left alone.
    """
    fixed = json_col
    for code in _HEX_LETTER_CONTROLS:
        fixed = F.regexp_replace(
            fixed, r"(?<!\\)((?:\\\\)*)\\u00" + code, r"$1\\u00" + code.lower()
        )
    return F.when(F.instr(json_col, "\\u00") > 0, fixed).otherwise(json_col)


def json_text(col: Column, keep_nulls: bool = True) -> Column:
    """Compact JSON text of a struct or array column in its declared field order.

    With ``keep_nulls`` every declared key is written, null where the value is
    null.  Only quote, backslash and control characters are escaped (control
    characters as ``\\b \\f \\n \\r \\t`` or lower-case ``\\u00xx``); non-ASCII
    text and ``/`` are kept as they are.
    """
    options = {"ignoreNullFields": "false"} if keep_nulls else {"ignoreNullFields": "true"}
    return lower_unicode_escapes(F.to_json(col, options))


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


# Integers that Python would not write back as they were read.
_UNUSUAL_INTEGER = re.compile(r"-0(?![.0-9eE])|[0-9]{4000}")
_KEPT_INTEGER = re.compile("\"\ue000(-?[0-9]+)\ue000\"")


def _pretty_one(text):
    if text is None:
        return None
    # Such integers travel through the parser as marked strings.
    marked = _UNUSUAL_INTEGER.search(text) and "\ue000" not in text
    parse_int = (lambda digits: f"\ue000{digits}\ue000") if marked else None
    try:
        out = json.dumps(json.loads(text, parse_int=parse_int), ensure_ascii=False, indent=2)
    except (ValueError, RecursionError):
        return text
    if marked:
        out = _KEPT_INTEGER.sub(r"\1", out)
    # A decoded ``\udXXX`` escape without its pair cannot be written as UTF-8;
    # keep it escaped, which is the same JSON value.
    return _LONE_SURROGATE.sub(lambda m: "\\u%04x" % ord(m.group()), out)


@F.pandas_udf(T.StringType())
def _pretty_json(texts: pd.Series) -> pd.Series:
    # Republished messages repeat many times; format each distinct text once
    # per batch.
    formatted: dict[str, str] = {}
    out = []
    for t in texts:
        if not isinstance(t, str):
            out.append(None)
            continue
        if t not in formatted:
            formatted[t] = _pretty_one(t)
        out.append(formatted[t])
    return pd.Series(out, index=texts.index, dtype=object)


def json_pretty(text: Column) -> Column:
    """Re-indent a JSON text by two spaces, keeping member order and non-ASCII.

    Text that is not one JSON value comes back unchanged.  NaN and Infinity are
    accepted.  This is the one formatting step with no built-in equivalent
    (Spark's ``pretty`` writer prints ``"a" : 1`` and keeps arrays on one
    line), so it runs as an Arrow-batched pandas UDF.
    """
    return _pretty_json(text)
