"""Subscriber id coercion from stored JSON documents, on the JVM via VARIANT.

A subscriber document is a JSON list of chat ids or an object whose
``subscribers`` member is such a list.  Elements are coerced one by one:

* a JSON integer is an id;
* a number with zero fraction is an id (``1.0`` gives 1);
* a string holding a decimal integer after trimming white space is an id
  (``" 12 "`` gives 12);
* fractions, booleans, null, other strings and nested values are skipped,
  while the other elements are kept.

Anything else (invalid or truncated JSON, ``""``, a missing document, another
member, a non-list ``subscribers``) gives no ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.json import STRICT_JSON, is_json_object, is_json_value

_DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def document_elements(content: Column) -> Column:
    """The list of candidate id elements of one document, as ``array<variant>``;
    an empty array when the document holds no list."""
    # Typing elements one by one keeps the document's size free of VARIANT's limit.
    listed = F.from_json(content, "array<variant>", STRICT_JSON)
    member = F.from_json(content, "struct<subscribers: array<variant>>", STRICT_JSON)["subscribers"]
    found = F.when(is_json_value(content), F.when(is_json_object(content), member).otherwise(listed))
    return F.coalesce(found, F.array().cast("array<variant>"))


def element_id(v: Column) -> Column:
    """Coerce one JSON element to a subscriber id, or null when it is not one."""
    kind = _variant_type(v)
    is_int = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    is_decimal = kind.startswith("DECIMAL")
    is_double = kind.isin("DOUBLE", "FLOAT")
    dec = F.try_variant_get(v, "$", "decimal(38,18)")
    dbl = F.try_variant_get(v, "$", "double")
    text = F.regexp_replace(F.try_variant_get(v, "$", "string"), _EDGE_WHITESPACE, "")
    return (
        F.when(is_int, F.try_variant_get(v, "$", "bigint"))
        .when(is_decimal & (dec == F.floor(dec)), dec.try_cast("bigint"))
        .when(is_double & (dbl == F.floor(dbl)), dbl.try_cast("bigint"))
        .when((kind == "STRING") & text.rlike(_DECIMAL_INTEGER), text.try_cast("bigint"))
    )


def document_ids(content: Column) -> Column:
    """All ids of one document, in document order, repeats kept."""
    ids = F.transform(document_elements(content), element_id)
    return F.filter(ids, lambda x: x.isNotNull())
