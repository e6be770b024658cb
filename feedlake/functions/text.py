"""Text functions: UTF-8 decoding, HTML escaping, command and error matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake import feeds


def utf8_valid(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8 (no stray, overlong or truncated
    sequences, no surrogates).  An empty value is valid."""
    return F.is_valid_utf8(value.cast("string"))


def utf8_text(value: Column) -> Column:
    """Decoded text of UTF-8 bytes, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, as attachments are sent."""
    return F.encode(text, "UTF-8")


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` as ``&amp; &lt; &gt; &quot; &#x27;``, ampersand first,
    so each original character is replaced exactly once."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&#x27;"))


def is_start_command(text: Column, bot_username: str = feeds.BOT_USERNAME) -> Column:
    """True for ``/start`` or ``/start@<bot>`` after leading white space, followed
    by the end of the text or white space.  Case-sensitive: ``/START``,
    ``/startx`` and ``start`` are not commands."""
    pattern = r"^\s*/start(@" + bot_username + r")?(\s|$)"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def is_permanent_failure(error: Column, markers=feeds.PERMANENT_FAILURE_MARKERS) -> Column:
    """True when a delivery error names a chat that is gone for good.

    Matching is case-sensitive, as the chat service words these errors; a null
    error is transient.
    """
    cond = F.lit(False)
    for marker in markers:
        cond = cond | F.coalesce(error.contains(marker), F.lit(False))
    return cond
