"""Column expressions that render one listed event as a digest message.

A digest message is a compact JSON object ``{"timestamp": T, "summary": S}``:

* ``T`` is the event's ``date_event`` text as given;
* ``S`` joins the event's UTC date and its label ``<title> (<first coin>)`` by
  space, em dash, space, skipping whichever part is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.json import lower_unicode_escapes

# Separator between date and label in a summary: space, EM DASH (U+2014), space.
SUMMARY_SEPARATOR = " — "

# Unix times from the year 1 to the year 9999.
UNIX_SECONDS = (-62_135_596_800, 253_402_300_799)

# ISO-8601 date or date-time: yyyy-MM-dd, optionally followed by
# Thh:mm[:ss[.fraction]] and a zone Z or +hh:mm / -hh:mm.
_ISO_DATE_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(T(\d{2}:\d{2})(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)


_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z"


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 date or date-time to a timestamp; null when unreadable.

    A missing zone means the session time zone (UTC in feedlake jobs), a date
    alone means its midnight.  Anything else ('soon', '', month 13,
    'Q3 2025', '2025', '2025-3-4') gives null instead of an error: the pattern
    admits only ISO forms, and Spark's cast then checks the calendar.
    """
    with_seconds = F.regexp_replace(text, _NO_SECONDS, "$1:00$2")
    return F.when(text.rlike(_ISO_DATE_TIME), with_seconds.try_cast("timestamp"))


def event_date(date_event: Column) -> Column:
    """The event's date as ``yyyy-MM-dd`` in the session time zone (UTC in feedlake
    jobs); null when ``date_event`` is missing or unreadable."""
    return F.date_format(iso_instant(date_event), "yyyy-MM-dd")


def first_coin_symbol(coins: Column) -> Column:
    """Symbol of the first coin; null for a null or empty list."""
    return F.get(coins, 0).getField("symbol")


def event_label(title: Column, symbol: Column) -> Column:
    """``<title> (<symbol>)``; null when either part is null."""
    return F.concat(title, F.lit(" ("), symbol, F.lit(")"))


def article_label(title: Column, tags: Column) -> Column:
    """``<title> (<first tag>)``, the title alone without a first tag; null without a title.

    Tags are separated by ``|``."""
    tag = F.substring_index(tags, "|", 1)
    return F.when(tag != "", event_label(title, tag)).otherwise(title)


def utc_text(seconds: Column) -> Column:
    """Unix seconds as text like 2025-03-10T11:05:00Z (in feedlake jobs, whose sessions
    use UTC); null outside the years 1 to 9999."""
    known = F.when(seconds.between(*UNIX_SECONDS), seconds)
    return F.date_format(F.timestamp_seconds(known), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def event_summary(date: Column, label: Column) -> Column:
    """Date and label joined by the separator, nulls skipped, '' if both null."""
    return F.concat_ws(SUMMARY_SEPARATOR, date, label)


def digest_message(timestamp: Column, summary: Column) -> Column:
    """Compact JSON ``{"timestamp":..,"summary":..}``; a null field is omitted."""
    return lower_unicode_escapes(
        F.to_json(
            F.struct(timestamp.alias("timestamp"), summary.alias("summary")),
            {"ignoreNullFields": "true"},
        )
    )
