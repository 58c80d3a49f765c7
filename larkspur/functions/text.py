"""Column expressions for text: words, month keys, escaping and value rendering.

All of these are built-in Catalyst expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of ASCII letters after lower-casing; every other
# character (digit, accent, apostrophe, hyphen, punctuation, space) separates.
WORD_PATTERN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(body: Column | str) -> Column:
    """Array of the words of a text; null text gives null, letter-less text an empty array."""
    return F.regexp_extract_all(F.lower(_col(body)), F.lit(WORD_PATTERN), 0)


def year_month(date_text: Column | str) -> Column:
    """First seven characters of a date kept as text; null when null or shorter."""
    d = _col(date_text)
    return F.when(F.char_length(d) >= 7, F.substring(d, 1, 7))


def html_escape(text: Column | str) -> Column:
    """Escape the five HTML-special characters of a text cell."""
    t = _col(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&#39;")):
        t = F.replace(t, F.lit(raw), F.lit(entity))
    return t


def is_utc(zone: str) -> bool:
    """Whether a session time zone name means UTC."""
    return zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT", "ETC/GMT", "+00:00", "UTC+0")


def utc_timestamp_text(ts: Column | str, session_tz: str) -> Column:
    """Render a timestamp as 'YYYY-MM-DD hh:mm:ss[.fraction]' in UTC.

    Spark's cast to string drops trailing zeros of the fraction and the point
    when the fraction is zero; shifting by the session zone makes the wall
    clock UTC whatever zone the session uses.
    """
    t = _col(ts)
    if not is_utc(session_tz):
        t = F.to_utc_timestamp(t, session_tz)
    return t.cast("string")


def value_text(col: Column | str, data_type: T.DataType, session_tz: str) -> Column:
    """A value as comparable text: integers in decimal, decimals as stored
    (with their scale), timestamps in UTC, strings unchanged."""
    c = _col(col)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.TimestampType):
        return utc_timestamp_text(c, session_tz)
    if isinstance(data_type, T.TimestampNTZType):
        return c.cast("string")
    return c.cast("string")
