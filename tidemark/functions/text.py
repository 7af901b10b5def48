"""Column expressions for checking and parsing the text fields of posted events.

Producers send JSON, so several checks follow JavaScript/JSON rules rather than
Spark's: string lengths are counted in UTF-16 code units, a schema version is a
number only when its JSON literal is a number, and times must be ISO-8601 with
an explicit zone.  All helpers are native expressions that never raise, so a
bad row cannot fail a batch under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A version-4 UUID: 8-4-4-4-12 hex digits, version nibble 4, variant 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"

# A JSON number literal (RFC 8259 grammar).
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An ISO-8601 date-time with seconds, optional fraction and a Z or numeric offset.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null or the empty string (no trimming)."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``String.length`` counts."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / F.lit(2)).cast("long")


def is_json_number(c) -> Column:
    """True when the text is a JSON number literal (``2``, ``2.0``; not ``"2"``)."""
    c = _col(c)
    return F.coalesce(c.rlike(JSON_NUMBER_PATTERN), F.lit(False))


def json_number_as_int(c) -> Column:
    """The integer value of a JSON number literal (``2.0`` gives 2), or null."""
    c = _col(c)
    return F.when(is_json_number(c), c.try_cast("double").try_cast("int"))


def parse_instant(c) -> Column:
    """Parse ISO-8601 text with a Z or numeric offset into a timestamp, else null."""
    c = _col(c)
    return F.when(F.coalesce(c.rlike(ISO_INSTANT_PATTERN), F.lit(False)),
                  F.try_to_timestamp(c)).otherwise(F.lit(None).cast("timestamp"))


def is_uuid_v4(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(UUID_V4_PATTERN), F.lit(False))


def contains_any_word(c, words) -> Column:
    """True when the text contains any of ``words``, ignoring letter case; null is false."""
    pattern = "(?i)(" + "|".join(words) + ")"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
