"""Idempotency keys: the event type and percent-encoded parts joined by ``:``.

Parts are encoded the way ``encodeURIComponent`` does it (UTF-8 bytes,
upper-case hex, ``A-Z a-z 0-9 - _ . ! ~ * ' ( )`` kept), so a ``:`` inside a
part can never be confused with the separator.  Spark's ``url_encode`` uses form
encoding, which differs only in ``+`` for space and in five kept characters,
and those are mapped back here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_KEY_LENGTH = 160

# Form encoding escapes these characters, encodeURIComponent keeps them.
_FORM_TO_URI = [("+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(c) -> Column:
    """``encodeURIComponent`` of a string column."""
    out = F.url_encode(_col(c))
    for old, new in _FORM_TO_URI:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def dedup_key(event_type, parts, max_length: int = MAX_KEY_LENGTH) -> Column:
    """Struct ``<key string, error string>``; a null part is written as ``null``.

    ``error`` is ``too_long`` (and ``key`` null) when the key exceeds ``max_length``.
    """
    encoded = [percent_encode(F.coalesce(_col(p).cast("string"), F.lit("null"))) for p in parts]
    key = F.concat_ws(":", _col(event_type), *encoded)
    too_long = F.length(key) > F.lit(max_length)
    return F.struct(F.when(~too_long, key).alias("key"),
                    F.when(too_long, F.lit("too_long")).alias("error"))
