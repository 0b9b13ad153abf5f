"""Text cleaning used when values are staged or exchanged as delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that would break a line-per-row delimited file: newline, tab, carriage
# return and vertical tab. Each becomes one space; form feed and everything else are kept.
SCRUBBED_CHARACTERS = "\n\t\r\x0b"

# How a NULL is written in staged text, and which text reads back as NULL.
NULL_SENTINEL = "None"

QUOTE_CHARACTERS = ('"', "'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_whitespace(c: Column | str) -> Column:
    """Replace each newline, tab, carriage return and vertical tab with one space.

    Nothing is trimmed or collapsed, so ``\\r\\n`` gives two spaces and the length in characters
    never changes. NULL stays NULL.
    """
    return F.translate(_col(c), SCRUBBED_CHARACTERS, " " * len(SCRUBBED_CHARACTERS))


def bool_to_int(c: Column | str) -> Column:
    """Booleans as small integers: true 1, false 0, NULL NULL."""
    return _col(c).cast("smallint")


def encode_null_sentinel(c: Column | str, sentinel: str = NULL_SENTINEL) -> Column:
    """Text with NULL written as the sentinel. A real text equal to it cannot be told apart."""
    return F.coalesce(_col(c).cast("string"), F.lit(sentinel))


def decode_null_sentinel(c: Column | str, sentinel: str = NULL_SENTINEL) -> Column:
    """NULL for text exactly equal to the sentinel; case and blanks matter."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def remove_quotes(c: Column | str) -> Column:
    """Strip one matching pair of surrounding quotes, double or single.

    Only a value of at least two characters that starts and ends with the same quote character
    changes; blanks outside the quotes prevent stripping. ``""`` gives ``''``.
    """
    c = _col(c)
    first = F.substring(c, 1, 1)
    quoted = (F.length(c) >= 2) & first.isin(*QUOTE_CHARACTERS) & (F.right(c, F.lit(1)) == first)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def truncate_utf8(c: Column | str, limit: int) -> Column:
    """Cut text to its longest prefix of whole characters whose UTF-8 form fits ``limit`` bytes.

    Values within the limit are returned unchanged without any copy. A longer value is cut to
    ``limit`` bytes and, when that splits a multi-byte character, to the last character boundary,
    which lies at most three bytes earlier. NULL stays NULL.
    """
    c = _col(c)
    if limit <= 0:
        return F.when(c.isNull(), c).otherwise(F.lit(""))
    raw = F.encode(c, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, n).cast("string"))
        for n in range(limit, max(limit - 4, 0), -1)
    ]
    cut = F.coalesce(*candidates, F.lit(""))
    return F.when(c.isNull() | (F.octet_length(c) <= limit), c).otherwise(cut)


def truncate_chars(c: Column | str, limit: int) -> Column:
    """Cut text to at most ``limit`` characters."""
    c = _col(c)
    return F.when(c.isNull() | (F.length(c) <= limit), c).otherwise(F.substring(c, 1, limit))
