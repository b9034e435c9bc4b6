"""Trimming and normalisation of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property. Spark's plain `trim` removes only the ASCII space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Regex matching zero or more of these characters.
OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first regex match, or null. Unlike `regexp_substr`, this evaluates `text` only once."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def strip_text(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def non_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.nullif(strip_text(text), F.lit(""))


def match_key(text: Column | str) -> Column:
    """Trim and lowercase a name or email for use as a join key. Blank text becomes null, so it never matches."""
    return F.lower(non_blank(text))
