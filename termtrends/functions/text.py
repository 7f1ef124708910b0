"""Column expressions for post text: tokenising, lengths and counts.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set stripped from both ends of a post
# before it is split into terms.
EDGE_WHITESPACE = "".join(chr(c) for c in range(0x21))

DELETED_MARKER = "[deleted]"
REMOVED_MARKER = "[removed]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: str | Column, strip_newlines: bool = False) -> Column:
    """Split text into raw tokens by the project's rules.

    Lower-case, delete every '.' and ',' (and newlines when asked), strip
    U+0000..U+0020 from both ends, then split at every single space.  Tabs
    and newlines inside the text stay inside tokens; doubled spaces give
    empty tokens, which ``is_term`` drops.
    """
    deleted = ".,\n" if strip_newlines else ".,"
    cleaned = F.translate(F.lower(_col(text)), deleted, "")
    return F.split(F.btrim(cleaned, F.lit(EDGE_WHITESPACE)), " ")


def is_term(token: str | Column) -> Column:
    """True for tokens at least two UTF-16 units long.

    A single code point is two UTF-16 units exactly when it lies above
    U+FFFF, i.e. when its UTF-8 form takes four bytes.
    """
    t = _col(token)
    return (F.length(t) >= 2) | (F.octet_length(t) >= 4)


def utf16_length(text: str | Column) -> Column:
    """Length of a string in UTF-16 code units, as Java strings count it."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("bigint")


def whole_number(text: str | Column) -> Column:
    """An optionally signed base-10 whole number in bigint range, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def retweet_popularity(retweet_count: str | Column) -> Column:
    """Tweet popularity: the retweet count with every '+' deleted."""
    return whole_number(F.translate(_col(retweet_count), "+", ""))


def is_deleted(text: str | Column) -> Column:
    return _col(text) == F.lit(DELETED_MARKER)


def is_deleted_or_removed(text: str | Column) -> Column:
    return _col(text).isin(DELETED_MARKER, REMOVED_MARKER)


def contains_all(text: str | Column, keywords) -> Column:
    """True when the raw text contains every keyword as a literal substring."""
    t = _col(text)
    cond = F.lit(True)
    for k in keywords:
        cond = cond & t.contains(F.lit(k))
    return cond
