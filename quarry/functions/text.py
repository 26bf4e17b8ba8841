"""Text expressions with Python's whitespace rules, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.defaults import OUTER_WS_PATTERN, WORD_PATTERN, WS_RUN_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text) -> Column:
    """Maximal runs of non-whitespace, like `str.split()`; never an empty word.

    NULL text gives NULL, blank text an empty array.
    """
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def strip_ws(text) -> Column:
    """Remove leading and trailing whitespace, like `str.strip()`."""
    return F.regexp_replace(_col(text), OUTER_WS_PATTERN, "")


def has_word(text) -> Column:
    """True when the text holds a non-whitespace character (NULL text gives false)."""
    return F.coalesce(_col(text).rlike(WORD_PATTERN), F.lit(False))


def word_count(text) -> Column:
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("bigint")


def normal_form(text) -> Column:
    """Stripped, inner whitespace runs collapsed to one space, then lower-cased."""
    return F.lower(F.regexp_replace(strip_ws(text), WS_RUN_PATTERN, " "))


def sha256_hex(text) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 encoding of a string column."""
    return F.sha2(_col(text), 256)


def left_chars(text, n: int) -> Column:
    """The first n code points of a string (all of it if shorter)."""
    return F.substring(_col(text), 1, n)


def file_name(path) -> Column:
    """The text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)
