"""Text cleaning, reading metrics and term matching, all as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space characters trimmed from titles and cleaned content: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000.  Tabs and line breaks
# are deliberately not in the set.
SPACE_CHARS = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"

WORDS_PER_MINUTE = 200


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing characters of ``SPACE_CHARS``."""
    return F.btrim(col, F.lit(SPACE_CHARS))


def strip_html(col: Column) -> Column:
    """Null to '', every ``<...>`` tag to one space, then ``trim_spaces``.

    Inner runs of spaces are kept and script or style text stays: the
    result feeds word counts, which count those pieces.
    """
    return trim_spaces(F.regexp_replace(F.coalesce(col, F.lit("")), r"<[^>]*>", " "))


def article_length(col: Column) -> Column:
    """Characters (code points) of the text."""
    return F.length(col).cast("bigint")


def word_count(col: Column) -> Column:
    """Pieces of the text split on single U+0020 spaces ('' counts one)."""
    return F.size(F.split(col, " ")).cast("bigint")


def reading_time(words: Column) -> Column:
    """Whole minutes to read ``words`` words, at least one."""
    return F.greatest(F.lit(1), F.ceil(words / F.lit(float(WORDS_PER_MINUTE)))).cast("int")


def like_pattern(term: str) -> str:
    """A LIKE pattern matching ``term`` anywhere, ``%`` and ``_`` as wildcards.

    Every other character, the backslash included, is literal, so the
    escape character is doubled.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def contains_term(col: Column, term: str) -> Column:
    """Case-insensitive (Unicode lower case) LIKE-style containment of ``term``.

    Both forms of the Greek small sigma count as one, since a capital stands for
    either.  An empty term matches nothing.
    """
    if term == "":
        return F.lit(False)
    return F.replace(F.lower(col), F.lit("ς"), F.lit("σ")).like(like_pattern(term.lower().replace("ς", "σ")))


def lossy_utf8(col: Column) -> Column:
    """Bytes as UTF-8 text, each maximal invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))
