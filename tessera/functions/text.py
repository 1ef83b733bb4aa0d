"""Tokenising and tag parsing as built-in array expressions.

Spark's ``split`` keeps empty pieces, including leading and trailing ones,
so adjacent separators yield the empty token ``''`` exactly as a plain
string split would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word separators for counting: one space (U+0020) or one newline (U+000A).
WORD_SEPARATORS = "[ \n]"
#: Separator for the inverted index: space only, newlines stay in tokens.
SPACE = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str, pattern: str = WORD_SEPARATORS) -> Column:
    """Array of the pieces between separators; null text gives null."""
    return F.split(_col(text), pattern, -1)


def split_lines(text: Column | str) -> Column:
    """Array of a text's lines; a trailing newline gives a last empty line."""
    return F.split(_col(text), "\n", -1)


def tag_list(tags: Column | str) -> Column:
    """Lower-cased tags of a ``<a><b>`` text, duplicates kept, empties dropped.

    A tag is the text between each ``<`` and the next ``>``.  The pattern is
    a zero-width lookahead, so every ``<`` starts its own match even when an
    earlier tag is still open.
    """
    found = F.regexp_extract_all(F.lower(_col(tags)), F.lit("(?=<([^>]*)>)"), 1)
    return F.filter(found, lambda t: t != "")
