"""Text column expressions: tokenising, splitting by position, trimming and quote stripping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not white space. (?U) makes \s the Unicode White_Space set
# (tab, no-break space, line and paragraph separators, ...); \x1c-\x1f are the file, group,
# record and unit separators, which str.split() also treats as white space.
WHITESPACE_TOKEN = r"(?U)[^\s\x1c-\x1f]+"
WHITESPACE_EDGES = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_literal(c: str | Column, delimiter: str = " ") -> Column:
    """Split on every occurrence of a literal delimiter; empty pieces are kept (``'a  b'`` -> a, '', b)."""
    return F.split(_col(c), re.escape(delimiter), -1)


def space_tokens(c: str | Column) -> Column:
    """Tokens between single spaces; an empty line gives one empty token."""
    return split_literal(c, " ")


def whitespace_tokens(c: str | Column) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def piece_count(c: str | Column, delimiter: str = " ") -> Column:
    """Number of pieces after splitting on a literal delimiter (k delimiters give k + 1 pieces)."""
    return F.size(split_literal(c, delimiter))


def field_at(c: str | Column, index: int, delimiter: str) -> Column:
    """The n-th delimited field counted from 0, NULL when the line has fewer fields."""
    return F.get(split_literal(c, delimiter), index)


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every leading and trailing character found in ``chars`` (like ``str.strip(chars)``)."""
    return F.btrim(_col(c), F.lit(chars))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``)."""
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def empty_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(col != F.lit(""), col)
