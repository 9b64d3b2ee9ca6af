"""Text expressions: stripping, caps and tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave import config


def strip_whitespace(text: str | Column) -> Column:
    """Remove, at both ends, every character Python's str.strip() removes.

    ``trim`` only removes spaces, so the full white-space set is passed to
    ``btrim``, which treats it as a set of characters.
    """
    return F.btrim(_col(text), F.lit(config.WHITESPACE))


def stripped_length(text: str | Column) -> Column:
    """Code points left after stripping; NULL text counts as empty."""
    return F.coalesce(F.length(strip_whitespace(text)), F.lit(0)).cast("int")


def cap(text: str | Column, n_chars: int) -> Column:
    """First ``n_chars`` code points (Spark counts code points, as Python does)."""
    return F.substring(_col(text), 1, n_chars)


def tokens(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits in the lower-cased text.

    NULL text gives an empty array.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))),
                                F.lit(config.TOKEN_RE), 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
