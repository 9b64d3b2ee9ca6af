"""Column expressions over words: runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"
_SPACES = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _SPACES))


def without_spaces(text: Column) -> Column:
    """The text with its white space taken out."""
    return F.regexp_replace(text, _SPACES, "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, ``merge`` of all values up to it and ``start``.

    Blocks of about the root of the array's size keep this from growing with its square.
    """
    def combine(a: Column, b: Column) -> Column:
        return merge(a, b)

    def merged(values: Column, block: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")),
                             lambda k: F.slice(values, k * block + 1, block))
        return let(blocks, lambda parts: let(
            F.transform(parts, lambda part: F.aggregate(part, start, combine)), lambda totals: F.flatten(F.transform(
                parts, lambda part, k: let(F.aggregate(F.slice(totals, F.lit(1), k), start, combine), lambda before: F.transform(
                    part, lambda _, i: F.aggregate(F.slice(part, F.lit(1), i + 1), before, combine)))))))

    return let(values, lambda v: F.when(F.size(v) > 0, let(
        F.ceil(F.sqrt(F.size(v))).cast("int"), lambda block: merged(v, block))).otherwise(v))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``rows`` is called so in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
