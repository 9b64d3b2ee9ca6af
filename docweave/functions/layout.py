"""Expressions over parser output held as VARIANT.

Layout JSON is polymorphic: ``content`` is a string or a list of blocks, and
image entries are objects or JSON strings.  One fixed ``from_json`` schema
cannot tell these apart, so results are parsed to VARIANT and branched on
the value's type.  Callers compute a kind once per value (a column) and
reuse it, which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave import config


def kind(v: Column) -> Column:
    """Type tag of a VARIANT value: OBJECT, ARRAY, STRING, VOID (JSON null), BIGINT, ...

    SQL NULL stays NULL.
    """
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def member(v: Column, name: str) -> Column:
    """A member of a VARIANT object as VARIANT (NULL when absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_text(v: Column) -> Column:
    """A VARIANT value as text: strings unchanged, numbers printed, JSON null as NULL."""
    return F.try_variant_get(v, "$", "string")


def flatten_blocks(blocks: Column) -> tuple[Column, Column]:
    """(text, has_images) of a block list (array<variant>).

    Non-object entries are skipped.  A block whose ``type`` is 'image' in any
    case sets the flag and adds no text; every other block adds its ``text``,
    or its ``content`` when ``text`` is missing, null or empty, joined with no
    separator.
    """
    tagged = F.transform(blocks, lambda b: F.struct(
        (kind(b) == "OBJECT").alias("obj"),
        (F.lower(F.coalesce(as_text(member(b, "type")), F.lit(""))) == "image").alias("img"),
        b.alias("b")))
    objects = F.filter(tagged, lambda t: t["obj"])
    pieces = F.transform(
        F.filter(objects, lambda t: ~t["img"]),
        lambda t: F.coalesce(F.nullif(as_text(member(t["b"], "text")), F.lit("")),
                             as_text(member(t["b"], "content")), F.lit("")))
    return F.array_join(pieces, ""), F.exists(objects, lambda t: t["img"])


def string_has_image_ref(text: Column) -> Column:
    """True when a markdown image reference ``![..](..)`` lies within one line."""
    return F.coalesce(text.rlike(config.IMAGE_REF_RE), F.lit(False))
