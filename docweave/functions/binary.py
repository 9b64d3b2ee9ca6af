"""Base64 payload cleaning and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docweave import config


def strip_data_uri(payload: str | Column) -> Column:
    """Remove a leading ``data:image/<type>;base64,`` prefix."""
    return F.regexp_replace(_col(payload), config.DATA_URI_RE, "")


def clean_base64(payload: str | Column) -> Column:
    """Prefix removed, then every character outside the base64 alphabet dropped.

    Python's decoder skips stray characters; Spark's rejects them, so they are
    removed first to decode the same payloads.
    """
    return F.regexp_replace(strip_data_uri(payload), config.BASE64_NOISE_RE, "")


def decode_base64(clean: str | Column) -> Column:
    """Decoded bytes, or NULL when the cleaned payload is not valid padded base64."""
    c = _col(clean)
    return F.when(F.length(c) % 4 == 0, F.try_to_binary(c, F.lit("base64")))


def decode_error(clean: str | Column) -> Column:
    """Reason a cleaned payload cannot be decoded, NULL when it can."""
    c = _col(clean)
    return (F.when(c.isNull(), F.lit("no image payload"))
            .when(F.length(c) % 4 != 0,
                  F.format_string("invalid base64: length %d is not a multiple of 4", F.length(c)))
            .when(F.try_to_binary(c, F.lit("base64")).isNull(), F.lit("invalid base64 payload")))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
