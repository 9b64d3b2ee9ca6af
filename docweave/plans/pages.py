"""A search corpus of pages, so that nothing beyond the caps on stored and embedded text is lost."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import names
from docweave.operators.embed import embed_text


def split_pages(texts: DataFrame, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """``file_name, page_number, text``: consecutive pages of as many code points as are embedded.

    A file's pages in order are its whole text.  NULL and empty texts have no pages.
    """
    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{settings.embed_text_chars}}}"), F.lit(0))
    return (texts.select("file_name", F.posexplode(pages).alias("place", "text"))
            .select("file_name", (F.col("place") + 1).alias("page_number"), "text"))


def page_corpus(texts: DataFrame, stored: DataFrame, now: _dt.datetime, settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Rows of the page table for files that ``stored`` has none of."""
    new = texts.join(stored.select("file_name"), "file_name", "left_anti")
    return embed_text(split_pages(new, settings), "text", "vector_main", settings).select(
        "file_name", "page_number", "text", "vector_main", F.col("file_name").alias("image_filepath"),
        names.document_key("file_name").alias("source_doc"), F.lit(now).cast("timestamp_ntz").alias("updated_at"))
