"""The file area as a DataFrame.

A listing is ``path, modified_at, length[, content]``, as Spark's
``binaryFile`` source gives it.  Discovery only touches the metadata columns;
``content`` is read later, and only for the files a run actually processes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import names


def read_file_area(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """List every file under ``root`` recursively as ``path, modified_at, length, content``.

    Spark's binary-file source skips names starting with '_' or '.', and
    empty files; a listing table can be passed instead where those matter.
    """
    df = (spark.read.format("binaryFile")
          .option("recursiveFileLookup", "true")
          .load(root))
    cols = [F.col("path"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
            F.col("length")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def list_files(listing: DataFrame) -> DataFrame:
    """``path, file_name, file_size, modified_at`` of every listed file; content is not read."""
    return listing.select(
        "path",
        names.basename("path").alias("file_name"),
        F.col("length").alias("file_size"),
        "modified_at",
    )


def text_contents(listing: DataFrame) -> DataFrame:
    """``path, text, doc_type, error`` of every listed text or markdown file.

    Decoding is part of the scan, so no later join or shuffle carries file bytes.
    A listing from :func:`without_bytes` is decoded already.
    """
    text_files = listing.filter(names.route(names.basename("path")) == "text")
    if "content" not in listing.columns:
        return text_files.select("path", "text", F.lit("TEXT").alias("doc_type"), "error")
    return read_text_files(text_files.select("path", "content"))


def unreadable_pdfs(listing: DataFrame) -> DataFrame:
    """``path`` of every listed PDF whose bytes could not be read."""
    readable = F.col("content").isNotNull() if "content" in listing.columns else F.col("readable")
    return listing.filter(~readable & (names.route(names.basename("path")) == "pdf")).select("path").distinct()


def content_hashes(listing: DataFrame) -> DataFrame:
    """``path, content_md5`` (lower-case hex) of every listed file, hashed inside the scan; NULL without content."""
    return listing.select("path", F.md5("content").alias("content_md5"))


def without_bytes(listing: DataFrame) -> DataFrame:
    """The listing with all that a run needs of ``content`` in its place: ``text, error, readable``.

    One narrow pass; ``text`` and ``error`` are NULL for files other than text and markdown.
    """
    is_text = names.route(names.basename("path")) == "text"
    decoded = read_text_files(listing.select("path", "modified_at", "length", "content",
                                             F.col("content").isNotNull().alias("readable")))
    return decoded.select("path", "modified_at", "length", F.when(is_text, F.col("text")).alias("text"),
                          F.when(is_text, F.col("error")).alias("error"), "readable")


def read_text_files(files: DataFrame) -> DataFrame:
    """Decode text and markdown files whole as UTF-8, markup intact.

    ``content`` is replaced by ``text``, ``doc_type`` and ``error``; the other columns
    stay.  A NULL or invalid UTF-8 content gives ``text`` NULL and an ``error``; a bad
    file never fails the job.
    """
    text = F.try_validate_utf8(F.col("content").cast("string"))
    error = (F.when(F.col("content").isNull(), F.lit("file could not be read: no content"))
             .when(text.isNull(), F.lit("file is not valid UTF-8 text")))
    return files.select(
        *[c for c in files.columns if c != "content"],
        text.alias("text"),
        F.lit("TEXT").alias("doc_type"),
        error.alias("error"),
    )
