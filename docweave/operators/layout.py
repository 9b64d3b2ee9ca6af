"""Parser output: dedupe, parse, flatten, classify.

The parser's raw result per (path, pass) is a JSON string.  Parsing goes to
VARIANT once; every later step is a built-in expression over it, so no
Python runs on this path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import layout as L
from docweave.functions.text import stripped_length

NOT_OBJECT_ERROR = "parser result is not a JSON object"


def latest_layouts(layouts: DataFrame) -> DataFrame:
    """One row per (path, pass): latest ``parsed_at``, then the greatest ``layout_json``.

    Identical repeated deliveries collapse to one.  A hash aggregate with
    map-side combine; each key holds only a few deliveries.
    """
    best = F.max(F.struct("parsed_at", "layout_json", "error")).alias("r")
    return (layouts.groupBy("path", "pass").agg(best)
            .select("path", "pass", F.col("r.layout_json").alias("layout_json"),
                    F.col("r.error").alias("error"), F.col("r.parsed_at").alias("parsed_at")))


def parse_layout_json(layouts: DataFrame) -> DataFrame:
    """Parse deduplicated layout rows.

    Adds ``v`` (the result as VARIANT, NULL and malformed JSON as {}),
    ``failed`` (error set, or valid JSON that is not an object), ``content``,
    ``content_kind`` ('string', 'list' or 'none'), ``images`` (array<variant>
    or NULL) and ``n_images``.  For failed rows the parsed columns are NULL.
    """
    out = layouts.withColumn("_raw", F.try_parse_json("layout_json"))
    out = out.withColumn("_raw_kind", L.kind(F.col("_raw")))
    failed = F.col("error").isNotNull() | (F.col("_raw").isNotNull() & (F.col("_raw_kind") != "OBJECT"))
    out = out.withColumn("failed", failed)
    out = out.withColumn("v", F.when(~F.col("failed"), F.coalesce(F.col("_raw"), F.parse_json(F.lit("{}")))))
    out = out.withColumn("content", L.member(F.col("v"), "content"))
    out = out.withColumn("_images", L.member(F.col("v"), "images"))
    out = out.withColumns({"_ckind": L.kind(F.col("content")), "_ikind": L.kind(F.col("_images"))})
    images = F.when(F.col("_ikind") == "ARRAY", F.try_variant_get(F.col("_images"), "$", "array<variant>"))
    return out.withColumns({
        "content_kind": F.when(~F.col("failed"),
                               F.when(F.col("_ckind") == "STRING", F.lit("string"))
                               .when(F.col("_ckind") == "ARRAY", F.lit("list"))
                               .otherwise(F.lit("none"))),
        "images": images,
        "n_images": F.when(~F.col("failed"), F.coalesce(F.size(images), F.lit(0))).cast("int"),
    }).drop("_raw", "_raw_kind", "_images", "_ckind", "_ikind")


def layout_text(parsed: DataFrame) -> DataFrame:
    """Add ``text`` and ``has_images`` to parsed rows, by content kind.

    Lists are flattened block by block; strings keep their text and are
    flagged by a markdown image reference; any other content gives ('', false).
    """
    kind = F.col("content_kind")
    blocks = F.when(kind == "list", F.try_variant_get(F.col("content"), "$", "array<variant>"))
    out = parsed.withColumn("_s", F.when(kind == "string", L.as_text(F.col("content"))))
    out = out.withColumn("_flat", F.struct(*[c.alias(n) for c, n in zip(L.flatten_blocks(blocks),
                                                                         ("t", "i"))]))
    text = F.when(kind == "list", F.col("_flat.t")).when(kind == "string", F.col("_s")).otherwise(F.lit(""))
    has_images = (F.when(kind == "list", F.col("_flat.i"))
                  .when(kind == "string", L.string_has_image_ref(F.col("_s"))).otherwise(F.lit(False)))
    return out.withColumns({"text": F.when(~F.col("failed"), text),
                            "has_images": F.when(~F.col("failed"), has_images)}).drop("_s", "_flat")


def flatten_layout_blocks(parsed: DataFrame) -> DataFrame:
    """``path, pass, text, has_images`` of rows whose content is a block list."""
    return (layout_text(parsed).filter(~F.col("failed") & (F.col("content_kind") == "list"))
            .select("path", "pass", "text", "has_images"))


def detect_image_refs(parsed: DataFrame) -> DataFrame:
    """``path, pass, text, has_images`` of usable rows whose content is not a list."""
    return (layout_text(parsed).filter(~F.col("failed") & (F.col("content_kind") != "list"))
            .select("path", "pass", "text", "has_images"))


def validate_layouts(layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw layout rows into (usable typed rows, quarantine with reason and copies).

    Identical repeats count once; ``n_copies`` says how often a row came.
    Reasons, first match wins: parser_error, null_json, malformed,
    not_object, no_content.
    """
    distinct = (layouts.groupBy("path", "pass", "layout_json", "error", "parsed_at")
                .agg(F.count("*").alias("n_copies")))
    checked = distinct.withColumn("_raw", F.try_parse_json("layout_json"))
    checked = checked.withColumn("_kind", L.kind(F.col("_raw"))).withColumn(
        "_ckind", L.kind(L.member(F.col("_raw"), "content")))
    reason = (F.when(F.col("error").isNotNull(), F.lit("parser_error"))
              .when(F.col("layout_json").isNull(), F.lit("null_json"))
              .when(F.col("_raw").isNull(), F.lit("malformed"))
              .when(F.col("_kind") != "OBJECT", F.lit("not_object"))
              .when(F.col("_ckind").isNull() | (F.col("_ckind") == "VOID"), F.lit("no_content")))
    checked = checked.withColumn("reason", reason).drop("_raw", "_kind", "_ckind")
    usable = (checked.filter(F.col("reason").isNull())
              .select("path", F.col("pass").cast("int"), "layout_json",
                      F.col("parsed_at").cast("timestamp_ntz"), "n_copies"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select("path", "pass", "reason", "n_copies")
    return usable, quarantine


def doc_type_of(text_len: Column, has_images: Column, threshold: int) -> Column:
    """SCANNED below the threshold, else DIGITAL without images, else MIXED."""
    return (F.when(text_len < threshold, F.lit("SCANNED"))
            .when(~has_images, F.lit("DIGITAL"))
            .otherwise(F.lit("MIXED")))


def classify_pdfs(pdfs: DataFrame, layouts: DataFrame,
                  settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Classify PDFs (``file_name, path``) from their first-pass layout result.

    Returns ``file_name, path, text, text_len, has_images, doc_type, failed,
    error`` for every PDF with a first-pass row.  ``text_len`` is measured on
    the stripped text before any cap; ``doc_type`` is NULL for failed rows.
    """
    first = latest_layouts(layouts.filter(F.col("pass") == 1))
    joined = pdfs.join(first.drop("pass"), "path", "inner")
    parsed = layout_text(parse_layout_json(joined))
    text_len = stripped_length(F.col("text"))
    return parsed.select(
        "file_name", "path", "text",
        F.when(~F.col("failed"), text_len).alias("text_len"),
        "has_images",
        F.when(~F.col("failed"), doc_type_of(text_len, F.col("has_images"), settings.scanned_threshold))
        .alias("doc_type"),
        "failed",
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("failed"), F.lit(NOT_OBJECT_ERROR)).alias("error"),
    )


def ocr_fallback(scanned: DataFrame, ocr_results: DataFrame) -> DataFrame:
    """Replace the text of SCANNED rows (``file_name, path``) by the OCR content.

    The ``content`` member is taken as a plain string, unchanged; NULL,
    missing or empty content gives ''.  A missing OCR row, a NULL result or
    an OCR error fails the file.
    """
    ocr = (ocr_results.groupBy("path")
           .agg(F.max(F.struct("ocr_at", "ocr_json", "error")).alias("r"))
           .select("path", F.col("r.ocr_json").alias("ocr_json"), F.col("r.error").alias("ocr_error"),
                   F.lit(True).alias("_has_row")))
    j = scanned.join(ocr, "path", "left")
    failed = F.col("_has_row").isNull() | F.col("ocr_json").isNull() | F.col("ocr_error").isNotNull()
    text = F.coalesce(L.as_text(L.member(F.try_parse_json("ocr_json"), "content")), F.lit(""))
    error = (F.when(F.col("ocr_error").isNotNull(), F.col("ocr_error"))
             .when(F.col("_has_row").isNull(), F.lit("no OCR result for this file"))
             .when(F.col("ocr_json").isNull(), F.lit("OCR returned no result")))
    return j.select("file_name", "path", F.when(~failed, text).alias("text"),
                    F.lit("SCANNED").alias("doc_type"), failed.alias("failed"), error.alias("error"))


def extract_mixed_content(mixed: DataFrame, layouts: DataFrame) -> DataFrame:
    """Text and image list of MIXED rows (``file_name, path, text``) from the second pass.

    The second result's text is stored; when it is empty the first pass's
    text is kept.  A missing second-pass row, a parser error or a result that
    is not an object fails the file.  Returns ``file_name, path, text,
    n_image_entries, images, failed, error``.
    """
    second = latest_layouts(layouts.filter(F.col("pass") == 2)).drop("pass") \
        .withColumn("_has_row", F.lit(True))
    j = mixed.withColumnRenamed("text", "first_text").join(second, "path", "left")
    parsed = layout_text(parse_layout_json(j))
    missing = F.col("_has_row").isNull()
    failed = missing | F.col("failed")
    text = F.when(F.coalesce(F.length("text"), F.lit(0)) > 0, F.col("text")).otherwise(F.col("first_text"))
    error = (F.when(missing, F.lit("no image-extraction result for this file"))
             .when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("failed"), F.lit(NOT_OBJECT_ERROR)))
    return parsed.select("file_name", "path",
                         F.when(~failed, text).alias("text"),
                         F.when(~failed, F.col("n_images")).cast("int").alias("n_image_entries"),
                         F.when(~failed, F.col("images")).alias("images"),
                         failed.alias("failed"), error.alias("error"))
