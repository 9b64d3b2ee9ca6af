"""Jobs over parser output: parsing, classification, OCR, images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import names
from docweave.functions.text import stripped_length
from docweave.jobs import files
from docweave.jobs.common import RUN_CLOCK, winners
from docweave.operators import images as img
from docweave.operators import layout as lay
from docweave.operators.embed import embed_images as embed_images_op
from docweave.plans import ingest
from docweave.plans.store import Store
from docweave.session import new_folder
from docweave.sources import files as src
from docweave.sources.tables import Tables


# Reference SQL (DuckDB) for the layout jobs.  ``WS`` is every character
# Python's str.isspace() accepts, written as chr() calls.
WS = " || ".join(f"chr({ord(c)})" for c in config.WHITESPACE)

LATEST_LAYOUTS_SQL = """
SELECT path, pass, layout_json, error FROM (
  SELECT *, row_number() OVER (PARTITION BY path, pass
                               ORDER BY parsed_at DESC, layout_json DESC NULLS LAST, error DESC NULLS LAST) AS rn
  FROM layouts) WHERE rn = 1
"""

# Per (path, pass): failed flag, and content kind, block list and text for usable rows.
LAYOUT_TEXT_SQL = f"""
WITH l AS ({LATEST_LAYOUTS_SQL}),
k AS (
  SELECT *, CASE WHEN json_valid(layout_json) THEN layout_json END AS j,
         CASE WHEN json_valid(layout_json) THEN json_type(layout_json) END AS jt
  FROM l),
p AS (
  SELECT path, pass,
         error IS NOT NULL OR (j IS NOT NULL AND jt <> 'OBJECT') AS failed,
         CASE WHEN jt = 'OBJECT' THEN j ELSE '{{}}' END AS v
  FROM k),
c AS (
  SELECT path, pass, failed, v,
         CASE json_type(v, '$.content') WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list' ELSE 'none' END
           AS content_kind,
         CASE WHEN json_type(v, '$.images') = 'ARRAY' THEN json_array_length(v, '$.images') ELSE 0 END
           AS n_images
  FROM p),
b AS (
  SELECT *, CASE WHEN content_kind = 'list' THEN CAST(json_extract(v, '$.content') AS JSON[]) END AS blocks
  FROM c)
SELECT path, pass, failed, content_kind, n_images,
  CASE WHEN failed THEN NULL
       WHEN content_kind = 'list' THEN array_to_string(list_transform(
         list_filter(blocks, lambda x: json_type(x) = 'OBJECT'
                                  AND lower(coalesce(json_extract_string(x, '$.type'), '')) <> 'image'),
         lambda x: coalesce(nullif(json_extract_string(x, '$.text'), ''), json_extract_string(x, '$.content'), '')), '')
       WHEN content_kind = 'string' THEN json_extract_string(v, '$.content')
       ELSE '' END AS text,
  CASE WHEN failed THEN NULL
       WHEN content_kind = 'list' THEN len(list_filter(blocks, lambda x: json_type(x) = 'OBJECT'
                                  AND lower(coalesce(json_extract_string(x, '$.type'), '')) = 'image')) > 0
       WHEN content_kind = 'string' THEN coalesce(regexp_matches(json_extract_string(v, '$.content'),
                                                                  '!\\[.*?\\]\\(.*?\\)'), false)
       ELSE false END AS has_images
FROM b
"""

PARSED_LAYOUTS_SQL = f"""
SELECT path, pass, CASE WHEN NOT failed THEN content_kind END AS content_kind,
       CASE WHEN NOT failed THEN n_images END AS n_images, failed
FROM ({LAYOUT_TEXT_SQL})
"""

FLATTENED_BLOCKS_SQL = f"""
SELECT path, pass, text, has_images FROM ({LAYOUT_TEXT_SQL}) WHERE NOT failed AND content_kind = 'list'
"""

IMAGE_REF_TEXT_SQL = f"""
SELECT path, pass, text, has_images FROM ({LAYOUT_TEXT_SQL}) WHERE NOT failed AND content_kind <> 'list'
"""

QUARANTINED_LAYOUTS_SQL = """
SELECT path, pass, reason, n_copies FROM (
  SELECT path, pass, count(*) AS n_copies,
         CASE WHEN error IS NOT NULL THEN 'parser_error'
              WHEN layout_json IS NULL THEN 'null_json'
              WHEN NOT json_valid(layout_json) THEN 'malformed'
              WHEN json_type(layout_json) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(layout_json, '$.content') IS NULL
                   OR json_type(layout_json, '$.content') = 'NULL' THEN 'no_content' END AS reason
  FROM layouts GROUP BY path, pass, layout_json, error, parsed_at)
WHERE reason IS NOT NULL
"""

CLASSIFIED_PDFS_SQL = f"""
WITH w AS ({files.WINNERS_SQL}),
t AS (SELECT * FROM ({LAYOUT_TEXT_SQL}) WHERE pass = 1),
m AS (SELECT w.file_name, t.* FROM w JOIN t ON t.path = w.path WHERE lower(w.file_name) LIKE '%.pdf'),
n AS (SELECT *, CASE WHEN NOT failed THEN length(trim(text, {WS})) END AS text_len FROM m)
SELECT file_name, text_len, has_images,
       CASE WHEN failed THEN NULL WHEN text_len < 50 THEN 'SCANNED'
            WHEN NOT has_images THEN 'DIGITAL' ELSE 'MIXED' END AS doc_type,
       failed
FROM n
"""

OCR_TEXT_SQL = f"""
WITH s AS (SELECT c.file_name, w.path FROM ({CLASSIFIED_PDFS_SQL}) c
           JOIN ({files.WINNERS_SQL}) w USING (file_name) WHERE c.doc_type = 'SCANNED'),
o AS (SELECT path, arg_max(ocr_json, ocr_at) AS ocr_json, arg_max(error, ocr_at) AS error, true AS has_row
      FROM ocr_results GROUP BY path)
SELECT s.file_name,
       CASE WHEN o.has_row IS NULL OR o.ocr_json IS NULL OR o.error IS NOT NULL THEN NULL
            ELSE coalesce(CASE WHEN json_valid(o.ocr_json) THEN json_extract_string(o.ocr_json, '$.content') END, '')
       END AS text,
       'SCANNED' AS doc_type,
       o.has_row IS NULL OR o.ocr_json IS NULL OR o.error IS NOT NULL AS failed
FROM s LEFT JOIN o USING (path)
"""

MIXED_CONTENT_SQL = f"""
WITH mx AS (SELECT c.file_name, w.path FROM ({CLASSIFIED_PDFS_SQL}) c
            JOIN ({files.WINNERS_SQL}) w USING (file_name) WHERE c.doc_type = 'MIXED'),
first AS (SELECT path, text AS first_text FROM ({LAYOUT_TEXT_SQL}) WHERE pass = 1),
second AS (SELECT * FROM ({LAYOUT_TEXT_SQL}) WHERE pass = 2)
SELECT mx.file_name,
       CASE WHEN second.path IS NULL OR second.failed THEN NULL
            WHEN length(coalesce(second.text, '')) > 0 THEN second.text ELSE first.first_text END AS text,
       CASE WHEN second.path IS NULL OR second.failed THEN NULL ELSE second.n_images END AS n_image_entries,
       second.path IS NULL OR second.failed AS failed
FROM mx JOIN first USING (path) LEFT JOIN second USING (path)
"""


# Readable text files and successfully classified PDFs of every eligible name.
CLASSIFIED_DOCUMENTS_SQL = f"""
SELECT file_name, length(trim(text, {WS})) AS text_len, false AS has_images, 'TEXT' AS doc_type
FROM ({files.READ_TEXT_FILES_SQL}) WHERE error IS NULL
UNION ALL
SELECT file_name, text_len, has_images, doc_type FROM ({CLASSIFIED_PDFS_SQL}) WHERE NOT failed
"""


# Entries of each usable second-pass image list, by 0-based position.  String
# entries are parsed as JSON (dropped when that fails); objects without a
# non-empty image_base64 are dropped; other entries stay as non-objects.
IMAGE_ENTRIES_SQL = f"""
WITH s AS (
  SELECT path, CAST(json_extract(layout_json, '$.images') AS JSON[]) AS imgs FROM ({LATEST_LAYOUTS_SQL})
  WHERE pass = 2 AND error IS NULL AND json_valid(layout_json) AND json_type(layout_json) = 'OBJECT'
    AND json_type(layout_json, '$.images') = 'ARRAY'),
e AS (SELECT path, unnest(imgs) AS entry, generate_subscripts(imgs, 1) - 1 AS image_index FROM s),
p AS (
  SELECT path, image_index,
         CASE WHEN json_type(entry) = 'VARCHAR' THEN
                CASE WHEN json_valid(json_extract_string(entry, '$')) THEN json_extract_string(entry, '$')::JSON END
              ELSE entry END AS entry
  FROM e),
o AS (
  SELECT path, image_index, coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(entry) = 'OBJECT' THEN json_extract_string(entry, '$.image_base64') END AS image_base64
  FROM p WHERE entry IS NOT NULL)
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, CAST(image_index AS INTEGER) AS image_index,
       image_base64, is_object
FROM o WHERE NOT is_object OR length(coalesce(image_base64, '')) > 0
"""

# Decoded size, or the reason an entry cannot be decoded.
DECODED_ENTRIES_SQL = f"""
WITH c AS (
  SELECT path, file_name, image_index, is_object,
         regexp_replace(regexp_replace(image_base64, '^data:image/[^;]+;base64,', ''),
                        '[^A-Za-z0-9+/=]', '', 'g') AS clean
  FROM ({IMAGE_ENTRIES_SQL}))
SELECT path, file_name, image_index,
       CASE WHEN NOT is_object THEN 'image entry is not an object'
            WHEN clean IS NULL THEN 'no image payload'
            WHEN length(clean) % 4 <> 0 THEN format('invalid base64: length {{}} is not a multiple of 4', length(clean))
            WHEN try(from_base64(clean)) IS NULL THEN 'invalid base64 payload' END AS error,
       CASE WHEN is_object AND length(clean) % 4 = 0 THEN CAST(octet_length(try(from_base64(clean))) AS INTEGER)
       END AS n_bytes
FROM c
"""

DECODED_IMAGES_SQL = f"SELECT path, image_index, n_bytes, error FROM ({DECODED_ENTRIES_SQL})"

SMALL_IMAGES_FILTERED_SQL = f"""
SELECT path, file_name, image_index, n_bytes FROM ({DECODED_ENTRIES_SQL}) WHERE error IS NULL AND n_bytes >= 5000
"""


# Kept (at least 5,000 bytes) and warned entries of the MIXED files whose second parse is usable.
EXTRACTED_IMAGES_SQL = f"""
WITH mx AS (SELECT m.file_name, w.path, m.n_image_entries FROM ({MIXED_CONTENT_SQL}) m
            JOIN ({files.WINNERS_SQL}) w USING (file_name) WHERE NOT m.failed)
SELECT mx.file_name, d.image_index, d.n_bytes,
       CASE WHEN d.error IS NOT NULL THEN
         left(format('{{}} (entry {{}} of {{}})', d.error, d.image_index, mx.file_name), 150) END AS warning
FROM mx JOIN ({DECODED_ENTRIES_SQL}) d ON d.path = mx.path
WHERE d.error IS NOT NULL OR d.n_bytes >= 5000
"""

IMAGE_WARNINGS_SQL = f"""
SELECT file_name, image_index, warning FROM ({EXTRACTED_IMAGES_SQL}) WHERE warning IS NOT NULL
"""

IMAGE_YIELD_SQL = f"""
WITH mx AS (SELECT file_name, n_image_entries FROM ({MIXED_CONTENT_SQL}) WHERE NOT failed),
x AS (SELECT file_name, count(*) FILTER (WHERE warning IS NULL) AS n_kept,
             count(*) FILTER (WHERE warning IS NOT NULL) AS n_warned
      FROM ({EXTRACTED_IMAGES_SQL}) GROUP BY file_name)
SELECT mx.file_name, CAST(mx.n_image_entries AS INTEGER) AS n_entries, coalesce(x.n_kept, 0) AS n_kept,
       coalesce(x.n_warned, 0) AS n_warned,
       mx.n_image_entries - coalesce(x.n_kept, 0) - coalesce(x.n_warned, 0) AS n_dropped
FROM mx LEFT JOIN x USING (file_name)
"""


def _parsed(t: Tables) -> DataFrame:
    return lay.parse_layout_json(lay.latest_layouts(t.layouts))


def parse_layout_json(spark: SparkSession, root: str) -> DataFrame:
    """Content kind and image count of every (path, pass), tolerating bad JSON."""
    return _parsed(Tables(spark, root)).select("path", "pass", "content_kind", "n_images", "failed")


def flatten_layout_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Text and image flag of block-list layout results."""
    return lay.flatten_layout_blocks(_parsed(Tables(spark, root)))


def detect_image_refs(spark: SparkSession, root: str) -> DataFrame:
    """Text and image-reference flag of layout results whose content is not a list."""
    return lay.detect_image_refs(_parsed(Tables(spark, root)))


def validate_layouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Layout rows that cannot be used, with the reason and the number of identical copies.

    Writes them to ``quarantine`` under ``out`` (a new folder by default) and the usable
    rows, with typed columns, to ``usable``.
    """
    out = out or new_folder(spark, "checked-layouts")
    usable, quarantine = lay.validate_layouts(Tables(spark, root).layouts)
    usable.write.parquet(f"{out}/usable")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def _pdf_winners(t: Tables) -> DataFrame:
    return winners(t).filter(names.route("file_name") == "pdf").select("file_name", "path")


def _classes(t: Tables) -> DataFrame:
    return lay.classify_pdfs(_pdf_winners(t), t.layouts)


def classify_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """Scanned, digital or mixed for every eligible PDF with a first-pass result."""
    return _classes(Tables(spark, root)).select("file_name", "text_len", "has_images", "doc_type", "failed")


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document type of every extracted document: text files and classified PDFs."""
    t = Tables(spark, root)
    w = winners(t).filter(names.route("file_name") == "text").select("file_name", "path")
    text = w.join(src.text_contents(t.uploads), "path").filter(F.col("error").isNull())
    text_rows = text.select("file_name", stripped_length("text").alias("text_len"),
                            F.lit(False).alias("has_images"), F.lit("TEXT").alias("doc_type"))
    pdf_rows = _classes(t).filter(~F.col("failed")).select("file_name", "text_len", "has_images", "doc_type")
    return text_rows.unionByName(pdf_rows)


def ocr_fallback(spark: SparkSession, root: str) -> DataFrame:
    """OCR text of every PDF classified SCANNED."""
    t = Tables(spark, root)
    scanned = _classes(t).filter(F.col("doc_type") == "SCANNED").select("file_name", "path")
    return lay.ocr_fallback(scanned, t.ocr_results).select("file_name", "text", "doc_type", "failed")


def _mixed(t: Tables) -> DataFrame:
    m = _classes(t).filter(F.col("doc_type") == "MIXED").select("file_name", "path", "text")
    return lay.extract_mixed_content(m, t.layouts)


def extract_mixed_content(spark: SparkSession, root: str) -> DataFrame:
    """Text and image-entry count of every MIXED PDF from its second parse."""
    return _mixed(Tables(spark, root)).select("file_name", "text", "n_image_entries", "failed")


def _second_pass(t: Tables) -> DataFrame:
    p = _parsed(t).filter((F.col("pass") == 2) & ~F.col("failed") & F.col("images").isNotNull())
    return p.select("path", names.basename("path").alias("file_name"), "images")


def explode_images(spark: SparkSession, root: str) -> DataFrame:
    """One row per usable entry of every second-pass image list."""
    return img.explode_images(_second_pass(Tables(spark, root))).select(
        "path", "file_name", "image_index", "image_base64", "is_object")


def decode_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded size or decoding error of every exploded image entry."""
    ex = img.explode_images(_second_pass(Tables(spark, root)))
    return img.decode_images(ex).select("path", "image_index", "n_bytes", "error")


def filter_small_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images of at least 5,000 bytes, of every path."""
    decoded = img.decode_images(img.explode_images(_second_pass(Tables(spark, root)))).filter(F.col("error").isNull())
    return img.filter_small_images(decoded).select("path", "file_name", "image_index", "n_bytes")


def _extracted(t: Tables) -> DataFrame:
    return img.extract_images(_mixed(t))


def extract_images(spark: SparkSession, root: str) -> DataFrame:
    """Kept and warned images of every usable MIXED PDF; kept ones are written as files."""
    t = Tables(spark, root)
    ex = _extracted(t)
    out = new_folder(spark, "image-files")
    img.write_image_files(ex.filter(F.col("warning").isNull()), out).write.mode("overwrite") \
        .parquet(f"{out}/_manifest")
    return ex.select("file_name", "image_index", "n_bytes", "warning")


def collect_image_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Images skipped with a reason, without failing their document."""
    return img.collect_image_warnings(_extracted(Tables(spark, root)))


def image_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per usable MIXED PDF: entries kept, warned about and dropped silently."""
    t = Tables(spark, root)
    return img.image_yield(_mixed(t), _extracted(t))


def _kept_vectors(t: Tables) -> DataFrame:
    kept = _extracted(t).filter(F.col("warning").isNull())
    return embed_images_op(kept)


def embed_images(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair histogram vector of every kept image."""
    return _kept_vectors(Tables(spark, root)).select("file_name", "image_index", "image_vector")


def store_image_vectors(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Appends the vector of every kept image not stored yet; returns the stored vectors."""
    store = store or Store(spark, new_folder(spark, "store"))
    return store.append("image_vectors", ingest.store_image_vectors(
        _kept_vectors(Tables(spark, root)), store.read("image_vectors"), config.DEFAULT.stage_prefix, RUN_CLOCK,
        config.DEFAULT.image_dim), RUN_CLOCK)


def write_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every kept image as a PNG-named file and return the manifest."""
    t = Tables(spark, root)
    kept = _extracted(t).filter(F.col("warning").isNull())
    out = new_folder(spark, "image-files")
    manifest = f"{out}/_manifest"
    img.write_image_files(kept, out).write.mode("overwrite").parquet(manifest)
    return spark.read.parquet(manifest)


# Scanned PDFs without a usable OCR result for their own path.
OCR_CANDIDATES_SQL = f"""
SELECT s.file_name, w.path, CASE WHEN o.path IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM ({OCR_TEXT_SQL}) s JOIN ({files.WINNERS_SQL}) w USING (file_name) LEFT JOIN ocr_results o ON o.path = w.path
WHERE s.failed
"""


def ocr_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Scanned PDFs to send to OCR before the next run, and why."""
    t = Tables(spark, root)
    scanned = _classes(t).filter(F.col("doc_type") == "SCANNED").select("file_name", "path")
    results = t.ocr_results.select("path", (F.col("error").isNull() & F.col("ocr_json").isNotNull()).alias("usable"))
    return (scanned.join(results, "path", "left").filter(~F.coalesce("usable", F.lit(False)))
            .select("file_name", "path", F.when(F.col("usable").isNull(), "missing").otherwise("failed").alias("reason")))


def usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Metered pages and tokens per calendar month and document type, for billing trends.

    A PDF's type is that of its own first parse; without a usable one it is UNKNOWN,
    like files of other kinds.
    """
    t = Tables(spark, root)
    lower = F.lower("path")
    pdfs = t.usage_meter.filter(lower.endswith(".pdf")).select(F.col("path").alias("file_name"), "path")
    types = lay.classify_pdfs(pdfs, t.layouts).select("path", F.col("doc_type").alias("parsed_type"))
    doc_type = F.when(lower.endswith(".txt") | lower.endswith(".md"), "TEXT").otherwise(
        F.coalesce("parsed_type", F.lit("UNKNOWN")))
    total = lambda c: F.sum(F.coalesce(F.col(c).cast("bigint"), F.lit(0))).alias(c)
    return (t.usage_meter.join(types, "path", "left")
            .groupBy(F.trunc("metered_at", "month").alias("month"), doc_type.alias("doc_type"))
            .agg(F.count("*").alias("n_files"), total("n_pages"), total("text_tokens"), total("image_tokens"))
            .withColumnRenamed("n_pages", "pages"))


# Eligible PDFs whose first parse, or second parse if they are mixed, is missing or failed.
PARSER_REQUESTS_SQL = f"""
WITH pdf AS (SELECT * FROM ({files.WINNERS_SQL}) WHERE lower(file_name) LIKE '%.pdf')
SELECT file_name, path, 1 AS pass, CASE WHEN c.file_name IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM pdf LEFT JOIN ({CLASSIFIED_PDFS_SQL}) c USING (file_name) WHERE c.file_name IS NULL OR c.failed
UNION ALL
SELECT file_name, path, 2, CASE WHEN path IN (SELECT path FROM layouts WHERE pass = 2) THEN 'failed' ELSE 'missing' END
FROM pdf JOIN ({MIXED_CONTENT_SQL}) m USING (file_name) WHERE m.failed
"""


def parser_requests(spark: SparkSession, root: str) -> DataFrame:
    """PDFs to send to the parser before the next run: ``pass`` 2 asks for their images too.

    The ledger is not asked, so PDFs that a run marked INDEXED without ever having a
    parser result are listed as well.
    """
    t = Tables(spark, root)
    classes = _classes(t).select("path", "failed")
    first = (_pdf_winners(t).join(classes, "path", "left").filter(F.coalesce("failed", F.lit(True)))
             .select("file_name", "path", F.lit(1).alias("pass")))
    second = _mixed(t).filter("failed").select("file_name", "path", F.lit(2).alias("pass"))
    parsed = t.layouts.select("path", "pass", F.lit(True).alias("parsed")).distinct()
    return first.unionByName(second).join(parsed, ["path", "pass"], "left").select(
        "file_name", "path", "pass", F.when(F.col("parsed"), "failed").otherwise("missing").alias("reason"))
