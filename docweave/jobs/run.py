"""Jobs of the ingestion run and its reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave import config
from docweave.jobs import files, layouts, search
from docweave.jobs.common import RUN_CLOCK, first_run_inputs, first_run_plan, stored_inputs
from docweave.operators import discover
from docweave.plans import ingest
from docweave.plans.report import run_report as build_report
from docweave.plans.report import summarize_runs
from docweave.plans.retrieval import search_store
from docweave.plans.store import Store
from docweave.session import new_folder
from docweave.sources.tables import Tables

LEDGER_OUT = ["file_name", "status", "error_msg", "source_type"]


# A first run's successful outcomes: queued names with their type and full extracted text.
RUN_OUTCOMES_SQL = f"""
WITH q AS ({files.DISCOVERED_FILES_SQL}),
qc AS (SELECT q.file_name, q.path, u.content FROM q JOIN uploads u ON u.path = q.path),
pdf AS (SELECT file_name, path FROM qc WHERE lower(file_name) LIKE '%.pdf'),
cls AS (SELECT c.file_name, c.doc_type, pdf.path FROM ({layouts.CLASSIFIED_PDFS_SQL}) c
        JOIN pdf USING (file_name) WHERE NOT c.failed),
first AS (SELECT path, text FROM ({layouts.LAYOUT_TEXT_SQL}) WHERE pass = 1)
SELECT file_name, path, 'TEXT' AS doc_type, try(decode(content)) AS text FROM qc
WHERE regexp_matches(lower(file_name), '\\.(txt|md)$') AND try(decode(content)) IS NOT NULL
UNION ALL
SELECT cls.file_name, path, 'DIGITAL', first.text FROM cls JOIN first USING (path) WHERE cls.doc_type = 'DIGITAL'
UNION ALL
SELECT o.file_name, pdf.path, 'SCANNED', o.text FROM ({layouts.OCR_TEXT_SQL}) o JOIN pdf USING (file_name)
WHERE NOT o.failed
UNION ALL
SELECT m.file_name, pdf.path, 'MIXED', m.text FROM ({layouts.MIXED_CONTENT_SQL}) m JOIN pdf USING (file_name)
WHERE NOT m.failed
"""

# Queued names that fail: unreadable or non-UTF-8 text, unreadable PDFs, and PDFs whose
# classification, OCR or second parse fails.
RUN_FAILED_SQL = f"""
WITH q AS ({files.DISCOVERED_FILES_SQL}),
qc AS (SELECT q.file_name, q.path, u.content FROM q JOIN uploads u ON u.path = q.path),
pdf AS (SELECT file_name FROM qc WHERE lower(file_name) LIKE '%.pdf')
SELECT file_name FROM qc WHERE lower(file_name) NOT LIKE '%.pdf' AND try(decode(content)) IS NULL
UNION SELECT file_name FROM qc WHERE lower(file_name) LIKE '%.pdf' AND content IS NULL
UNION SELECT c.file_name FROM ({layouts.CLASSIFIED_PDFS_SQL}) c JOIN pdf USING (file_name) WHERE c.failed
UNION SELECT o.file_name FROM ({layouts.OCR_TEXT_SQL}) o JOIN pdf USING (file_name) WHERE o.failed
UNION SELECT m.file_name FROM ({layouts.MIXED_CONTENT_SQL}) m JOIN pdf USING (file_name) WHERE m.failed
"""

# The message of each queued name whose extraction fails, by the step where it fails.
EXTRACTION_FAILURES_SQL = f"""
WITH q AS ({files.DISCOVERED_FILES_SQL}),
qc AS (SELECT q.file_name, q.path, u.content FROM q JOIN uploads u ON u.path = q.path),
pdf AS (SELECT file_name, path FROM qc WHERE lower(file_name) LIKE '%.pdf'),
l1 AS (SELECT path, error FROM ({layouts.LATEST_LAYOUTS_SQL}) WHERE pass = 1),
l2 AS (SELECT path, error FROM ({layouts.LATEST_LAYOUTS_SQL}) WHERE pass = 2),
o AS (SELECT path, ocr_json, error FROM ocr_results)
SELECT file_name, CASE WHEN content IS NULL THEN 'file could not be read: no content'
                       ELSE 'file is not valid UTF-8 text' END AS error
FROM qc WHERE lower(file_name) NOT LIKE '%.pdf' AND try(decode(content)) IS NULL
UNION ALL
SELECT c.file_name, coalesce(l1.error, 'parser result is not a JSON object')
FROM ({layouts.CLASSIFIED_PDFS_SQL}) c JOIN pdf USING (file_name) JOIN l1 ON l1.path = pdf.path WHERE c.failed
UNION ALL
SELECT s.file_name, CASE WHEN o.path IS NULL THEN 'no OCR result for this file'
                         WHEN o.error IS NOT NULL THEN o.error ELSE 'OCR returned no result' END
FROM ({layouts.OCR_TEXT_SQL}) s JOIN pdf USING (file_name) LEFT JOIN o ON o.path = pdf.path WHERE s.failed
UNION ALL
SELECT m.file_name, CASE WHEN l2.path IS NULL THEN 'no image-extraction result for this file'
                         ELSE coalesce(l2.error, 'parser result is not a JSON object') END
FROM ({layouts.MIXED_CONTENT_SQL}) m JOIN pdf USING (file_name) LEFT JOIN l2 ON l2.path = pdf.path WHERE m.failed
"""

# The same, with the PDFs that were parsed but whose bytes cannot be read.
RUN_FAILURES_SQL = f"""
WITH e AS ({EXTRACTION_FAILURES_SQL})
SELECT * FROM e
UNION ALL
SELECT q.file_name, 'file could not be read: no content'
FROM ({files.DISCOVERED_FILES_SQL}) q JOIN uploads u ON u.path = q.path
WHERE lower(q.file_name) LIKE '%.pdf' AND u.content IS NULL AND q.file_name NOT IN (SELECT file_name FROM e)
"""

RECORDED_ERRORS_SQL = f"""
SELECT file_name, 'ERROR' AS status, left(error, 2000) AS error_msg, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM ({EXTRACTION_FAILURES_SQL})
"""

# The ledger after a first run: queued names end ERROR (with the message) or INDEXED, other
# names keep their latest row, PAGINATED and EMBEDDED advancing to INDEXED.
INGEST_RUN_LEDGER_SQL = f"""
WITH prior AS (
  SELECT file_name, status, error_msg, source_type FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY updated_at DESC, status DESC NULLS LAST,
             file_size DESC NULLS LAST, file_md5 DESC NULLS LAST, source_type DESC NULLS LAST,
             error_msg DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM ingest_log) WHERE rn = 1),
q AS (SELECT file_name FROM ({files.DISCOVERED_FILES_SQL})),
f AS ({RUN_FAILURES_SQL})
SELECT q.file_name, CASE WHEN f.file_name IS NOT NULL THEN 'ERROR' ELSE 'INDEXED' END AS status,
       left(f.error, 2000) AS error_msg, coalesce(prior.source_type, 'stage') AS source_type
FROM q LEFT JOIN f USING (file_name) LEFT JOIN prior USING (file_name)
UNION ALL
SELECT file_name, CASE WHEN status IN ('PAGINATED', 'EMBEDDED') THEN 'INDEXED' ELSE status END,
       error_msg, source_type
FROM prior WHERE file_name NOT IN (SELECT file_name FROM q)
"""

RETRIED_FILES_SQL = f"""
WITH p AS (SELECT file_name, min(created_at) AS created_at FROM ingest_log GROUP BY file_name
           HAVING bool_and(status = 'ERROR'))
SELECT r.file_name, r.status, r.error_msg, p.created_at
FROM p JOIN ({files.DISCOVERED_FILES_SQL}) q USING (file_name) JOIN ({INGEST_RUN_LEDGER_SQL}) r USING (file_name)
"""


# Status of every name after a first run: queued names end ERROR or INDEXED; other names keep
# their latest status, PAGINATED and EMBEDDED advancing to INDEXED.
RUN_STATUS_SQL = f"""
WITH prior AS (
  SELECT file_name, status FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY updated_at DESC, status DESC) AS rn
    FROM ingest_log) WHERE rn = 1),
q AS (SELECT file_name FROM ({files.DISCOVERED_FILES_SQL})),
f AS ({RUN_FAILED_SQL})
SELECT q.file_name, CASE WHEN f.file_name IS NOT NULL THEN 'ERROR' ELSE 'INDEXED' END AS status
FROM q LEFT JOIN f USING (file_name)
UNION ALL
SELECT file_name, CASE WHEN status IN ('PAGINATED', 'EMBEDDED') THEN 'INDEXED' ELSE status END
FROM prior WHERE file_name NOT IN (SELECT file_name FROM q)
"""

# Rows a first run writes to the parsed table: text capped at 50,000 code points.
STORED_PARSED_SQL = f"""
SELECT file_name, regexp_replace(file_name, '\\.(pdf|txt|md)$', '') AS doc_page_key, 1 AS page_number,
       '/stage/' AS stage_prefix, left(text, 50000) AS text, doc_type,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM ({RUN_OUTCOMES_SQL})
"""

# Corpus rows of a first run: stored texts that are not empty, with their hashed vectors.
SEARCH_CORPUS_SQL = f"""
WITH p AS (SELECT file_name, text FROM ({STORED_PARSED_SQL}) WHERE length(text) > 0),
v AS ({search.dense_hashed_sql("SELECT file_name, text FROM (" + STORED_PARSED_SQL + ") WHERE length(text) > 0",
                               "file_name", "text", "file_name")})
SELECT p.file_name, 1 AS page_number, v.vector AS vector_main, p.text, p.file_name AS image_filepath,
       regexp_replace(p.file_name, '\\.(pdf|txt|md)$', '') AS source_doc,
       TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM p JOIN v USING (file_name)
"""


# Kept images per MIXED file: each gets one image vector.
KEPT_IMAGES_SQL = f"""
SELECT file_name, count(*) AS n_img FROM ({layouts.EXTRACTED_IMAGES_SQL}) WHERE warning IS NULL GROUP BY file_name
"""

PROCESSING_CALLS_SQL = f"""
SELECT o.file_name, o.path, o.doc_type,
       CASE o.doc_type WHEN 'TEXT' THEN 0 WHEN 'MIXED' THEN 2 ELSE 1 END AS layout_calls,
       CASE WHEN o.doc_type = 'SCANNED' THEN 1 ELSE 0 END AS ocr_calls,
       1 AS text_embeds,
       CAST(CASE WHEN o.doc_type = 'MIXED' THEN coalesce(k.n_img, 0) ELSE 0 END AS BIGINT) AS image_embeds
FROM ({RUN_OUTCOMES_SQL}) o LEFT JOIN ({KEPT_IMAGES_SQL}) k USING (file_name)
"""

COUNT_PROCESSING_CALLS_SQL = f"""
SELECT file_name, doc_type, layout_calls, ocr_calls, text_embeds, image_embeds FROM ({PROCESSING_CALLS_SQL})
"""

ESTIMATED_COST_SQL = f"""
WITH c AS (
  SELECT p.file_name, p.doc_type, u.n_pages,
         coalesce(u.n_pages, 0) * (p.layout_calls * 3.66 + p.ocr_calls * 0.68) / 1000 AS parse_credits,
         coalesce(u.text_tokens, 0) * 0.03 / 1e6 + coalesce(u.image_tokens, 0) * 0.06 / 1e6 AS embed_credits
  FROM ({PROCESSING_CALLS_SQL}) p JOIN usage_meter u ON u.path = p.path)
SELECT file_name, doc_type, n_pages, parse_credits, embed_credits, parse_credits + embed_credits AS credits,
       (parse_credits + embed_credits) * 2.0 AS usd
FROM c
"""

COST_PER_DOCUMENT_SQL = f"""
SELECT file_name, doc_type, parse_credits, embed_credits, credits, usd FROM ({ESTIMATED_COST_SQL})
"""

COST_BY_DOC_TYPE_SQL = f"""
SELECT doc_type, count(*) AS n_files, CAST(sum(coalesce(n_pages, 0)) AS BIGINT) AS pages,
       sum(credits) AS credits, sum(usd) AS usd
FROM ({ESTIMATED_COST_SQL}) GROUP BY doc_type
"""

DOCUMENT_DIAGNOSTICS_SQL = f"""
SELECT c.file_name, c.text_len, c.has_images, c.doc_type,
       CAST(CASE WHEN c.doc_type = 'MIXED' AND c.file_name NOT IN (SELECT file_name FROM ({EXTRACTION_FAILURES_SQL}))
                 THEN coalesce(k.n_img, 0) ELSE 0 END AS BIGINT) AS n_image_vectors
FROM ({layouts.CLASSIFIED_PDFS_SQL}) c
JOIN ({files.DISCOVERED_FILES_SQL}) q USING (file_name)
LEFT JOIN ({KEPT_IMAGES_SQL}) k USING (file_name)
WHERE NOT c.failed
"""

PARSED_NOT_IN_CORPUS_SQL = f"""
SELECT file_name, doc_type FROM ({STORED_PARSED_SQL}) WHERE text IS NULL OR length(text) = 0
"""

INDEXED_NOT_SEARCHABLE_SQL = f"""
WITH p AS ({STORED_PARSED_SQL})
SELECT s.file_name,
       CASE WHEN s.file_name IN (SELECT file_name FROM p WHERE text IS NULL OR length(text) = 0)
            THEN 'empty_text' ELSE 'not_in_run' END AS reason
FROM ({RUN_STATUS_SQL}) s
WHERE s.status = 'INDEXED'
  AND s.file_name NOT IN (SELECT file_name FROM p WHERE length(text) > 0)
"""

COUNT_BY_DOC_TYPE_SQL = f"SELECT doc_type, count(*) AS n_files FROM ({RUN_OUTCOMES_SQL}) GROUP BY doc_type"

TRUNCATED_DOCUMENTS_SQL = f"""
SELECT file_name, doc_type, length(text) AS full_len, least(length(text), 50000) AS stored_len,
       length(text) - least(length(text), 50000) AS lost_chars
FROM ({RUN_OUTCOMES_SQL}) WHERE length(text) > 8000
"""


def _fresh_run(spark: SparkSession, root: str, stop_before_commit: bool = False,
               store: Store | None = None) -> tuple[Store, ingest.RunResult]:
    store = store or Store(spark, new_folder(spark, "store"))
    base = first_run_inputs(spark, Tables(spark, root))
    result = ingest.run_ingestion(spark, store, lambda s: stored_inputs(base, s), RUN_CLOCK,
                                  stop_before_commit=stop_before_commit, write_images_to=store.path("files"))
    return store, result


def ingest_run(spark: SparkSession, root: str) -> DataFrame:
    """One full run over the file area; returns the committed ledger."""
    _, result = _fresh_run(spark, root)
    return result.ledger.select(*LEDGER_OUT)


def resume_after_crash(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped before its commit, then restarted: the ledger of one clean run."""
    store, stopped = _fresh_run(spark, root, stop_before_commit=True)
    if store.ledger() is not None:
        raise RuntimeError("an uncommitted run became visible to readers")
    _, result = _fresh_run(spark, root, store=store)
    return result.ledger.select(*LEDGER_OUT)


def store_parsed(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Appends every successfully extracted document not stored yet; returns the parsed table."""
    store = store or Store(spark, new_folder(spark, "store"))
    return store.append("parsed", first_run_plan(spark, root, store=store).parsed_new, RUN_CLOCK)


def build_search_corpus(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Appends a search row for every parsed document with text and none yet; returns the corpus."""
    store = store or Store(spark, new_folder(spark, "store"))
    return store.append("corpus", first_run_plan(spark, root, store=store).corpus_new, RUN_CLOCK)


# The questions answered from the rows that a first run adds to the corpus.
SEARCH_INGESTED_SQL = f"""
WITH documents AS (SELECT file_name AS doc_id, text FROM ({STORED_PARSED_SQL}) WHERE length(text) > 0)
SELECT query_id, rank, doc_id AS file_name, score, text, 1 AS page_number,
       regexp_replace(doc_id, '\\.(pdf|txt|md)$', '') AS source_doc, doc_id AS image_filepath
FROM ({search.hybrid_ranked_sql(5)})
"""


def search_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the file area, then answers every question from the index that the run committed."""
    store, _ = _fresh_run(spark, root)
    questions = Tables(spark, root).search_queries.select("query_id", "query_text")
    return search_store(store, questions).select(
        "query_id", "rank", "file_name", "score", "text", "page_number", "source_doc", "image_filepath")


def ingest_twice(spark: SparkSession, root: str, stop_once: bool = False) -> Store:
    """A store ingested in two runs.

    The first run sees the files modified before April 2026; the second sees them all
    and starts from the ledger and tables that the first left.  With ``stop_once`` the second
    stops before its commit and is started again.
    """
    store = Store(spark, new_folder(spark, "store"))
    base = first_run_inputs(spark, Tables(spark, root))
    early = replace(base, listing=base.listing.filter("modified_at < TIMESTAMP_NTZ '2026-04-01 00:00:00'"))
    second = (base, RUN_CLOCK + timedelta(minutes=5))
    for inputs, now, stop in [(early, RUN_CLOCK, False), *[(*second, True)] * stop_once, (*second, False)]:
        ingest.run_ingestion(spark, store, lambda s: stored_inputs(inputs, s), now, stop_before_commit=stop)
    return store


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """What each committed run queued, stored and failed, for a store ingested in two runs."""
    store = ingest_twice(spark, root)
    return summarize_runs(store.commits(), store.read_by_run("report"))


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """Parsed documents that never reached the search corpus."""
    plan = first_run_plan(spark, root)
    return discover.pending_work(plan.parsed_new, plan.corpus_new).select("file_name", "doc_type")


def indexed_not_searchable(spark: SparkSession, root: str) -> DataFrame:
    """Names the ledger marks INDEXED that have no search-corpus row."""
    plan = first_run_plan(spark, root)
    indexed = plan.ledger_after.filter(F.col("status") == "INDEXED").select("file_name")
    missing = indexed.join(plan.corpus_new.select("file_name"), "file_name", "left_anti")
    empty_text = plan.parsed_new.filter(F.coalesce(F.length("text"), F.lit(0)) == 0) \
        .select("file_name", F.lit(True).alias("_empty"))
    return missing.join(empty_text, "file_name", "left").select(
        "file_name", F.when(F.col("_empty"), F.lit("empty_text")).otherwise(F.lit("not_in_run")).alias("reason"))


def retry_failed_files(spark: SparkSession, root: str) -> DataFrame:
    """Previously failed names re-queued by a run, with their new outcome."""
    t = Tables(spark, root)
    plan = first_run_plan(spark, root)
    prior = (t.ingest_log.groupBy("file_name")
             .agg(F.min("created_at").alias("created_at"),
                  F.bool_and(F.col("status") == "ERROR").alias("all_error"))
             .filter(F.col("all_error")))
    retried = prior.join(plan.queued.select("file_name"), "file_name", "left_semi")
    return retried.join(plan.ledger_after.select("file_name", "status", "error_msg"), "file_name").select(
        "file_name", "status", "error_msg", "created_at")


def count_by_doc_type(spark: SparkSession, root: str) -> DataFrame:
    """Files processed successfully per document type."""
    plan = first_run_plan(spark, root)
    return plan.outcomes.filter(~F.col("failed")).groupBy("doc_type").agg(F.count("*").alias("n_files"))


def _stored_image_counts(plan) -> DataFrame:
    return plan.image_vectors_new.groupBy("file_name").agg(
        F.countDistinct("image_index").alias("n_image_vectors"))


def document_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Classification evidence per queued PDF, with its stored image count."""
    plan = first_run_plan(spark, root)
    pdfs = plan.outcomes.filter((F.col("route") == "pdf") & F.col("text_len").isNotNull())
    j = pdfs.join(_stored_image_counts(plan), "file_name", "left")
    return j.select("file_name", "text_len", "has_images", "doc_type",
                    F.coalesce(F.col("n_image_vectors"), F.lit(0)).cast("bigint").alias("n_image_vectors"))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """What a first run did, event by event, in the order of its steps."""
    plan = first_run_plan(spark, root)
    return build_report(plan.queued, plan.outcomes, plan.extracted_images, plan.image_vectors_new) \
        .orderBy("step", "event", "file_name", "image_index")


# Calls each document type needs: layout parses, OCR passes, text embeddings.
CALLS_PER_TYPE = [("TEXT", 0, 0, 1), ("DIGITAL", 1, 0, 1), ("SCANNED", 1, 1, 1), ("MIXED", 2, 0, 1)]


def _processing_calls(spark: SparkSession, plan) -> DataFrame:
    calls = F.broadcast(spark.createDataFrame(
        CALLS_PER_TYPE, "doc_type string, layout_calls int, ocr_calls int, text_embeds int"))
    ok = plan.outcomes.filter(~F.col("failed")).select("file_name", "path", "doc_type")
    j = ok.join(calls, "doc_type").join(
        plan.image_vectors_new.groupBy("file_name").agg(F.count("*").alias("n_img")), "file_name", "left")
    return j.select("file_name", "path", "doc_type", "layout_calls", "ocr_calls", "text_embeds",
                    F.when(F.col("doc_type") == "MIXED", F.coalesce(F.col("n_img"), F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("image_embeds"))


def count_processing_calls(spark: SparkSession, root: str) -> DataFrame:
    """Parser, OCR and embedding calls of every successfully processed file."""
    return _processing_calls(spark, first_run_plan(spark, root)).drop("path")


def _estimate(spark: SparkSession, root: str) -> DataFrame:
    plan = first_run_plan(spark, root)
    usage = Tables(spark, root).usage_meter.select("path", "n_pages", "text_tokens", "image_tokens")
    j = _processing_calls(spark, plan).join(usage, "path")
    pages = F.coalesce(F.col("n_pages"), F.lit(0)).cast("double")
    parse = pages * (F.col("layout_calls") * config.LAYOUT_CREDITS_PER_1000_PAGES
                     + F.col("ocr_calls") * config.OCR_CREDITS_PER_1000_PAGES) / 1000
    embed = (F.coalesce(F.col("text_tokens"), F.lit(0)) * config.TEXT_EMBED_CREDITS_PER_1M_TOKENS / 1e6
             + F.coalesce(F.col("image_tokens"), F.lit(0)) * config.IMAGE_EMBED_CREDITS_PER_1M_TOKENS / 1e6)
    return j.select("file_name", "doc_type", "n_pages", parse.alias("parse_credits"),
                    embed.alias("embed_credits")) \
        .withColumn("credits", F.col("parse_credits") + F.col("embed_credits")) \
        .withColumn("usd", F.col("credits") * config.USD_PER_CREDIT)


def estimate_cost(spark: SparkSession, root: str) -> DataFrame:
    """Credits and dollars per processed document from metered pages and tokens."""
    return _estimate(spark, root).drop("n_pages")


def cost_by_doc_type(spark: SparkSession, root: str) -> DataFrame:
    """Documents, pages, credits and dollars per document type."""
    return _estimate(spark, root).groupBy("doc_type").agg(
        F.count("*").alias("n_files"), F.sum(F.coalesce(F.col("n_pages"), F.lit(0))).cast("bigint").alias("pages"),
        F.sum("credits").alias("credits"), F.sum("usd").alias("usd"))


def truncated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents longer than the embedding cap, with the characters lost."""
    plan = first_run_plan(spark, root)
    s = config.DEFAULT
    ok = plan.outcomes.filter(~F.col("failed")).withColumn("full_len", F.length("text").cast("bigint"))
    return ok.filter(F.col("full_len") > s.embed_text_chars).select(
        "file_name", "doc_type", "full_len",
        F.least(F.col("full_len"), F.lit(s.stored_text_chars).cast("bigint")).alias("stored_len"),
        (F.col("full_len") - F.least(F.col("full_len"), F.lit(s.stored_text_chars).cast("bigint")))
        .alias("lost_chars"))
