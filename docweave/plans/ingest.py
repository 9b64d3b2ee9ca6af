"""One ingestion run: discover, queue, catalog, parse, classify, embed, index.

:func:`plan_run` builds every step as a lazy DataFrame from the run's
inputs, so the steps can be inspected or tested on their own.
:func:`run_ingestion` executes a plan against a :class:`Store`: it
materialises the per-file outcomes once (so parser results are not
recomputed per branch), appends to the data tables, writes the changed ledger
rows and an index segment for the new documents, and commits last.

Routing, per queued file:

* ``.txt`` / ``.md`` are decoded as UTF-8 (TEXT);
* PDFs take their first layout result; stripped text under the threshold is
  SCANNED and replaced by OCR text, text without images is DIGITAL, text
  with images is MIXED and takes text and images from a second parse.

Any failure (unreadable content, bad UTF-8, parser or OCR error, a result
that is not an object) marks only that file ERROR; the run goes on.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import names
from docweave.functions.text import cap, stripped_length
from docweave.operators import discover, images, layout, ledger as led
from docweave.operators.embed import embed_images, embed_text
from docweave.plans.store import FILE_TABLES
from docweave.sources.files import content_hashes, text_contents, unreadable_pdfs

OUTCOME_SCHEMA = ("file_name string, path string, route string, doc_type string, text string, "
                  "text_len int, has_images boolean, n_image_entries int, failed boolean, error string, unreadable boolean")

# Stores a step's rows under a name and returns them as stored, so that later steps do not compute them again.
Keep = Callable[[DataFrame, str], DataFrame]

NO_CONTENT_ERROR = "file could not be read: no content"


@dataclass
class RunInputs:
    """Everything a run reads.  ``layouts``/``ocr`` are the parser and OCR
    results per path (see :mod:`docweave.operators.extract` to produce them
    from file bytes with a callable)."""

    listing: DataFrame
    layouts: DataFrame
    ocr: DataFrame
    ledger: DataFrame
    catalog: DataFrame
    parsed: DataFrame
    image_vectors: DataFrame
    corpus: DataFrame


@dataclass
class RunPlan:
    now: _dt.datetime
    settings: config.Settings
    queued: DataFrame
    ledger_before: DataFrame
    catalog_new: DataFrame
    outcomes: DataFrame
    pdf_classes: DataFrame
    mixed: DataFrame
    extracted_images: DataFrame
    image_vectors_new: DataFrame
    parsed_new: DataFrame
    corpus_new: DataFrame
    failures: DataFrame
    ledger_after: DataFrame


def plan_run(inputs: RunInputs, now: _dt.datetime,
             settings: config.Settings = config.DEFAULT, queued: DataFrame | None = None,
             keep: Keep = lambda rows, name: rows) -> RunPlan:
    """Plan of one run, lazy unless ``keep`` stores rows.  ``queued`` overrides discovery (used by streaming)."""
    prior = led.latest_per_name(inputs.ledger)
    if queued is None:
        queued = discover.discover_files(inputs.listing, inputs.ledger, settings.page_match, settings)
    ledger_q = led.upsert_ledger(prior, queued, now)
    ledger_ready = led.advance_status(ledger_q, "PAGINATED", now, files=queued)
    catalog_new = discover.register_documents(queued, inputs.catalog, settings.stage_prefix, now)

    work = queued.withColumn("route", names.route("file_name"))
    outcomes = plan_outcomes(work.select("path", "file_name", "route"), inputs.listing, inputs.layouts, inputs.ocr,
                             settings, keep)
    pdf_classes, mixed = outcomes.pdf_classes, outcomes.mixed
    extracted = images.extract_images(mixed, settings)
    kept = extracted.filter(F.col("warning").isNull())
    image_vectors_new = store_image_vectors(embed_images(kept, settings=settings), inputs.image_vectors,
                                            settings.stage_prefix, now, settings.image_dim)
    parsed_new = store_parsed(outcomes.rows, inputs.parsed, settings, now)
    all_parsed = inputs.parsed.unionByName(parsed_new)
    corpus_new = build_search_corpus(all_parsed, inputs.corpus, now, settings)
    failures = outcomes.rows.filter(F.col("failed")).select("file_name", "error")
    ledger_err = led.record_file_errors(ledger_ready, ledger_errors(outcomes.rows), now, settings.error_chars)
    ledger_after = led.bulk_advance(ledger_err, now)
    return RunPlan(now, settings, queued, prior, catalog_new, outcomes.rows, pdf_classes, mixed,
                   extracted, image_vectors_new, parsed_new, corpus_new, failures, ledger_after)


@dataclass
class Outcomes:
    rows: DataFrame
    pdf_classes: DataFrame
    mixed: DataFrame


def plan_outcomes(files: DataFrame, listing: DataFrame, layouts: DataFrame, ocr: DataFrame,
                  settings: config.Settings = config.DEFAULT, keep: Keep = lambda rows, name: rows) -> Outcomes:
    """Per-file extraction outcome of ``files`` (``file_name, path, route``), whose bytes are in ``listing``.

    Returns the outcome rows (schema :data:`OUTCOME_SCHEMA`), the PDF
    classification and the MIXED rows with their second-pass image lists.  Several
    branches read these two, so they go through ``keep``.
    """
    text_rows = files.filter(F.col("route") == "text").join(text_contents(listing), "path").select(
        "file_name", "path", F.lit("text").alias("route"), "doc_type", "text",
        stripped_length("text").alias("text_len"), F.lit(False).alias("has_images"),
        F.lit(None).cast("int").alias("n_image_entries"),
        F.col("error").isNotNull().alias("failed"), "error")

    pdf_in = files.filter(F.col("route") == "pdf")
    classes = keep(layout.classify_pdfs(pdf_in.select("file_name", "path"), layouts, settings), "classes")

    def rows_of(df: DataFrame, doc_type, text, n_entries=None) -> DataFrame:
        return df.select(
            "file_name", "path", F.lit("pdf").alias("route"), doc_type.alias("doc_type"), text.alias("text"),
            F.col("text_len"), F.col("has_images"),
            (n_entries if n_entries is not None else F.lit(None).cast("int")).alias("n_image_entries"),
            F.col("failed"), F.col("error"))

    class_failed = rows_of(classes.filter(F.col("failed")), F.lit(None).cast("string"),
                           F.lit(None).cast("string"))
    ok = classes.filter(~F.col("failed"))
    digital = rows_of(ok.filter(F.col("doc_type") == "DIGITAL"), F.lit("DIGITAL"), F.col("text"))
    scanned_in = ok.filter(F.col("doc_type") == "SCANNED")
    ocr_out = layout.ocr_fallback(scanned_in.select("file_name", "path"), ocr)
    scanned = rows_of(
        ocr_out.join(scanned_in.select("file_name", "text_len", "has_images"), "file_name"),
        F.lit("SCANNED"), F.col("text"))
    mixed_in = ok.filter(F.col("doc_type") == "MIXED")
    mixed = keep(layout.extract_mixed_content(mixed_in.select("file_name", "path", "text"), layouts), "mixed")
    mixed_rows = rows_of(
        mixed.join(mixed_in.select("file_name", "text_len", "has_images"), "file_name"),
        F.lit("MIXED"), F.col("text"), F.col("n_image_entries"))
    rows = (text_rows.unionByName(class_failed).unionByName(digital).unionByName(scanned)
            .unionByName(mixed_rows))
    # A PDF may have a good parser result although its bytes cannot be read now.
    unreadable = unreadable_pdfs(listing).withColumn("unreadable", F.lit(True))
    rows = (rows.join(unreadable, "path", "left")
            .withColumn("unreadable", F.coalesce("unreadable", F.lit(False))))
    return Outcomes(rows, classes, mixed)


def ledger_errors(outcomes: DataFrame) -> DataFrame:
    """``file_name, error`` of the files a run marks ERROR: failed extraction or unreadable bytes."""
    return (outcomes.filter(F.col("failed") | F.col("unreadable"))
            .select("file_name", F.coalesce("error", F.lit(NO_CONTENT_ERROR)).alias("error")))


def store_parsed(outcomes: DataFrame, parsed: DataFrame, settings: config.Settings,
                 now: _dt.datetime) -> DataFrame:
    """Parsed-table rows for successful outcomes not yet stored, text capped."""
    ok = outcomes.filter(~F.col("failed")).join(parsed.select("file_name"), "file_name", "left_anti")
    return ok.select(
        "file_name", names.document_key("file_name").alias("doc_page_key"),
        F.lit(1).cast("int").alias("page_number"), F.lit(settings.stage_prefix).alias("stage_prefix"),
        cap(F.col("text"), settings.stored_text_chars).alias("text"), "doc_type",
        F.lit(now).cast("timestamp_ntz").alias("created_at"))


def store_image_vectors(vectors: DataFrame, existing: DataFrame, stage_prefix: str, now: _dt.datetime,
                        dim: int) -> DataFrame:
    """Image-vector rows (``file_name, image_index, image_vector``) not yet stored."""
    good = vectors.filter(F.col("image_vector").isNotNull() & (F.size("image_vector") == dim))
    new = good.join(existing.select("file_name", "image_index"), ["file_name", "image_index"], "left_anti")
    return new.select(
        "file_name", "image_index", names.document_key("file_name").alias("doc_page_key"),
        F.lit(1).cast("int").alias("page_number"), F.lit(stage_prefix).alias("stage_prefix"),
        "image_vector", F.lit(now).cast("timestamp_ntz").alias("created_at"))


def build_search_corpus(parsed: DataFrame, corpus: DataFrame, now: _dt.datetime,
                        settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Corpus rows for parsed documents with non-empty text that are not in the corpus yet."""
    new = (parsed.filter(F.col("text").isNotNull() & (F.length("text") > 0))
           .join(corpus.select("file_name"), "file_name", "left_anti"))
    embedded = embed_text(new, "text", "vector_main", settings)
    return embedded.select(
        "file_name", F.lit(1).cast("int").alias("page_number"), "vector_main", "text",
        F.col("file_name").alias("image_filepath"),
        names.document_key("file_name").alias("source_doc"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"))


def make_run_id(now: _dt.datetime, label: str = "run") -> str:
    return f"{label}-{now:%Y%m%dT%H%M%S%f}"


@dataclass
class RunResult:
    run_id: str
    skipped: bool
    ledger: DataFrame
    report: DataFrame | None


def run_ingestion(spark: SparkSession, store, inputs_factory, now: _dt.datetime,
                  settings: config.Settings = config.DEFAULT, run_id: str | None = None,
                  queued: DataFrame | None = None, stop_before_commit: bool = False,
                  write_images_to: str | None = None, replaced: DataFrame | None = None) -> RunResult:
    """Execute one run against ``store`` and commit it.

    ``inputs_factory(store)`` returns the :class:`RunInputs`, reading the
    store's committed tables.  A run id that is already committed is skipped
    (a replayed batch changes nothing).  ``stop_before_commit`` stops after
    the writes and before the commit marker, as a crash would.  ``replaced`` holds
    names (``file_name``) whose stored rows go; those that are not queued leave the ledger too.
    """
    from docweave.plans import report as rep
    from docweave.plans.segments import write_segment
    from docweave.plans.store import _safe

    run_id = _safe(run_id or make_run_id(now))
    if store.is_committed(run_id):
        return RunResult(run_id, True, store.ledger(), None)
    inputs = inputs_factory(store)
    if replaced is not None:
        store.write("replaced", replaced, run_id)
        replaced = store.read("replaced", [run_id])
        left = lambda rows: rows.join(replaced, "file_name", "left_anti").select(*rows.columns)
        inputs = replace(inputs, **{t: left(getattr(inputs, t)) for t in FILE_TABLES})
    if queued is None:
        queued = discover.discover_files(inputs.listing, inputs.ledger, settings.page_match, settings)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        path = store.staging(run_id, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # Materialise queue, parser results and outcomes once; every later step reads them back.
    queued_df = keep(queued, "queued")
    n_queued = queued_df.count()
    plan = plan_run(inputs, now, settings, queued=queued_df, keep=keep)
    out_path = store.staging(run_id, "outcomes")
    plan.outcomes.write.mode("overwrite").parquet(out_path)
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(out_path)
    # A PDF's text and images come from its parser result, so they are stored even if its
    # bytes cannot be read now; the ledger still marks it ERROR and the next run tries again.
    extracted = keep(images.extract_images(plan.mixed, settings), "images")
    kept = extracted.filter(F.col("warning").isNull())
    if write_images_to:
        images.write_image_files(kept, write_images_to).write.mode("overwrite").parquet(
            store.staging(run_id, "image_files"))

    image_vectors_new = store_image_vectors(embed_images(kept, settings=settings), inputs.image_vectors,
                                            settings.stage_prefix, now, settings.image_dim)
    parsed_new = store_parsed(outcomes, inputs.parsed, settings, now)
    store.write("catalog", plan.catalog_new, run_id)
    store.write("parsed", parsed_new, run_id)
    store.write("image_vectors", image_vectors_new, run_id)
    committed_parsed = inputs.parsed.unionByName(store.read("parsed", [run_id]))
    corpus_new = build_search_corpus(committed_parsed, inputs.corpus, now, settings)
    store.write("corpus", corpus_new, run_id)

    ledger_ready = led.advance_status(led.upsert_ledger(plan.ledger_before, queued_df, now),
                                      "PAGINATED", now, files=queued_df)
    ledger_after = led.bulk_advance(led.record_file_errors(ledger_ready, ledger_errors(outcomes), now,
                                                           settings.error_chars), now)
    if "content" in inputs.listing.columns:
        hashes = queued_df.join(content_hashes(inputs.listing), "path").select("file_name", "content_md5")
        ledger_after = led.record_hashes(ledger_after, hashes)
    ledger_after = ledger_after.unionByName(led.carried_blocking_rows(inputs.ledger))
    if replaced is not None:
        gone = replaced.join(queued_df, "file_name", "left_anti")
        ledger_after = ledger_after.join(gone, "file_name", "left_anti")
    store.write_ledger(ledger_after, run_id)
    write_segment(store, inputs.corpus, store.read("corpus", [run_id]), run_id, settings)
    report = rep.run_report(queued_df, outcomes, extracted, store.read("image_vectors", [run_id]))
    store.write("report", report, run_id)
    if stop_before_commit:
        return RunResult(run_id, False, store.read("ledger", [run_id]), None)
    store.commit(run_id, now, n_queued)
    return RunResult(run_id, False, store.ledger(), store.read("report", [run_id]))
