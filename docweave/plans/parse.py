"""A run that calls a parser and an OCR engine itself instead of reading their stored results.

Each kind of call is a recorded step: its results are written, followed by a marker, before
anything reads them.  So later steps that branch on them repeat no call, and a run that stopped
and starts again under its id calls only for the steps it had not finished.  Files are dealt to
tasks by their bytes, since calls take longer the more there is to parse.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import names
from docweave.operators import discover, extract, layout
from docweave.plans import ingest
from docweave.plans.store import Store, path_is_missing

BYTES_PER_TASK = 16 << 20


def recorded(store: Store, run_id: str, step: str, results: Callable[[], DataFrame]) -> DataFrame:
    """The results of a run's step, computed only if the run has not finished it before."""
    spark, path = store.spark, store.staging(run_id, step)
    try:
        spark.read.schema("step string").json(f"{path}-finished")
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        results().write.mode("overwrite").parquet(path)
        spark.createDataFrame([(step,)], "step string").coalesce(1).write.json(f"{path}-finished")
    return spark.read.parquet(path)


def call_parsers(store: Store, run_id: str, pdfs: DataFrame, listing: DataFrame, parser: Callable[[bytes, bool], object],
                 ocr: Callable[[bytes], object], now: _dt.datetime,
                 settings: config.Settings = config.DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Parser and OCR results of ``pdfs`` (``file_name, path, file_size``), each file called for once per kind.

    All are parsed; those that turn out MIXED are parsed again with image extraction, and SCANNED
    ones go to OCR.
    """
    def contents(files: DataFrame) -> DataFrame:
        size = files.agg(F.sum("file_size")).first()[0] or 0
        found = listing.select("path", "content").join(files.select("path"), "path", "left_semi")
        return found.repartition(1 + size // BYTES_PER_TASK, "path")

    first = recorded(store, run_id, "parsed-first", lambda: extract.extract_layout(contents(pdfs), parser, 1, now))
    classes = layout.classify_pdfs(pdfs.select("file_name", "path"), first, settings).select("path", "doc_type")
    of_type = lambda t: pdfs.join(classes.filter(F.col("doc_type") == t), "path", "left_semi")
    second = recorded(store, run_id, "parsed-second", lambda: extract.extract_layout(contents(of_type("MIXED")), parser, 2, now))
    read = recorded(store, run_id, "ocr", lambda: extract.run_ocr(contents(of_type("SCANNED")), ocr, now))
    return first.unionByName(second), read


def parse_and_ingest(spark: SparkSession, store: Store, inputs: Callable[[Store], ingest.RunInputs],
                     parser: Callable[[bytes, bool], object], ocr: Callable[[bytes], object], now: _dt.datetime,
                     settings: config.Settings = config.DEFAULT, run_id: str | None = None) -> DataFrame:
    """One ingestion run: ``file_name, status, doc_type, text, layout_calls, ocr_calls`` per queued name.

    ``inputs`` gives the listing and the stored tables; its parser and OCR results are not used.  A
    call that fails marks its file ERROR and stops no other.
    """
    run_id = run_id or ingest.make_run_id(now, "parse")
    queued = recorded(store, run_id, "found", lambda: discover.discover_files(
        inputs(store).listing, inputs(store).ledger, settings.page_match, settings))
    pdfs = queued.filter(names.route("file_name") == "pdf")
    parses, read = call_parsers(store, run_id, pdfs, inputs(store).listing, parser, ocr, now, settings)
    result = ingest.run_ingestion(spark, store, lambda s: replace(inputs(s), layouts=parses, ocr=read), now, settings,
                                  run_id=run_id, queued=queued)
    # Files without content have a result, but no call was made for them.
    calls = lambda rows, name: (rows.filter(~F.col("error").eqNullSafe(extract.NO_CONTENT)).groupBy("path")
                                .agg(F.count("*").cast("int").alias(name)))
    indexed = lambda c: F.when(F.col("status") == "INDEXED", F.col(c)).alias(c)
    return (queued.select("file_name", "path").join(result.ledger.select("file_name", "status"), "file_name")
            .join(store.read("parsed").select("file_name", "doc_type", "text"), "file_name", "left")
            .join(calls(parses, "layout_calls"), "path", "left").join(calls(read, "ocr_calls"), "path", "left")
            .select("file_name", "status", indexed("doc_type"), indexed("text"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("layout_calls", "ocr_calls")]))
