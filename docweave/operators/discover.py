"""Discovery: which listed files a run may ingest, and which it must queue.

All of these run on listing metadata only (path, length); file content is
never read here, so Catalyst prunes it from the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import names
from docweave.operators.ledger import latest_per_name
from docweave.sources.files import list_files


def filter_eligible_files(files: DataFrame, page_match: str = "literal",
                          settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Keep files with a supported extension, outside derived folders, not page splits.

    ``files`` needs ``path`` and ``file_name``; repeated basenames are all kept.
    """
    return files.filter(names.is_eligible("path", "file_name", page_match, settings))


def derive_document_keys(files: DataFrame, stage_prefix: str = "/stage/") -> DataFrame:
    """Add ``doc_page_key``, ``source_doc``, ``page_number`` (always 1) and ``stage_prefix``.

    Documents are never split, so the page number is constant and both keys
    are the name without a lower-case extension.
    """
    key = names.document_key("file_name")
    return files.withColumns({
        "doc_page_key": key,
        "source_doc": key,
        "page_number": F.lit(1).cast("int"),
        "stage_prefix": F.lit(stage_prefix),
    })


def route_by_extension(files: DataFrame) -> DataFrame:
    """Add ``route``: 'pdf' for parsing, 'text' for direct reading."""
    return files.withColumn("route", names.route("file_name"))


def distinct_documents(files: DataFrame) -> DataFrame:
    """One row per basename: the smallest path wins; ``n_paths`` counts the sharers.

    A hash aggregate with map-side combine, so a name shared by a large share
    of all files (``scan.pdf``) is reduced before the shuffle.
    """
    return (files.groupBy("file_name")
            .agg(F.min(F.struct("path", "file_size")).alias("w"), F.count("*").alias("n_paths"))
            .select("file_name", F.col("w.path").alias("path"),
                    F.col("w.file_size").alias("file_size"), "n_paths"))


def basename_collisions(eligible: DataFrame) -> DataFrame:
    """Names held by two or more eligible paths, the kept path and the others in order.

    The array of a name grows with the number of folders that hold it, and is built in one
    task; :func:`distinct_documents` gives the counts alone and has no such limit.
    """
    grouped = (eligible.groupBy("file_name")
               .agg(F.count("*").alias("n_paths"),
                    F.min("path").alias("kept_path"),
                    F.array_sort(F.collect_list("path")).alias("paths"))
               .filter(F.col("n_paths") >= 2))
    return grouped.select("file_name", "n_paths", "kept_path",
                          F.slice("paths", 2, F.size("paths")).alias("other_paths"))


def basename_collision_paths(eligible: DataFrame) -> DataFrame:
    """``path, file_name, kept_path`` of every eligible file that gives way to a smaller path of its name.

    One row a path, however many share the name; the kept paths are joined back from a map-side aggregate.
    """
    kept = (eligible.groupBy("file_name").agg(F.min("path").alias("kept_path"), F.count("*").alias("_n"))
            .filter("_n > 1").drop("_n"))
    return (eligible.select("path", "file_name").join(kept, "file_name").filter(F.col("path") != F.col("kept_path"))
            .select("path", "file_name", "kept_path"))


def blocking_names(ledger: DataFrame) -> DataFrame:
    """Names whose ledger holds any status other than ERROR: never re-queued."""
    return (ledger.filter(F.col("status").isNull() | (F.col("status") != "ERROR"))
            .select("file_name").distinct())


def select_new_or_failed(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files with no ledger entry, or whose entries all failed: retried without limit."""
    return files.join(blocking_names(ledger), "file_name", "left_anti")


def discover_files(listing: DataFrame, ledger: DataFrame, page_match: str = "literal",
                   settings: config.Settings = config.DEFAULT) -> DataFrame:
    """The files a run queues: eligible, one per name (smallest path), new or failed."""
    eligible = filter_eligible_files(list_files(listing), page_match, settings)
    winners = distinct_documents(eligible)
    return select_new_or_failed(winners, ledger).select("file_name", "path", "file_size")


def register_documents(queued: DataFrame, catalog: DataFrame, stage_prefix: str,
                       now: _dt.datetime) -> DataFrame:
    """Catalog rows for queued names not yet catalogued (append-only, first wins)."""
    new = queued.join(catalog.select("file_name"), "file_name", "left_anti")
    keyed = derive_document_keys(new, stage_prefix)
    return keyed.select("file_name", "doc_page_key", "page_number", "stage_prefix", "path",
                        F.lit(now).cast("timestamp_ntz").alias("created_at"))


def changed_files(listing: DataFrame, ledger: DataFrame, hashes: DataFrame,
                  settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Ingested names whose file is gone or has other bytes: ``file_name, action, path, file_size, content_md5``.

    ``hashes`` (``file_name, content_md5``) tells what a name's bytes were when it was ingested; the
    ledger's own hash counts instead where it has one.  Names without either, and names whose latest
    ledger row is ERROR, are left out.  A hash or content that is NULL never counts as changed.  All
    bytes are hashed inside the scan, so only hashes are shuffled.
    """
    known = (latest_per_name(ledger).filter(F.col("status").isNull() | (F.col("status") != "ERROR"))
             .join(hashes.select("file_name", F.lower("content_md5").alias("_md5"), F.lit(True).alias("_listed")),
                   "file_name", "left")
             .filter(F.col("_listed") | F.col("file_md5").isNotNull())
             .select("file_name", F.coalesce("file_md5", "_md5").alias("_before")))
    files = listing.select("path", names.basename("path").alias("file_name"), F.col("length").alias("file_size"),
                           F.md5("content").alias("content_md5"))
    current = (filter_eligible_files(files, settings.page_match, settings).groupBy("file_name")
               .agg(F.min(F.struct("path", "file_size", "content_md5")).alias("w")).select("file_name", "w.*"))
    action = (F.when(F.col("path").isNull(), F.lit("removed"))
              .when(F.col("content_md5") != F.col("_before"), F.lit("changed")))
    return (known.join(current, "file_name", "left").withColumn("action", action).filter("action IS NOT NULL")
            .select("file_name", "action", "path", "file_size", "content_md5"))


def pending_work(upstream: DataFrame, done: DataFrame, key: str = "file_name") -> DataFrame:
    """Upstream rows whose key is missing downstream (listing->catalog->parsed->corpus)."""
    return upstream.join(done.select(key), key, "left_anti")
