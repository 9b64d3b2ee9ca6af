"""Jobs over the file-area listing: eligibility, keys, routing, discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave import config
from docweave.functions import names
from docweave.jobs.common import RUN_CLOCK, eligible, winners
from docweave.operators import discover
from docweave.plans.store import Store
from docweave.session import new_folder
from docweave.sources import files as src
from docweave.sources.tables import Tables

# Reference SQL (DuckDB) for the listing jobs; ``uploads`` and ``ingest_log``
# are the input tables.
LIST_FILES_SQL = """
SELECT path, split_part(path, '/', -1) AS file_name, length AS file_size, modified_at
FROM uploads
"""

ELIGIBLE_FILES_SQL = """
SELECT path, split_part(path, '/', -1) AS file_name
FROM uploads
WHERE (lower(split_part(path, '/', -1)) LIKE '%.pdf'
       OR lower(split_part(path, '/', -1)) LIKE '%.txt'
       OR lower(split_part(path, '/', -1)) LIKE '%.md')
  AND strpos(path, '/paged_pdf/') = 0
  AND strpos(path, '/paged_image/') = 0
  AND strpos(path, '/tmp_images/') = 0
  AND strpos(split_part(path, '/', -1), '_page_') = 0
"""

DOCUMENT_KEYS_SQL = f"""
SELECT path, file_name,
       regexp_replace(file_name, '\\.(pdf|txt|md)$', '') AS doc_page_key,
       regexp_replace(file_name, '\\.(pdf|txt|md)$', '') AS source_doc,
       1 AS page_number, '/stage/' AS stage_prefix
FROM ({ELIGIBLE_FILES_SQL})
"""

ROUTED_FILES_SQL = f"""
SELECT path, file_name,
       CASE WHEN lower(file_name) LIKE '%.pdf' THEN 'pdf' ELSE 'text' END AS route
FROM ({ELIGIBLE_FILES_SQL})
"""

DISTINCT_DOCUMENTS_SQL = """
SELECT split_part(path, '/', -1) AS file_name, min(path) AS path,
       arg_min(length, path) AS file_size, count(*) AS n_paths
FROM uploads GROUP BY 1
"""

BASENAME_COLLISIONS_SQL = f"""
SELECT file_name, count(*) AS n_paths, min(path) AS kept_path,
       list_sort(list(path))[2:] AS other_paths
FROM ({ELIGIBLE_FILES_SQL}) GROUP BY file_name HAVING count(*) >= 2
"""

NEW_OR_FAILED_SQL = """
SELECT path, split_part(path, '/', -1) AS file_name
FROM uploads
WHERE split_part(path, '/', -1) NOT IN (SELECT file_name FROM ingest_log WHERE status <> 'ERROR')
"""

WINNERS_SQL = f"""
SELECT e.file_name, min(e.path) AS path FROM ({ELIGIBLE_FILES_SQL}) e GROUP BY e.file_name
"""

DISCOVERED_FILES_SQL = f"""
SELECT w.file_name, w.path, u.length AS file_size
FROM ({WINNERS_SQL}) w JOIN uploads u ON u.path = w.path
WHERE w.file_name NOT IN (SELECT file_name FROM ingest_log WHERE status <> 'ERROR')
"""

REGISTERED_DOCUMENTS_SQL = f"""
SELECT file_name, regexp_replace(file_name, '\\.(pdf|txt|md)$', '') AS doc_page_key,
       1 AS page_number, '/stage/' AS stage_prefix, path,
       TIMESTAMP '2026-07-01 00:00:00' AS created_at
FROM ({DISCOVERED_FILES_SQL})
"""


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file with its basename and size, read from metadata only."""
    return src.list_files(Tables(spark, root).uploads)


def filter_eligible_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files the pipeline may ingest (extension, folder and page-split rules)."""
    return eligible(Tables(spark, root)).select("path", "file_name")


def derive_document_keys(spark: SparkSession, root: str) -> DataFrame:
    """Document key, source name, page number and prefix of each eligible file."""
    e = eligible(Tables(spark, root)).select("path", "file_name")
    return discover.derive_document_keys(e, config.DEFAULT.stage_prefix).select(
        "path", "file_name", "doc_page_key", "source_doc", "page_number", "stage_prefix")


def route_by_extension(spark: SparkSession, root: str) -> DataFrame:
    """Route of each eligible file: 'text' for direct reading, 'pdf' for parsing."""
    e = eligible(Tables(spark, root)).select("path", "file_name")
    return discover.route_by_extension(e)


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """One row per basename over the whole listing, smallest path winning."""
    return discover.distinct_documents(src.list_files(Tables(spark, root).uploads))


def basename_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several eligible paths, the kept path and the others."""
    return discover.basename_collisions(eligible(Tables(spark, root)))


# Every eligible path but the smallest of its name.
COLLIDING_PATHS_SQL = f"""
SELECT e.path, e.file_name, w.path AS kept_path
FROM ({ELIGIBLE_FILES_SQL}) e JOIN ({WINNERS_SQL}) w USING (file_name) WHERE e.path <> w.path
"""


def basename_collision_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every further path of a name that several eligible files share, with the path that is kept."""
    return discover.basename_collision_paths(eligible(Tables(spark, root)))


def select_new_or_failed(spark: SparkSession, root: str) -> DataFrame:
    """Listed files without a ledger entry other than ERROR (no eligibility check)."""
    t = Tables(spark, root)
    return discover.select_new_or_failed(src.list_files(t.uploads), t.ingest_log).select("path", "file_name")


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """The files a run queues: eligible, one per name, new or previously failed."""
    t = Tables(spark, root)
    return discover.discover_files(t.uploads, t.ingest_log)


def register_documents(spark: SparkSession, root: str, store: Store | None = None) -> DataFrame:
    """Appends a catalog row for every queued name without one; returns the stored catalog."""
    t = Tables(spark, root)
    store = store or Store(spark, new_folder(spark, "store"))
    queued = discover.discover_files(t.uploads, t.ingest_log)
    return store.append("catalog", discover.register_documents(
        queued, store.read("catalog"), config.DEFAULT.stage_prefix, RUN_CLOCK), RUN_CLOCK)


# Text and markdown winners decoded as UTF-8; unreadable ones keep a NULL text and an error.
READ_TEXT_FILES_SQL = f"""
SELECT w.file_name, try(decode(u.content)) AS text, 'TEXT' AS doc_type,
       CASE WHEN u.content IS NULL THEN 'file could not be read: no content'
            WHEN try(decode(u.content)) IS NULL THEN 'file is not valid UTF-8 text' END AS error
FROM ({WINNERS_SQL}) w JOIN uploads u ON u.path = w.path
WHERE regexp_matches(lower(w.file_name), '\\.(txt|md)$')
"""


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Text and markdown files read whole as UTF-8, unreadable ones as error rows."""
    t = Tables(spark, root)
    w = winners(t).filter(names.route("file_name") == "text").select("file_name", "path")
    return w.join(src.text_contents(t.uploads), "path").drop("path")
