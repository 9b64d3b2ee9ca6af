"""Jobs over the status ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from docweave.jobs.common import RUN_CLOCK, first_run_plan
from docweave.operators import discover
from docweave.operators import ledger as led
from docweave.plans.store import Store
from docweave.session import new_folder
from docweave.sources.files import list_files
from docweave.sources.tables import Tables

# The monitoring clock of the stuck-files report: the end of the data span.
MONITOR_CLOCK = _dt.datetime(2026, 7, 1, 0, 0, 0)

LATEST_LEDGER_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY updated_at DESC, status DESC,
         file_size DESC, file_md5 DESC, source_type DESC, error_msg DESC, created_at DESC) AS rn
  FROM ingest_log) WHERE rn = 1
"""

LEDGER_STATUS_COUNTS_SQL = f"""
SELECT status, count(*) AS n_files, sum(file_size) AS total_bytes, min(updated_at) AS oldest_update
FROM ({LATEST_LEDGER_SQL}) GROUP BY status
"""

STUCK_PENDING_FILES_SQL = f"""
SELECT file_name, updated_at,
       epoch_us(TIMESTAMP '2026-07-01 00:00:00' - updated_at) / 3.6e9 AS age_hours
FROM ({LATEST_LEDGER_SQL})
WHERE status = 'PENDING' AND updated_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 24 HOUR
"""


ADVANCED_STATUS_SQL = f"""
SELECT file_name,
       CASE WHEN status IN ('PAGINATED', 'EMBEDDED') THEN 'INDEXED' ELSE status END AS status,
       CASE WHEN status IN ('PAGINATED', 'EMBEDDED') THEN TIMESTAMP '2026-07-01 00:00:00'
            ELSE updated_at END AS updated_at
FROM ({LATEST_LEDGER_SQL})
"""

STALE_LEDGER_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_LEDGER_SQL}) WHERE status <> 'ERROR'),
cur AS (SELECT split_part(path, '/', -1) AS file_name, arg_min(length, path) AS current_size
        FROM uploads GROUP BY 1)
SELECT l.file_name, CASE WHEN cur.file_name IS NULL THEN 'deleted' ELSE 'size_changed' END AS reason,
       l.file_size AS ledger_size, cur.current_size
FROM l LEFT JOIN cur USING (file_name)
WHERE cur.file_name IS NULL OR cur.current_size IS DISTINCT FROM l.file_size
"""

LEDGER_VIOLATIONS_SQL = """
SELECT file_name, rule, count(*) AS n_rows FROM (
  SELECT file_name, unnest(list_filter([
      CASE WHEN file_name IS NULL THEN 'not_null:file_name' END,
      CASE WHEN file_size IS NULL THEN 'not_null:file_size' END,
      CASE WHEN source_type IS NULL THEN 'not_null:source_type' END,
      CASE WHEN status IS NULL THEN 'not_null:status' END,
      CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
      CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
      CASE WHEN status NOT IN ('PENDING', 'PAGINATED', 'EMBEDDED', 'INDEXED', 'ERROR') THEN 'status' END,
      CASE WHEN count(*) OVER (PARTITION BY file_name) > 1 THEN 'duplicate_key' END,
      CASE WHEN updated_at < created_at THEN 'time_order' END], lambda x: x IS NOT NULL)) AS rule
  FROM ingest_log)
GROUP BY file_name, rule
"""


def _upserted_ledger_sql() -> str:
    from docweave.jobs.files import DISCOVERED_FILES_SQL

    return f"""
WITH l AS ({LATEST_LEDGER_SQL}), q AS ({DISCOVERED_FILES_SQL})
SELECT coalesce(l.file_name, q.file_name) AS file_name,
       CASE WHEN q.file_name IS NOT NULL THEN q.file_size ELSE l.file_size END AS file_size,
       l.file_md5,
       coalesce(l.source_type, 'stage') AS source_type,
       CASE WHEN q.file_name IS NOT NULL THEN 'PENDING' ELSE l.status END AS status,
       CASE WHEN q.file_name IS NOT NULL THEN NULL ELSE l.error_msg END AS error_msg,
       coalesce(l.created_at, TIMESTAMP '2026-07-01 00:00:00') AS created_at,
       CASE WHEN q.file_name IS NOT NULL THEN TIMESTAMP '2026-07-01 00:00:00' ELSE l.updated_at END AS updated_at
FROM l FULL OUTER JOIN q ON l.file_name = q.file_name
"""


UPSERTED_LEDGER_SQL = _upserted_ledger_sql()


def upsert_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The whole ledger after merging a run's queued files; written as a snapshot."""
    t = Tables(spark, root)
    queued = discover.discover_files(t.uploads, t.ingest_log)
    merged = led.upsert_ledger(led.latest_per_name(t.ingest_log), queued, RUN_CLOCK)
    store = Store(spark, new_folder(spark, "ledger"))
    store.write("ledger", merged, "upsert")
    store.commit("upsert", RUN_CLOCK, 0)
    return store.ledger()


def advance_status(spark: SparkSession, root: str) -> DataFrame:
    """Bulk advance: PAGINATED -> EMBEDDED -> INDEXED; other rows unchanged."""
    t = Tables(spark, root)
    return led.bulk_advance(led.latest_per_name(t.ingest_log), RUN_CLOCK).select(
        "file_name", "status", "updated_at")


def record_file_errors(spark: SparkSession, root: str) -> DataFrame:
    """ERROR rows with capped messages for the files that fail in a run."""
    plan = first_run_plan(spark, root)
    # Queued names are in the ledger once the run has upserted them, new names included.
    queued = led.upsert_ledger(plan.ledger_before, plan.queued, RUN_CLOCK)
    marked = led.record_file_errors(queued.select("file_name", "status", "error_msg", "updated_at"),
                                    plan.failures, RUN_CLOCK)
    return marked.join(plan.failures.select("file_name").distinct(), "file_name", "left_semi")


def conform_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Declared-schema violations of the ledger, counted per name and rule.

    Writes the violating rows to ``quarantine`` under ``out`` (a new folder by default)
    and the others, unchanged, to ``clean``.
    """
    out = out or new_folder(spark, "checked-ledger")
    clean, quarantine = led.conform_ledger(Tables(spark, root).ingest_log)
    clean.write.parquet(f"{out}/clean")
    quarantine.write.parquet(f"{out}/quarantine")
    return led.count_violations(spark.read.parquet(f"{out}/quarantine"))


def ledger_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and oldest update per status."""
    return led.ledger_status_counts(Tables(spark, root).ingest_log)


def stale_ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger names whose file was deleted or changed size since."""
    t = Tables(spark, root)
    return led.stale_ledger_entries(t.ingest_log, list_files(t.uploads))


def stuck_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Names PENDING for longer than the one-day index lag."""
    return led.stuck_pending_files(Tables(spark, root).ingest_log, MONITOR_CLOCK)


