"""Jobs over the scheduler's task history, and how far it lagged behind the uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.jobs import files
from docweave.jobs.common import eligible
from docweave.operators import tasks
from docweave.sources.tables import Tables

# Reference SQL (DuckDB) over ``task_runs``.
RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY scheduled_time DESC, run_id) AS rank,
       run_id, scheduled_time, state, completed_time
FROM (SELECT DISTINCT * FROM task_runs WHERE task_name = 'doc_ingest_task')
ORDER BY scheduled_time DESC, run_id LIMIT 10
"""

TASK_RUN_DAILY_SQL = """
SELECT task_name, CAST(scheduled_time AS DATE) AS day, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped
FROM (SELECT DISTINCT * FROM task_runs) GROUP BY 1, 2
"""

# The first successful run to complete of those that started after the file had arrived.
INGESTION_LAG_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, query_start_time, completed_time FROM task_runs
           WHERE task_name = 'doc_ingest_task' AND state = 'SUCCEEDED' AND completed_time IS NOT NULL),
f AS (SELECT path, modified_at FROM ({files.ELIGIBLE_FILES_SQL}) JOIN uploads USING (path))
SELECT path, run_id, date_diff('microsecond', modified_at, completed_time) / 3.6e9 AS lag_hours,
       completed_time - modified_at > INTERVAL 24 HOUR AS late
FROM f LEFT JOIN r ON query_start_time >= modified_at
QUALIFY row_number() OVER (PARTITION BY path ORDER BY completed_time, run_id) = 1
"""


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten latest runs of the ingestion task."""
    return tasks.recent_runs(Tables(spark, root).task_runs)


def task_run_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily outcome counts per scheduled task."""
    return tasks.task_run_daily(Tables(spark, root).task_runs)


def ingestion_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long each eligible file waited for a successful run, against the index's target lag of a day."""
    t = Tables(spark, root)
    return tasks.ingestion_lag(eligible(t), t.task_runs)
