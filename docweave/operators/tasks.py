"""The scheduler's history of the ingestion task: latest runs and daily outcomes.

History pages overlap, so the same run can be delivered twice; identical
rows are collapsed before counting.  Both reports aggregate with map-side
combine, and the top-n report is a global ``TakeOrderedAndProject`` that
keeps only n rows per partition before the single final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TASK_NAME = "doc_ingest_task"


def recent_runs(runs: DataFrame, task_name: str = TASK_NAME, n: int = 10) -> DataFrame:
    """The ``n`` latest runs of ``task_name`` by scheduled time (ties: run id ascending).

    Returns ``rank, run_id, scheduled_time, state, completed_time``.
    """
    mine = runs.filter(F.col("task_name") == task_name).dropDuplicates()
    top = mine.orderBy(F.desc("scheduled_time"), F.asc("run_id")).limit(n)
    w = Window.orderBy(F.desc("scheduled_time"), F.asc("run_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "run_id", "scheduled_time",
                      "state", "completed_time")


def task_run_daily(runs: DataFrame) -> DataFrame:
    """Per task and day of ``scheduled_time``: runs, succeeded, failed and skipped counts."""
    distinct = runs.dropDuplicates()

    def n_state(state: str) -> F.Column:
        return F.count(F.when(F.col("state") == state, 1))

    return (distinct.groupBy("task_name", F.to_date("scheduled_time").alias("day"))
            .agg(F.count("*").alias("runs"), n_state("SUCCEEDED").alias("succeeded"),
                 n_state("FAILED").alias("failed"), n_state("SKIPPED").alias("skipped")))


def ingestion_lag(files: DataFrame, runs: DataFrame, task_name: str = TASK_NAME, target_hours: int = 24) -> DataFrame:
    """How long each file waited for the run that took it up: ``path, run_id, lag_hours, late``.

    A successful run takes up the files (``path, modified_at``) that arrived at or before its start.  Of those
    runs the one that completed first counts, then the smallest id; without any, all but the path is NULL.

    A file meets only the runs of its own day and the best run of all later days, so nothing is joined by a
    range of times.  The days are ranked in one task: there is one row for each day of the calendar.
    """
    done = (runs.filter((F.col("task_name") == task_name) & (F.col("state") == "SUCCEEDED")
                        & F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull())
            .select("query_start_time", F.struct("completed_time", "run_id").alias("run")).distinct())
    per_day = done.groupBy(F.to_date("query_start_time").alias("day")).agg(
        F.collect_list(F.struct("query_start_time", "run")).alias("runs"), F.min("run").alias("first"))
    arrived = files.select("path", "modified_at", F.to_date("modified_at").alias("day"))
    following = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (arrived.select("day").distinct().join(per_day, "day", "full_outer")
            .select("day", "runs", F.min("first").over(following).alias("later")))
    in_time = F.filter("runs", lambda r: r["query_start_time"] >= F.col("modified_at"))
    found = arrived.join(days, "day").select(
        "path", "modified_at", F.least(F.array_min(F.transform(in_time, lambda r: r["run"])), "later").alias("run"))
    hours = " + ".join(f"CAST(extract({unit} FROM lag) AS DOUBLE) * {n}" for unit, n in
                       (("DAY", "24"), ("HOUR", "1"), ("MINUTE", "60 / 3600"), ("SECOND", "1 / 3600")))
    return found.withColumn("lag", F.col("run.completed_time") - F.col("modified_at")).select(
        "path", "run.run_id", F.expr(hours).alias("lag_hours"), F.expr(f"lag > INTERVAL '{target_hours}' HOUR").alias("late"))
