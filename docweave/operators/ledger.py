"""The ingestion ledger: one status row per file name, updated per run.

Parquet has no UPDATE or MERGE, so every operator returns the whole new
ledger and the run writes the rows of the names that changed.  All joins are on
``file_name``; the ledger is metadata (one row per file), so it shuffles
cheaply even at very large file counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config

LEDGER_COLUMNS = ["file_name", "file_size", "file_md5", "source_type", "status", "error_msg",
                  "created_at", "updated_at"]


def latest_per_name(ledger: DataFrame) -> DataFrame:
    """One row per name: the latest ``updated_at``, ties broken by the greater status."""
    ordered = F.struct("updated_at", "status", *[c for c in LEDGER_COLUMNS
                                                 if c not in ("updated_at", "status")])
    return (ledger.groupBy("file_name").agg(F.max(ordered).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS]))


def carried_blocking_rows(ledger: DataFrame) -> DataFrame:
    """Older rows that keep a name out of the queue although its latest row is ERROR.

    Discovery skips a name with any non-ERROR row.  A ledger updated in place
    keeps such rows, so the run's snapshot carries them next to the
    one-row-per-name ledger; :func:`latest_per_name` still returns the latest
    row, and the next run skips the name exactly as this one did.  Same
    per-name aggregate as :func:`latest_per_name`, so no extra shuffle shape.
    """
    ordered = F.struct("updated_at", "status", *[c for c in LEDGER_COLUMNS
                                                 if c not in ("updated_at", "status")])
    non_error = F.col("status").isNull() | (F.col("status") != "ERROR")
    per_name = ledger.groupBy("file_name").agg(F.max(ordered).alias("r"),
                                               F.max(F.when(non_error, ordered)).alias("b"))
    return (per_name.filter((F.col("r.status") == "ERROR") & F.col("b").isNotNull())
            .select(*[F.col(f"b.{c}").alias(c) for c in LEDGER_COLUMNS]))


def changed_rows(ledger: DataFrame, before: DataFrame) -> DataFrame:
    """All rows of those names whose rows in ``ledger`` differ from those in ``before``.

    Both have at most two rows a name: the latest, and one that keeps it out of the queue.
    """
    rows = F.array_sort(F.collect_list(F.struct(*LEDGER_COLUMNS)))
    now, then = (t.groupBy("file_name").agg(rows.alias(c)) for t, c in ((ledger, "_now"), (before, "_then")))
    return now.join(then, "file_name", "left").filter(~F.col("_now").eqNullSafe(F.col("_then"))).select(F.inline("_now"))


def upsert_ledger(ledger: DataFrame, queued: DataFrame, now: _dt.datetime) -> DataFrame:
    """Merge queued files (``file_name, file_size``) into a one-row-per-name ledger.

    Matched rows become PENDING with the error cleared, size and ``updated_at``
    refreshed and ``created_at`` kept; new names get a PENDING row of source
    type 'stage'.  Other rows are unchanged.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    q = queued.select("file_name", F.col("file_size").alias("_q_size"), F.lit(True).alias("_q"))
    j = ledger.join(q, "file_name", "full_outer")
    hit = F.col("_q").isNotNull()
    known = F.col("status").isNotNull() | F.col("created_at").isNotNull()
    return j.select(
        "file_name",
        F.when(hit, F.col("_q_size")).otherwise(F.col("file_size")).alias("file_size"),
        F.when(hit & ~known, F.lit(None).cast("string")).otherwise(F.col("file_md5")).alias("file_md5"),
        F.when(hit & ~known, F.lit("stage")).otherwise(F.col("source_type")).alias("source_type"),
        F.when(hit, F.lit("PENDING")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("error_msg")).alias("error_msg"),
        F.when(hit & ~known, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(hit, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def advance_status(ledger: DataFrame, to_status: str, now: _dt.datetime,
                   from_status: str | None = None, files: DataFrame | None = None) -> DataFrame:
    """Move rows to ``to_status``: every ``from_status`` row, or the names in ``files``.

    Only changed rows get ``updated_at = now``.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    if files is not None:
        marks = files.select("file_name").distinct().withColumn("_hit", F.lit(True))
        j = ledger.join(marks, "file_name", "left")
        hit = F.col("_hit").isNotNull()
        if from_status is not None:
            hit = hit & (F.col("status") == from_status)
        out = j.withColumns({"status": F.when(hit, F.lit(to_status)).otherwise(F.col("status")),
                             "updated_at": F.when(hit, ts).otherwise(F.col("updated_at"))})
        return out.drop("_hit")
    if from_status is None:
        raise ValueError("advance_status needs from_status or files")
    hit = F.col("status") == from_status
    return ledger.withColumns({"status": F.when(hit, F.lit(to_status)).otherwise(F.col("status")),
                               "updated_at": F.when(hit, ts).otherwise(F.col("updated_at"))})


def bulk_advance(ledger: DataFrame, now: _dt.datetime) -> DataFrame:
    """After embedding and indexing: PAGINATED -> EMBEDDED, then EMBEDDED -> INDEXED."""
    embedded = advance_status(ledger, "EMBEDDED", now, from_status="PAGINATED")
    return advance_status(embedded, "INDEXED", now, from_status="EMBEDDED")


def record_file_errors(ledger: DataFrame, failures: DataFrame, now: _dt.datetime,
                       max_chars: int = config.DEFAULT.error_chars) -> DataFrame:
    """Set ERROR and the first ``max_chars`` of the message for each failed name.

    ``failures`` has ``file_name, error``; the rest of the ledger is untouched.
    """
    ts = F.lit(now).cast("timestamp_ntz")
    f = (failures.groupBy("file_name").agg(F.min("error").alias("_err"))
         .withColumn("_hit", F.lit(True)))
    j = ledger.join(f, "file_name", "left")
    hit = F.col("_hit").isNotNull()
    return j.withColumns({
        "status": F.when(hit, F.lit("ERROR")).otherwise(F.col("status")),
        "error_msg": F.when(hit, F.substring(F.col("_err"), 1, max_chars)).otherwise(F.col("error_msg")),
        "updated_at": F.when(hit, ts).otherwise(F.col("updated_at")),
    }).drop("_err", "_hit")


def record_hashes(ledger: DataFrame, hashes: DataFrame) -> DataFrame:
    """Set ``file_md5`` of the names in ``hashes`` (``file_name, content_md5``, one row a name)."""
    j = ledger.join(hashes.select("file_name", "content_md5", F.lit(True).alias("_hashed")), "file_name", "left")
    md5 = F.when(F.col("_hashed"), F.col("content_md5")).otherwise(F.col("file_md5"))
    return j.withColumn("file_md5", md5).select(*LEDGER_COLUMNS)


NOT_NULL_COLUMNS = ("file_name", "file_size", "source_type", "status", "created_at", "updated_at")


def ledger_violations(ledger: DataFrame) -> DataFrame:
    """Per row, the array of declared-schema rules it breaks (empty when clean).

    Rules: ``not_null:<column>``, ``status`` (not one of the five states, case
    matters), ``duplicate_key`` (name held by several rows) and ``time_order``
    (``updated_at`` before ``created_at``).  The duplicate count is a window
    per name; names hold a handful of rows, so no partition grows with data.
    """
    from pyspark.sql import Window

    per_name = F.count(F.lit(1)).over(Window.partitionBy("file_name"))
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL_COLUMNS]
    rules.append(F.when(F.col("status").isNotNull() & ~F.col("status").isin(*config.STATUSES),
                        F.lit("status")))
    rules.append(F.when(per_name > 1, F.lit("duplicate_key")))
    rules.append(F.when(F.col("updated_at") < F.col("created_at"), F.lit("time_order")))
    return ledger.withColumn("violations", F.filter(F.array(*rules), lambda r: r.isNotNull()))


def conform_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into clean rows and rows with the ``violations`` they are quarantined for."""
    checked = ledger_violations(ledger)
    return checked.filter(F.size("violations") == 0).drop("violations"), checked.filter(F.size("violations") > 0)


def count_violations(quarantine: DataFrame) -> DataFrame:
    """``file_name, rule, n_rows`` of quarantined ledger rows."""
    return (quarantine.select("file_name", F.explode("violations").alias("rule"))
            .groupBy("file_name", "rule").agg(F.count("*").alias("n_rows")))


def ledger_status_counts(ledger: DataFrame) -> DataFrame:
    """Files, bytes and oldest update per status, over the latest row per name."""
    return (latest_per_name(ledger).groupBy("status")
            .agg(F.count("*").alias("n_files"), F.sum("file_size").alias("total_bytes"),
                 F.min("updated_at").alias("oldest_update")))


def stale_ledger_entries(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Non-ERROR ledger names whose file is gone or has another size now.

    ``files`` is ``list_files`` output; the current file of a name is its
    smallest path.  Reruns never reprocess these names.
    """
    latest = latest_per_name(ledger).filter(F.col("status").isNull() | (F.col("status") != "ERROR"))
    current = (files.groupBy("file_name")
               .agg(F.min(F.struct("path", "file_size")).alias("w"))
               .select("file_name", F.col("w.file_size").alias("current_size"), F.lit(True).alias("_seen")))
    j = latest.join(current, "file_name", "left")
    reason = (F.when(F.col("_seen").isNull(), F.lit("deleted"))
              .when(~F.col("current_size").eqNullSafe(F.col("file_size")), F.lit("size_changed")))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("file_name", "reason", F.col("file_size").alias("ledger_size"), "current_size"))


def stuck_pending_files(ledger: DataFrame, now: _dt.datetime, lag_hours: float = 24.0) -> DataFrame:
    """Names whose latest row is PENDING and older than the index's target lag."""
    ts = F.lit(now).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("updated_at"), ts) / 3.6e9
    return (latest_per_name(ledger)
            .filter((F.col("status") == "PENDING"))
            .withColumn("age_hours", age)
            .filter(F.col("age_hours") > lag_hours)
            .select("file_name", "updated_at", "age_hours"))
