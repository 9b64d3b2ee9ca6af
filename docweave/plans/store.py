"""Append-only tables with one commit marker per run.

Parquet has no transactions, so each run writes the rows it adds or changes,
those of the ledger and the search index among them, under ``run_id=<id>``
folders and publishes a commit marker last.  Readers only see rows of committed
runs, so a run that stops before its commit leaves every table as it was, and
restarting it (same run id) overwrites its own partial output.  One writer is assumed.

:meth:`Store.merge` gathers the pieces of many runs into one, and :meth:`Store.restore`
takes all tables back to an earlier run.  Both are commits of their own and delete
nothing, so readers that began before them finish undisturbed.

The store lives on a shared file system; every read and write goes through
Spark, so any Hadoop-compatible URI works.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.operators import ledger as led
from docweave.operators.index import by_term

# Schemas of the stored tables (without the run_id partition column).
TABLE_SCHEMAS = {
    "catalog": ("file_name string, doc_page_key string, page_number int, stage_prefix string, "
                "path string, created_at timestamp_ntz"),
    "parsed": ("file_name string, doc_page_key string, page_number int, stage_prefix string, "
               "text string, doc_type string, created_at timestamp_ntz"),
    "image_vectors": ("file_name string, image_index int, doc_page_key string, page_number int, "
                      "stage_prefix string, image_vector array<float>, created_at timestamp_ntz"),
    "corpus": ("file_name string, page_number int, vector_main array<float>, text string, "
               "image_filepath string, source_doc string, updated_at timestamp_ntz"),
    "ledger": ("file_name string, file_size bigint, file_md5 string, source_type string, status string, "
               "error_msg string, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "report": "step int, event string, file_name string, image_index int, n bigint, detail string",
    "replaced": "file_name string",
    "page_corpus": ("file_name string, page_number int, text string, vector_main array<float>, "
                    "image_filepath string, source_doc string, updated_at timestamp_ntz"),
    "encodings": "file_name string, encoder string, vector array<float>",
    "encoders": "encoder string, dim int, switched_at timestamp_ntz",
    "postings": "term string, file_name string, tf bigint, doc_len bigint",
    "index_documents": "file_name string, doc_len bigint, codes array<int>, encoder string",
    "index_vectors": "file_name string, vector array<float>, cell int",
    "refused": "row_id bigint, table_name string, row_json string, reason string",
}

# Tables that hold what a run made of a file; a later run may replace a file's rows.
FILE_TABLES = ("catalog", "parsed", "image_vectors", "corpus")
# Tables made from them, whose rows go when their file is replaced.
INDEX_TABLES = ("postings", "index_documents", "index_vectors")
DERIVED_TABLES = ("page_corpus", "encodings", *INDEX_TABLES)
# Tables whose pieces a merge gathers; the others are small or tell what each run did.
MERGED_TABLES = (*FILE_TABLES, *DERIVED_TABLES, "ledger")

# Run ids of commits that ingest nothing start with this.
APPEND = "append-"
MERGE = f"{APPEND}merge-"
RESTORE = f"{APPEND}restore-"

# ``restored_to`` is set by restores only: the ``seq`` of the last commit that stays.
COMMIT_SCHEMA = "run_id string, seq bigint, committed_at timestamp_ntz, queued bigint, restored_to bigint"


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


class Store:
    """Committed, run-partitioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs: list[str] | None = None

    # -- commits ---------------------------------------------------------
    def commits(self) -> DataFrame:
        """The commit markers, one row a run, without the runs that a later restore has undone."""
        later = Window.orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
        return (self._markers().withColumn("_kept", F.min("restored_to").over(later))
                .filter("_kept IS NULL OR seq <= _kept").drop("_kept"))

    def _markers(self) -> DataFrame:
        try:
            return (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
                    .json(f"{self.root}/commits"))
        except AnalysisException as e:
            if not path_is_missing(e):
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed_runs(self, refresh: bool = False) -> list[str]:
        """Run ids in commit order (commit markers are tiny: one row per run).

        Cached per instance, since this process is the only writer; pass
        ``refresh`` to re-read markers written by another process.
        """
        if self._runs is None or refresh:
            self._runs = [r.run_id for r in self.commits().orderBy("seq").select("run_id").collect()]
        return list(self._runs)

    def is_committed(self, run_id: str) -> bool:
        return run_id in self.committed_runs()

    def next_seq(self) -> int:
        """Number of the next commit; those of undone runs are not used again."""
        return (self._markers().agg(F.max("seq")).first()[0] or 0) + 1

    def commit(self, run_id: str, now: _dt.datetime, queued: int, restored_to: int | None = None) -> None:
        """Publish a run: written after all of its outputs, never before."""
        marker = self.spark.createDataFrame([(run_id, self.next_seq(), now, queued, restored_to)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/{_safe(run_id)}")
        self._runs = None

    def ingested(self) -> bool:
        """Whether an ingestion run has been committed, so that there is a ledger and an index."""
        return any(not r.startswith(APPEND) for r in self.committed_runs())

    def merge(self, now: _dt.datetime) -> None:
        """Gather the current rows of tables, ledger and index into one piece each; readers see the same rows.

        Does nothing if nothing was committed since the last merge.
        """
        runs = self.committed_runs(refresh=True)
        if not runs or runs[-1].startswith(MERGE):
            return
        run_id = f"{MERGE}{self.next_seq():06d}"
        for table in MERGED_TABLES:
            rows = self.ledger_rows() if table == "ledger" else self.read(table)
            if rows is not None:
                self.write(table, by_term(rows) if table == "postings" else rows, run_id)
        self.commit(run_id, now, 0)

    def restore(self, run_id: str, now: _dt.datetime) -> list[str]:
        """Take tables, ledger and index back to what they were after ``run_id``; returns the undone runs.

        Only a run that is not undone itself can be restored.  Merges count as undone, too.
        """
        runs = self.committed_runs(refresh=True)
        if run_id not in runs:
            raise ValueError(f"no committed run {run_id} under {self.root}")
        undone = [r for r in runs[runs.index(run_id) + 1:] if not r.startswith(RESTORE)]
        if undone:
            last = self.commits().filter(F.col("run_id") == run_id).first().seq
            self.commit(f"{RESTORE}{self.next_seq():06d}", now, 0, restored_to=last)
        return undone

    # -- tables ----------------------------------------------------------
    def _read_all(self, table: str) -> DataFrame | None:
        schema = TABLE_SCHEMAS[table] + ", run_id string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as e:
            if not path_is_missing(e):
                raise
            return None

    def read(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """Rows of committed runs only (or of the given runs), without those that a later run replaced."""
        rows = self.read_by_run(table, runs)
        if runs is None and table in FILE_TABLES + DERIVED_TABLES:
            rows = self._current(rows)
        return rows.drop("run_id")

    def _current(self, rows: DataFrame) -> DataFrame:
        """Drops the rows of files that a later committed run lists in ``replaced``."""
        replaced = self._read_all("replaced")
        if replaced is None:
            return rows
        order = self.commits().select("run_id", "seq")
        since = replaced.join(order, "run_id").groupBy("file_name").agg(F.max("seq").alias("_since"))
        return (rows.join(order, "run_id").join(since, "file_name", "left")
                .filter(F.col("_since").isNull() | (F.col("seq") >= F.col("_since"))).select(*rows.columns))

    def read_by_run(self, table: str, runs: list[str] | None = None) -> DataFrame:
        """The same rows with the ``run_id`` that wrote them."""
        if runs is None:
            runs = self.committed_runs()
            merges = [i for i, r in enumerate(runs) if r.startswith(MERGE)]
            if merges and table in MERGED_TABLES:
                runs = runs[merges[-1]:]
        df = self._read_all(table) if runs else None
        if df is None:
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table] + ", run_id string")
        return df.filter(F.col("run_id").isin(runs))

    def write(self, table: str, df: DataFrame, run_id: str) -> None:
        """Write one run's rows; rewriting the same run replaces them whole."""
        cols = [c.strip().split(" ")[0] for c in TABLE_SCHEMAS[table].split(",")]
        (df.select(*cols).write.mode("overwrite")
         .parquet(f"{self.root}/{table}/run_id={_safe(run_id)}"))

    def append(self, table: str, rows: DataFrame, now: _dt.datetime) -> DataFrame:
        """Append ``rows`` as a run of their own, commit it, and return the whole stored table."""
        run_id = f"{APPEND}{table}-{self.next_seq():06d}"
        self.write(table, rows, run_id)
        self.commit(run_id, now, 0)
        return self.read(table)

    def ledger_rows(self) -> DataFrame | None:
        """The stored ledger: each name's rows from the last run that changed them; None before the first run.

        Besides one row per name it may hold the older row that keeps a name
        out of the queue; this is what the next run's discovery reads.
        """
        if not self.ingested():
            return None
        rows = self._current(self.read_by_run("ledger")).join(self.commits().select("run_id", "seq"), "run_id")
        last = F.max("seq").over(Window.partitionBy("file_name"))
        return rows.withColumn("_last", last).filter("seq = _last").drop("run_id", "seq", "_last")

    def write_ledger(self, ledger: DataFrame, run_id: str) -> None:
        """Write the rows of those names that ``ledger``, the whole new ledger, changes or adds."""
        before = self.ledger_rows()
        if before is not None:
            # Rows of names that this run replaces end with its commit, so they are written again.
            before = before.join(self.read("replaced", [run_id]), "file_name", "left_anti")
            ledger = led.changed_rows(ledger, before)
        self.write("ledger", ledger, run_id)

    def ledger(self) -> DataFrame | None:
        """The ledger after the latest committed run, one row per name (None before the first)."""
        rows = self.ledger_rows()
        return None if rows is None else led.latest_per_name(rows)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def staging(self, run_id: str, name: str) -> str:
        """Scratch folder of one run, used to cut lineage between its steps."""
        return f"{self.root}/staging/run_id={_safe(run_id)}/{name}"


def _safe(run_id: str) -> str:
    return "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in run_id)
