"""Steps that write: appends happen once, checked rows are kept, runs are counted."""

import os
import tempfile

import pytest
from compare import duckdb_frame
from pyspark.sql import functions as F

from docweave.jobs import files, layouts, ledger, run
from docweave.plans.retrieval import search_store
from docweave.plans.store import Store
from docweave.sources.tables import Tables

APPENDS = {"catalog": files.register_documents, "parsed": run.store_parsed,
           "image_vectors": layouts.store_image_vectors, "corpus": run.build_search_corpus}


@pytest.mark.parametrize("table", sorted(APPENDS))
def test_a_second_append_adds_nothing(spark, data_dir, table):
    root = os.path.join(data_dir, "odd")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    first = APPENDS[table](spark, root, store).count()
    assert first > 0 and APPENDS[table](spark, root, store).count() == first
    assert Store(spark, store.root).read(table).count() == first
    assert store.ledger() is None


def test_checked_ledger_rows_are_all_kept(spark, data_dir):
    root, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="checked-")
    rules = ledger.conform_ledger(spark, root, out)
    log = Tables(spark, root).ingest_log
    clean, bad = spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/quarantine")
    assert clean.dtypes == log.dtypes and rules.count() > 0
    assert clean.unionByName(bad.drop("violations")).exceptAll(log).isEmpty()
    assert clean.count() + bad.count() == log.count()


def test_checked_layout_rows_are_all_kept(spark, data_dir):
    root, out = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="checked-")
    bad = layouts.validate_layouts(spark, root, out)
    usable = spark.read.parquet(f"{out}/usable")
    copies = usable.select("n_copies").union(bad.select("n_copies")).agg(F.sum("n_copies")).first()[0]
    assert copies == Tables(spark, root).layouts.count() and usable.count() > 0


def test_run_history_counts_both_runs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    first, second = run.run_history(spark, root).orderBy("run_no").collect()
    for r in (first, second):
        assert r.n_queued == r.n_failed + r.n_text + r.n_digital + r.n_scanned + r.n_mixed + r.n_unparsed
    early = "WITH uploads AS (SELECT * FROM uploads WHERE modified_at < TIMESTAMP '2026-04-01')"
    failed = set(duckdb_frame(root, f"{early} SELECT file_name FROM ({run.RUN_FAILURES_SQL})").file_name)
    types = dict(duckdb_frame(root, f"""{early} SELECT doc_type, count(*) AS n FROM ({run.RUN_OUTCOMES_SQL})
        WHERE file_name NOT IN (SELECT file_name FROM ({run.RUN_FAILURES_SQL})) GROUP BY doc_type""").values.tolist())
    assert first.n_failed == len(failed)
    assert [first.n_text, first.n_digital, first.n_scanned, first.n_mixed] == [
        types.get(t, 0) for t in ("TEXT", "DIGITAL", "SCANNED", "MIXED")]
    seen = set(duckdb_frame(root, f"{early} {files.DISCOVERED_FILES_SQL}").file_name)
    every = set(duckdb_frame(root, files.DISCOVERED_FILES_SQL).file_name)
    assert (first.n_queued, second.n_queued) == (len(seen), len((every - seen) | failed))


def test_search_needs_a_committed_run(spark):
    questions = spark.createDataFrame([(1, "hello")], "query_id long, query_text string")
    with pytest.raises(ValueError):
        search_store(Store(spark, tempfile.mkdtemp(prefix="store-")), questions)
