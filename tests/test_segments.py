"""Runs write only what they change; merging keeps every row, restoring brings the old ones back."""

import datetime as dt
import os

import pytest
from docweave.functions.text import tokens
from docweave.jobs import run
from docweave.plans.retrieval import search_store
from docweave.plans.store import MERGED_TABLES
from docweave.sources.tables import Tables

NOW = dt.datetime(2026, 8, 1)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def store(spark, root):
    return run.ingest_twice(spark, root, stop_once=True)


def contents(store):
    tables = {t: store.ledger_rows() if t == "ledger" else store.read(t) for t in MERGED_TABLES}
    return {t: sorted(map(repr, rows.select(*sorted(rows.columns)).collect())) for t, rows in tables.items()}


def hits(store, root):
    questions = Tables(store.spark, root).search_queries.select("query_id", "query_text")
    return sorted(tuple(r) for r in search_store(store, questions).select("query_id", "rank", "file_name", "score").collect())


def test_a_run_writes_ledger_and_index_rows_of_changed_names_only(spark, store):
    second = store.committed_runs()[1]
    queued = {r.file_name for r in spark.read.parquet(store.staging(second, "queued")).collect()}
    written = {r.file_name for r in store.read("ledger", [second]).collect()}
    assert written == queued
    assert len(written) < store.ledger().count()
    new = {r.file_name for r in store.read("corpus", [second]).collect()}
    assert {r.file_name for r in store.read("index_documents", [second]).collect()} == new
