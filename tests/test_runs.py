"""Whole runs: rerun, crash and restart, streaming in several batches."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from docweave.jobs import run as run_jobs
from docweave.jobs.common import DATA_TABLES, empty, first_run_inputs
from docweave.operators import images, ledger as led
from docweave.plans import ingest
from docweave.plans.store import Store
from docweave.sources.tables import Tables

NOW = dt.datetime(2026, 7, 1)
OUT = ["file_name", "status", "error_msg", "source_type"]
TABLES = ["catalog", "parsed", "image_vectors", "corpus"]
KEYS = {"catalog": ["file_name"], "parsed": ["file_name"], "image_vectors": ["file_name", "image_index"],
        "corpus": ["file_name"]}


def _inputs_factory(base):
    def inputs(s):
        prior = s.ledger_rows()
        return ingest.RunInputs(listing=base.listing, layouts=base.layouts, ocr=base.ocr,
                                ledger=prior if prior is not None else base.ledger,
                                catalog=s.read("catalog"), parsed=s.read("parsed"),
                                image_vectors=s.read("image_vectors"), corpus=s.read("corpus"))
    return inputs


def _rows(df):
    return sorted(tuple(r) for r in df.select(*OUT).collect())


def _assert_keys_unique(store):
    for t in TABLES:
        df = store.read(t)
        assert df.count() == df.select(*KEYS[t]).distinct().count(), t


def test_rerun_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    base = first_run_inputs(spark, Tables(spark, root))
    first = ingest.run_ingestion(spark, store, _inputs_factory(base), NOW)
    ledger1 = {r[0]: r for r in _rows(first.ledger)}
    catalog1 = {r.file_name for r in store.read("catalog").collect()}
    second = ingest.run_ingestion(spark, store, _inputs_factory(base), NOW + dt.timedelta(minutes=5))
    ledger2 = {r[0]: r for r in _rows(second.ledger)}
    # Only names left in ERROR are retried; every other row stays as it was.
    assert set(ledger2) == set(ledger1)
    assert all(ledger2[n] == row for n, row in ledger1.items() if row[1] != "ERROR")
    # A name with any non-ERROR prior row is never queued, even when its latest row is ERROR.
    blocked = {r.file_name for r in base.ledger.filter(F.col("status") != "ERROR").collect()}
    assert any(ledger1[n][1] == "ERROR" for n in blocked)
    assert all(ledger2[n] == ledger1[n] for n in blocked)
    assert catalog1 <={r.file_name for r in store.read("catalog").collect()}
    _assert_keys_unique(store)
    third = ingest.run_ingestion(spark, store, _inputs_factory(base), NOW + dt.timedelta(minutes=10))
    assert {r[0]: r for r in _rows(third.ledger)} == ledger2
    # Every name the run queued (stamped with its clock) leaves it INDEXED or ERROR;
    # bulk advancing leaves nothing PAGINATED or EMBEDDED.  A name the prior
    # ledger already held as PENDING is not queued again, so it stays as it was.
    after = first.ledger.select("file_name", "status", "updated_at").collect()
    assert all(r.status in ("INDEXED", "ERROR") for r in after if r.updated_at == NOW)
    assert not {r.status for r in after} & {"PAGINATED", "EMBEDDED"}
    prior = {r.file_name: r for r in led.latest_per_name(base.ledger).collect()}
    for r in after:
        if r.status == "PENDING":
            assert prior[r.file_name].status == "PENDING" and r.updated_at == prior[r.file_name].updated_at


def test_crash_before_commit_is_invisible_and_restart_matches(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    clean = _rows(run_jobs.ingest_run(spark, root))
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    base = first_run_inputs(spark, Tables(spark, root))
    ingest.run_ingestion(spark, store, _inputs_factory(base), NOW, run_id="r1", stop_before_commit=True)
    assert store.ledger() is None
    assert all(store.read(t).count() == 0 for t in TABLES)
    again = ingest.run_ingestion(spark, store, _inputs_factory(base), NOW, run_id="r1")
    assert _rows(again.ledger) == clean
    _assert_keys_unique(store)
    replay = ingest.run_ingestion(spark, store, _inputs_factory(base), NOW, run_id="r1")
    assert replay.skipped


def test_image_files_hold_the_decoded_bytes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from docweave.jobs import layouts as lj

    kept = lj._extracted(Tables(spark, root)).filter(F.col("warning").isNull())
    out = tempfile.mkdtemp(prefix="images-")
    manifest = images.write_image_files(kept, out).collect()
    again = images.write_image_files(kept, out).collect()
    assert sorted(manifest) == sorted(again)
    by_key = {(r.file_name, r.image_index): bytes(r.image_bytes) for r in kept.collect()}
    for m in manifest:
        assert m.image_path.startswith("tmp_images/") and m.image_path.endswith(f"_img_{m.image_index}.png")
        with open(os.path.join(out, m.image_path), "rb") as fh:
            data = fh.read()
        assert data == by_key[(m.file_name, m.image_index)] and len(data) == m.n_bytes


def test_upsert_keeps_creation_time_and_resets_errors(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    prior = spark.createDataFrame(
        [("a.pdf", 10, None, "stage", "ERROR", "boom", t0, t1), ("b.txt", 5, None, "stage", "INDEXED", None, t0, t0)],
        "file_name string, file_size bigint, file_md5 string, source_type string, status string, "
        "error_msg string, created_at timestamp_ntz, updated_at timestamp_ntz")
    queued = spark.createDataFrame([("a.pdf", 11), ("c.md", 3)], "file_name string, file_size bigint")
    out = {r.file_name: r for r in led.upsert_ledger(prior, queued, NOW).collect()}
    assert (out["a.pdf"].status, out["a.pdf"].error_msg, out["a.pdf"].file_size) == ("PENDING", None, 11)
    assert out["a.pdf"].created_at == t0 and out["a.pdf"].updated_at == NOW
    assert (out["c.md"].status, out["c.md"].source_type, out["c.md"].created_at) == ("PENDING", "stage", NOW)
    assert out["b.txt"].status == "INDEXED" and out["b.txt"].updated_at == t0
    adv = {r.file_name: r.status for r in led.bulk_advance(
        led.advance_status(led.upsert_ledger(prior, queued, NOW), "PAGINATED", NOW, files=queued), NOW).collect()}
    assert adv == {"a.pdf": "INDEXED", "b.txt": "INDEXED", "c.md": "INDEXED"}


def test_a_run_reads_each_parser_result_once(spark, tmp_path):
    """Files and parser results are made up for the test."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(result):
        read.add(1)
        return result

    at = dt.datetime(2026, 5, 1)
    listing = spark.createDataFrame([(f"/a/f{i}.pdf", at, 3, bytearray(b"pdf")) for i in range(6)],
                                    "path string, modified_at timestamp_ntz, length bigint, content binary")
    text = "A text that is long enough not to be taken for a scan. " + "![x](y)"
    layouts = spark.createDataFrame(
        [(f"/a/f{i}.pdf", p, json.dumps({"content": text if i < 3 else text[:-7]}), None, at)
         for i in range(6) for p in (1, 2) if p == 1 or i < 3],
        "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz")
    inputs = ingest.RunInputs(listing, layouts.withColumn("layout_json", counted("layout_json")),
                              spark.createDataFrame([], "path string, ocr_json string, error string, ocr_at timestamp_ntz"),
                              empty(spark, "ledger").withColumn("source_type", F.lit("x")),
                              **{t: empty(spark, t) for t in DATA_TABLES})
    result = ingest.run_ingestion(spark, Store(spark, str(tmp_path / "store")), lambda s: inputs, at)
    assert [r.status for r in result.ledger.collect()] == ["INDEXED"] * 6
    assert read.value == layouts.count()
