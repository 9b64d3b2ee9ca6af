"""Upkeep of a store: changed files, late parser results, own parser calls, imports, pages, encoders."""

import datetime as dt
import glob
import os
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from compare import diff
from docweave.jobs import run
from docweave.jobs.common import stored_inputs
from docweave.plans import encoders, ingest, parse
from docweave.plans.store import FILE_TABLES, Store

NOW = dt.datetime(2026, 7, 1)


@pytest.fixture()
def store(spark):
    return Store(spark, tempfile.mkdtemp(prefix="store-"))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def later(minutes):
    return NOW + dt.timedelta(minutes=minutes)


def test_a_restarted_run_repeats_no_finished_call(spark, store):
    calls = tempfile.mkdtemp(prefix="calls-")
    # Made-up file contents and parser.
    contents = {"a.pdf": b"digital", "b.pdf": b"scan", "c.pdf": b"mixed", "d.pdf": b"broken", "e.txt": b"plain", "f.pdf": None}

    def parser(content, extract_images):
        import uuid
        open(f"{calls}/{content.decode()}-{2 if extract_images else 1}-{uuid.uuid4()}", "w").close()
        if content == b"broken":
            raise ValueError("broken")
        return {"content": "" if content == b"scan" else "x" * 60 + "![a](b)" * (content == b"mixed"), "images": []}

    def ocr(content):
        import uuid
        open(f"{calls}/{content.decode()}-ocr-{uuid.uuid4()}", "w").close()
        return {"content": "read"}

    listing = spark.createDataFrame([(f"/stage/{n}", NOW, len(c or b"."), None if c is None else bytearray(c)) for n, c in contents.items()],
                                    "path string, modified_at timestamp_ntz, length long, content binary")
    base = ingest.RunInputs(listing, None, None, store.read("ledger"), *[store.read(t) for t in FILE_TABLES])
    inputs = lambda s: stored_inputs(base, s)
    queued = listing.filter("path LIKE '%.pdf'").selectExpr("substring(path, 8) AS file_name", "path", "length AS file_size")
    parse.call_parsers(store, "r1", queued, listing, parser, ocr, NOW)  # as far as a run got that then stopped
    rows = {r.file_name: tuple(r)[1:] for r in parse.parse_and_ingest(spark, store, inputs, parser, ocr, NOW, run_id="r1").collect()}
    x = "x" * 60
    assert rows == {"a.pdf": ("INDEXED", "DIGITAL", x, 1, 0), "b.pdf": ("INDEXED", "SCANNED", "read", 1, 1),
                    "c.pdf": ("INDEXED", "MIXED", x + "![a](b)", 2, 0), "d.pdf": ("ERROR", None, None, 1, 0),
                    "e.txt": ("INDEXED", "TEXT", "plain", 0, 0), "f.pdf": ("ERROR", None, None, 0, 0)}
    made = sorted(os.path.basename(p).rsplit("-", 5)[0] for p in glob.glob(f"{calls}/*"))
    assert made == ["broken-1", "digital-1", "mixed-1", "mixed-2", "scan-1", "scan-ocr"]
