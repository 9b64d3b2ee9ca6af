"""Parser and OCR callables as jobs: one call per file, failures isolated per file."""

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from docweave.operators import extract, layout

NOW = dt.datetime(2026, 7, 1)
# Python workers cannot import this test module; ship its stub callables by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _stub_parser(content: bytes, extract_images: bool):
    # Made-up parser for the test: the bytes say what the "document" holds.
    text = content.decode("utf-8")
    if text.startswith("boom"):
        raise ValueError("cannot parse")
    if text.startswith("scan"):
        return {"content": "  "}
    if text.startswith("list"):
        return '[1]'
    result = {"content": [{"type": "text", "text": text}, {"type": "IMAGE"}] if "img" in text else text}
    if extract_images:
        result["images"] = [{"image_base64": "aGVsbG8="}]
    return result


def _stub_ocr(content: bytes):
    # Made-up OCR engine for the test.
    if content.startswith(b"scan-bad"):
        raise RuntimeError("page image unreadable")
    return {"content": "recognised " + content.decode("utf-8")}


def _files(spark):
    rows = [("/stage/a/digital.pdf", b"plain text long enough to pass the scanned threshold easily, yes"),
            ("/stage/a/mixed.pdf", b"img text long enough to pass the scanned threshold easily, yes"),
            ("/stage/b/scan.pdf", b"scan 1"),
            ("/stage/c/scan.pdf", b"scan-bad 2"),
            ("/stage/a/broken.pdf", b"boom"),
            ("/stage/a/array.pdf", b"list"),
            ("/stage/a/unreadable.pdf", None)]
    return spark.createDataFrame(rows, "path string, content binary")


def test_parser_runs_once_per_file_and_isolates_failures(spark):
    out = {r.path: r for r in extract.extract_layout(_files(spark), _stub_parser, 1, NOW).collect()}
    assert len(out) == 7 and all(r["pass"] == 1 and r.parsed_at == NOW for r in out.values())
    assert out["/stage/a/broken.pdf"].layout_json is None
    assert out["/stage/a/broken.pdf"].error == "ValueError: cannot parse"
    assert out["/stage/a/unreadable.pdf"].error == extract.NO_CONTENT
    assert out["/stage/a/array.pdf"].layout_json == "[1]" and out["/stage/a/array.pdf"].error is None


def test_layouts_from_the_parser_classify_and_take_ocr(spark):
    files = _files(spark).filter(F.col("content").isNotNull())
    layouts = extract.extract_layout(files, _stub_parser, 1, NOW)
    pdfs = files.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path")
    got = {(r.path, r.doc_type, r.failed) for r in layout.classify_pdfs(pdfs, layouts).collect()}
    assert got == {("/stage/a/digital.pdf", "DIGITAL", False), ("/stage/a/mixed.pdf", "MIXED", False),
                   ("/stage/b/scan.pdf", "SCANNED", False), ("/stage/c/scan.pdf", "SCANNED", False),
                   ("/stage/a/broken.pdf", None, True), ("/stage/a/array.pdf", None, True)}
    scanned = files.filter(F.col("path").endswith("scan.pdf"))
    ocr = extract.run_ocr(scanned, _stub_ocr, NOW)
    res = {r.path: r for r in layout.ocr_fallback(
        scanned.select(F.lit("scan.pdf").alias("file_name"), "path"), ocr).collect()}
    assert res["/stage/b/scan.pdf"].text == "recognised scan 1" and not res["/stage/b/scan.pdf"].failed
    assert res["/stage/c/scan.pdf"].failed


def test_second_pass_returns_images(spark):
    files = _files(spark).filter(F.col("path") == "/stage/a/mixed.pdf")
    second = extract.extract_layout(files, _stub_parser, 2, NOW)
    row = second.collect()[0]
    assert row["pass"] == 2 and '"images"' in row.layout_json


def test_results_of_few_files_are_held_at_a_time(spark):
    sizes = [len(part) for part in extract._few_at_a_time([pd.DataFrame({"path": range(150)}), pd.DataFrame({"path": [1]})])]
    assert sizes == [64, 64, 22, 1]
    files = spark.range(150).select(F.col("id").cast("string").alias("path"), F.encode(F.col("id").cast("string"), "UTF-8").alias("content"))
    rows = extract.extract_layout(files.coalesce(1), lambda content, images: content.decode()).collect()
    assert sorted(r.path for r in rows) == sorted(r.layout_json for r in rows) == sorted(map(str, range(150)))
