"""File-name, text and layout rules on small hand-built rows, odd cases included."""

import json

from pyspark.sql import functions as F

from docweave.functions import names
from docweave.functions.text import stripped_length
from docweave.operators import discover, layout
from docweave.sources.files import read_text_files


def test_eligibility_rules(spark):
    paths = ["/stage/a.pdf", "/stage/B.PDF", "/stage/c.Md", "/stage/x.pdf ", "/stage/x.pdf.gz",
             "/stage/paged_pdf/d.pdf", "/stage/sub/tmp_images/e.pdf", "/stage/f_page_1.pdf",
             "/stage/homepage.pdf", "/stage/page1.txt", "/stage/g.markdown", "/stage/Paged_PDF/h.pdf"]
    df = spark.createDataFrame([(p,) for p in paths], "path string").withColumn("file_name", names.basename("path"))
    kept = {r.path for r in discover.filter_eligible_files(df).collect()}
    assert kept == {"/stage/a.pdf", "/stage/B.PDF", "/stage/c.Md", "/stage/homepage.pdf", "/stage/page1.txt",
                    "/stage/Paged_PDF/h.pdf"}
    like = {r.path for r in discover.filter_eligible_files(df, page_match="like").collect()}
    assert "/stage/homepage.pdf" not in like and "/stage/a.pdf" in like


def test_document_keys_strip_only_lower_case_extensions(spark):
    df = spark.createDataFrame([("REPORT.PDF",), ("a.b.md",), ("a.TXT",), ("notes.txt",)], "file_name string")
    out = {r.file_name: r.k for r in df.select("file_name", names.document_key("file_name").alias("k")).collect()}
    assert out == {"REPORT.PDF": "REPORT.PDF", "a.b.md": "a.b", "a.TXT": "a.TXT", "notes.txt": "notes"}


def test_distinct_documents_smallest_path_wins(spark):
    rows = [("/stage/z/scan.pdf", "scan.pdf", 1), ("/stage/a/scan.pdf", "scan.pdf", 2),
            ("/stage/scan.pdf", "scan.pdf", 3), ("/stage/Scan.pdf", "Scan.pdf", 4)]
    df = spark.createDataFrame(rows, "path string, file_name string, file_size bigint")
    out = {r.file_name: (r.path, r.file_size, r.n_paths) for r in discover.distinct_documents(df).collect()}
    assert out == {"scan.pdf": ("/stage/a/scan.pdf", 2, 3), "Scan.pdf": ("/stage/Scan.pdf", 4, 1)}


def test_stripped_length_uses_every_unicode_space(spark):
    text = "\t\n 　" + "x" * 49 + " \r\n\x1c"
    df = spark.createDataFrame([(text,), ("   ",), (None,)], "t string")
    assert [r.n for r in df.select(stripped_length("t").alias("n")).collect()] == [49, 0, 0]


def test_scanned_threshold_boundary(spark):
    df = spark.createDataFrame([(49, True), (50, False), (50, True)], "n int, img boolean")
    got = [r.t for r in df.select(layout.doc_type_of(F.col("n"), F.col("img"), 50).alias("t")).collect()]
    assert got == ["SCANNED", "DIGITAL", "MIXED"]


def _layouts(spark, docs):
    rows = [(f"/stage/{i}.pdf", 1, d if d is None or isinstance(d, str) else json.dumps(d), None,
             None) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, pass int, layout_json string, error string, parsed_at timestamp_ntz")


def test_layout_text_and_image_flag(spark):
    docs = [
        {"content": [{"type": "text", "text": "a"}, {"type": "IMAGE", "text": "skip"}, 7,
                     {"type": "table", "text": "", "content": "b"}, {"type": "text", "text": None}]},
        {"content": "see ![fig](x.png) here"},
        {"content": "broken ![fig\n](x.png) and [a](b)"},
        {"content": None, "images": [1, 2]},
        [1],
        "{not json",
        None,
    ]
    parsed = layout.layout_text(layout.parse_layout_json(_layouts(spark, docs)))
    out = {r.path: r for r in parsed.collect()}
    assert (out["/stage/0.pdf"].text, out["/stage/0.pdf"].has_images) == ("ab", True)
    assert (out["/stage/1.pdf"].text, out["/stage/1.pdf"].has_images) == ("see ![fig](x.png) here", True)
    assert out["/stage/2.pdf"].has_images is False
    assert (out["/stage/3.pdf"].text, out["/stage/3.pdf"].n_images, out["/stage/3.pdf"].content_kind) == ("", 2, "none")
    assert out["/stage/4.pdf"].failed is True and out["/stage/4.pdf"].text is None
    assert out["/stage/5.pdf"].failed is False and out["/stage/5.pdf"].content_kind == "none"
    assert out["/stage/6.pdf"].failed is False and out["/stage/6.pdf"].text == ""


def test_text_files_keep_bom_and_isolate_bad_bytes(spark):
    rows = [("a.txt", "﻿hi\r\n".encode()), ("b.md", b"\xff\xfe bad"), ("c.txt", None), ("d.txt", b"")]
    out = {r.file_name: r for r in read_text_files(spark.createDataFrame(rows, "file_name string, content binary")).collect()}
    assert out["a.txt"].text == "﻿hi\r\n" and out["a.txt"].error is None
    assert out["b.md"].text is None and out["b.md"].error
    assert out["c.txt"].text is None and out["c.txt"].error
    assert out["d.txt"].text == "" and out["d.txt"].error is None
    assert {r.doc_type for r in out.values()} == {"TEXT"}
