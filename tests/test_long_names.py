"""Images of files whose names are longer than a file system takes."""

import base64
import datetime as dt
import json
import os
import tempfile

import pytest

from docweave.jobs import layouts, run
from docweave.operators.images import stored_path, write_image_files
from docweave.sources.tables import SCHEMAS

NAME = "é" * 127 + "x.pdf"
AT = dt.datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def long_name_root(spark):
    """Tables with one PDF, made up for the test, that has text, one image and a name of 259 bytes."""
    root, path = tempfile.mkdtemp(prefix="long-names-"), f"/stage/{NAME}"
    image = {"image_base64": base64.b64encode(b"\x89PNG" * 2000).decode()}
    content = "A report with a figure, long enough to count as text. ![figure](figure.png)"
    rows = {"uploads": [(path, AT, 3, b"pdf")],
            "layouts": [(path, p, json.dumps({"content": content, "images": [image]}), None, AT) for p in (1, 2)],
            "search_queries": [(1, "figure", AT, "u")]}
    for name in ("uploads", "layouts", "ocr_results", "ingest_log", "search_queries"):
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_long_image_names_are_cut_and_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="images-")
    names = [NAME, NAME.replace("x.pdf", "y.pdf"), "short.pdf"]
    kept = spark.createDataFrame([(n, 0, n.encode()) for n in names],
                                 "file_name string, image_index int, image_bytes binary")
    rows = write_image_files(kept, folder).collect()
    assert {r.image_path for r in rows} == {f"tmp_images/{n[:-4]}_img_0.png" for n in names}
    for r in rows:
        with open(os.path.join(folder, stored_path(r.image_path)), "rb") as f:
            assert f.read() == r.file_name.encode()
    assert stored_path("tmp_images/short_img_0.png") == "tmp_images/short_img_0.png"


@pytest.mark.parametrize("job", [layouts.extract_images, layouts.write_image_files, run.ingest_run, run.resume_after_crash,
                                 run.search_ingested])
def test_jobs_take_files_with_long_names(spark, long_name_root, job):
    assert [r.file_name for r in job(spark, long_name_root).collect()] == [NAME]
