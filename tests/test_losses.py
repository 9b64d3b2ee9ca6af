"""Cases in which files, passages or cells could get lost."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from docweave.jobs.common import empty
from docweave.jobs.layouts import usage_by_month
from docweave.operators.images import write_image_files
from docweave.plans.ingest import RunInputs
from docweave.plans.store import Store

NOW = dt.datetime(2026, 7, 1)


def test_only_a_missing_table_reads_as_empty(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("parsed", ["x"]).count() == 0
    store.root = "nosuchscheme://store"
    with pytest.raises(Exception) as raised:
        store.read("parsed", ["x"]).count()
    assert not isinstance(raised.value, AnalysisException) or raised.value.getCondition() != "PATH_NOT_FOUND"


def test_images_are_written_under_a_hadoop_style_local_uri(spark):
    folder = tempfile.mkdtemp(prefix="images-")
    kept = spark.createDataFrame([("a.pdf", 0, bytearray(b"png"))], "file_name string, image_index int, image_bytes binary")
    row = write_image_files(kept, f"file:{folder}").first()
    with open(f"{folder}/{row.image_path}", "rb") as f:
        assert f.read() == b"png"


def test_usage_by_month_loses_no_page_or_token(spark, data_dir):
    root = f"{data_dir}/odd"
    metered = spark.read.parquet(f"{root}/usage_meter.parquet").selectExpr(
        "count(*)", "sum(n_pages)", "sum(text_tokens)", "sum(image_tokens)")
    found = usage_by_month(spark, root)
    assert tuple(found.selectExpr("sum(n_files)", "sum(pages)", "sum(text_tokens)", "sum(image_tokens)").first()) == tuple(metered.first())
    assert found.select("month", "doc_type").distinct().count() == found.count()
