"""Searches of many questions, clusters of vectors and encoding of many texts at once."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docweave import config
from docweave.operators import embed, index
from docweave.plans import encoders

TINY_BLOCKS = replace(config.DEFAULT, query_block_rows=3)


@pytest.fixture(scope="module")
def docs(spark):
    """Short texts made up for the test; half of them are copies of one."""
    words = ["red", "green", "blue", "stone", "river", "cloud", "tree"]
    texts = [" ".join(words[(i * j + i // 7) % 7] for j in range(1, 2 + i % 9)) for i in range(200)]
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(i, "red river") for i in range(200, 400)],
                                 "doc_id bigint, text string").repartition(3)


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(
        ["red river", "blue", "green stone tree", "cloud cloud", "unknown", "", None, "red", "tree river blue"])],
        "query_id bigint, query_text string")


def test_encoders_see_few_texts_at_a_time(spark):
    def load():
        def model(texts):
            assert len(texts) <= embed.TEXTS_AT_ONCE
            return np.ones((len(texts), 2))
        return model

    rows = spark.range(1000).select(F.col("id").cast("string").alias("text")).coalesce(1)
    assert encoders.encode(rows, encoders.Encoder("ones", 2, load)).filter("vector = array(1f, 1f)").count() == 1000


def test_hashed_vectors_expand_few_texts_at_a_time(spark, monkeypatch):
    sizes = []
    counts = embed.counts_matrix
    monkeypatch.setattr(embed, "counts_matrix", lambda v, p, n, dim: sizes.append(n) or counts(v, p, n, dim))
    codes = pd.Series([np.array([1, -2, 2 + i % 5]) for i in range(1000)])
    found = np.stack(embed._hashed_vector_udf(8).func(codes).to_list())
    assert max(sizes) <= embed.TEXTS_AT_ONCE
    expected = embed.unit_rows(np.stack([counts(c, np.zeros(3, int), 1, 8)[0] for c in codes]))[0]
    assert np.allclose(found, expected)


def test_sorting_postings_takes_one_shuffle_and_merges_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "red river red"), (1, "red river red"), (2, "River")], "doc_id bigint, text string")
    found = index.sorted_postings(index.document_tokens(docs))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("red", 1, 4, 3), ("river", 1, 2, 3), ("river", 2, 1, 1)]
    assert sorted(found.collect()) == sorted(index.postings(index.document_tokens(docs)).collect())
