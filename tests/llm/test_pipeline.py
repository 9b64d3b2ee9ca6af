"""The corpus pipeline, stage by stage and whole, over small made-up documents."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, n_chars long, quality string, secret_spans int, Secret_Entropy int, node int"
STAGES = dict(corpus_pipeline.STAGES)


def prose(rng, n):
    return " ".join("".join(rng.choices("aeilnorst", k=rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up: plain prose, copies of one text, a password, an empty text, a short one and one that repeats itself."""
    rng = random.Random(4)
    plain = [prose(rng, 200) for _ in range(12)]
    return [*plain, plain[0], plain[0] + " end", prose(rng, 150) + " password=hunter22", None, "", "too short", "x y " * 90]


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, len(t or ""), "kept", 1, 2, 3) for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[1:2], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 12, 2)] + [(18, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, root):
    return spark.read.parquet(f"{root}/documents.parquet")


def test_every_stage_but_the_last_keeps_all_columns(spark, docs, root):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns, name
        row = out.where("doc_id = 2").first()
        assert (row.quality, row.secret_spans, row.Secret_Entropy, row.node) == ("kept", 1, 2, 3), name


def test_quality_stage(spark, docs, root):
    kept = sorted(r.doc_id for r in STAGES["quality rules"](spark, docs, root).select("doc_id").collect())
    assert set(kept) <= {*range(15)} and {0, 2, 4, 6, 8, 10} <= set(kept)


def test_near_duplicate_stage(spark, docs, root):
    kept = sorted(r.doc_id for r in STAGES["near duplicates"](spark, docs, root).select("doc_id").collect())
    assert kept == sorted([*range(12), 1, *range(14, 19)])


def test_secrets_stage(spark, docs, root, texts):
    rows = {r.doc_id: r for r in STAGES["secrets"](spark, docs, root).collect()}
    changed = {i for i, t in enumerate(texts) if rows[i].text != t}
    assert changed == {14} and rows[14].text.endswith(" [SECRET]")
    assert rows[14].n_chars == len(rows[14].text)


def test_whole_pipeline_and_an_empty_table(spark, docs, root, tmp_path):
    packed = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in packed}
    assert {0, 2, 4, 6, 8, 10} <= ids <= {*range(12), 14}
    assert all(r.offset + r.length <= 2048 for r in packed)
    docs.where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
