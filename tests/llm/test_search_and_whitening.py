"""Ranked lexical search and whitening of vectors against plain Python over the same small rows."""

import collections
import math
import random
import re

import numpy as np
import pytest
from docweave.llm import lexical, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k):
    """``{item: [(doc, score), ...]}`` by scoring every document for every item."""
    counts = [(i, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n = sum(c.total() > 0 for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = collections.Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * c.total() * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            scores.append((-score, i))
        out[item] = [(i, -s) for s, i in sorted(scores)[:k] if s < 0]
    return out


@pytest.mark.parametrize("cells, tile", [(1 << 23, 2_048), (60, 3)])
def test_lexical_search_equals_scoring_everything(spark, monkeypatch, cells, tile):
    monkeypatch.setattr(lexical, "BLOCK_CELLS", cells)
    monkeypatch.setattr(lexical, "ITEM_TILE_TERMS", tile)
    rng = random.Random(1)
    vocabulary = ["the", "The", "café", "CAFÉ", "x1", "_", "don't", "中文", "a-b", "\x7f", "rare", *[f"w{i}" for i in range(30)]]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    docs = [None, "", " -- ", "only", *[text(rng.randrange(60)) for _ in range(250)], "copy w1", "copy w1", "w2 " * 50_000]
    docs = list(enumerate(docs))
    items = [(1, "the rare café"), (2, None), (3, ""), (4, "w1 w1 copy"), (5, "unknown"), (6, "w2 " * 300), (7, text(40))]
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, score int, item_id string")
    asked = spark.createDataFrame([(i, t, "x") for i, t in items + items[:1]], "item_id long, text string, rank string")
    found = collections.defaultdict(list)
    for r in lexical.search_documents(frame.repartition(5), asked).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(found[r.item_id])
    assert found == {i: best for i, best in ranked(docs, items, 10).items() if best}


def test_lexical_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search_documents(docs.where("false"), items).count() == 0
    assert lexical.search_documents(docs, items.where("false")).count() == 0


def test_item_tiles_stay_exact():
    block = lexical.ItemBlock([1, 2], [collections.Counter({b"a": 10**6, b"b": 1}), collections.Counter(c=5)], {b"a": 0, b"b": 1, "c": 2})
    tiles = lexical.item_tiles(block, np.array([30_000, 7, 9]))
    assert [(low, high, tile.dtype.kind) for low, high, tile in tiles] == [(0, 1, "i"), (1, 3, "f")]


@pytest.mark.parametrize("width, rows", [(24, 900), (3, 50)])
def test_whitening_equals_a_dense_eigendecomposition(spark, width, rows):
    rng = np.random.default_rng(3)
    scales = np.array([3.0, 2.99, 1.5, 1.0, *[0.5] * width])[:width]
    data = (rng.standard_normal((rows, width)) * scales + 5).astype(np.float32).tolist()
    data += [None, [1.0, None, *[0.0] * (width - 2)], [float("nan")] * width, [float("inf")] * width, data[0], data[0], [0.5], []]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(data)], "vec_id long, embedding array<float>, component string")
    found = collections.defaultdict(dict)
    for r in whitening.whiten(frame.repartition(4)).collect():
        found[r.vec_id][r.component] = r
    usable = {i: [*map(lambda c: math.floor(256 * c), v), *[0] * (width - len(v))] for i, v in enumerate(data)
              if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    assert found.keys() == usable.keys()
    fit = np.array(sorted({*map(tuple, usable.values())}), float)
    mean = fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    sums = [int(s) for s in fit.sum(axis=0)]
    signs = {}
    for i, x in usable.items():
        assert sorted(found[i]) == list(range(1, min(4, width) + 1))
        for component, r in found[i].items():
            expected = (np.array(x) - mean) @ vectors[:, -component] / math.sqrt(values[-component])
            sign = signs.setdefault(component, math.copysign(1, expected * r.whitened))
            assert abs(sign * r.whitened - expected) < 1e-9 and r.n == len(fit)
            assert r.deviation == sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums))
            assert abs(r.explained / (values[-component] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.where("vec_id = 3")).count() == 0


def test_deviations_beyond_the_range_of_longs():
    x = np.array([[2.0**40, 1.0], [1.0, 2.0]])
    assert whitening._deviations(x, 10**6, [0, 0]).tolist() == [2**63 - 1, 5 * 10**12]
