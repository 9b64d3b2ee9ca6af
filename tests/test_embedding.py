"""Hashed text vectors against a plain-Python computation of the same rule."""

import hashlib
import os

import numpy as np
import regex
from docweave.operators.embed import embed_text


def brute_force(text, dim=768, n_chars=8000):
    counts = np.zeros(dim)
    for tok in regex.findall(r"[\p{L}\p{N}]+", (text or "")[:n_chars].lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        counts[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    n = np.linalg.norm(counts)
    return counts / n if n else counts


def test_embed_text_matches_brute_force(spark):
    texts = ["Hello, WORLD! hello", "Ünïcode ΑΒΓ кириллица 42", "", None, "   \t", "x" * 9000 + " tail",
             "abc " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: np.array(r.vector) for r in embed_text(df).collect()}
    for i, t in enumerate(texts):
        assert np.allclose(got[i], brute_force(t), atol=1e-6), i


def test_each_different_token_is_hashed_once(spark, monkeypatch):
    import pyarrow as pa

    from docweave.operators import embed

    hashed, plain = [], embed.signed_codes
    monkeypatch.setattr(embed, "signed_codes", lambda words, dim: hashed.extend(words) or plain(words, dim))
    lists = pa.array([["red"], ["blue", "red", "blå"], [], ["red", "blue"]] * 50)
    found = embed._codes_udf(768).func(lists.slice(1)).to_pylist()
    assert len(found) == 199 and sorted(hashed) == sorted(w.encode() for w in ("red", "blue", "blå"))
    for tokens, codes in zip(lists.to_pylist()[1:5], found):
        counts = np.bincount(np.abs(codes).astype(int) - 1, weights=np.sign(codes), minlength=768)
        assert np.allclose(counts / (np.linalg.norm(counts) or 1), brute_force(" ".join(tokens)))
