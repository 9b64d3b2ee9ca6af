"""Embeddings: signed feature hashing for text, byte-pair histograms for images.

Tokenising runs as a JVM expression (``regexp_extract_all``).  Hashing, once for
each different token of an Arrow batch, and the final bincount run in Python.
No shuffle is involved: embedding is a narrow map.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions.text import cap, tokens

# Texts or images whose counts are held as a matrix at a time.
TEXTS_AT_ONCE = 256


def signed_codes(words: list[bytes], dim: int) -> np.ndarray:
    """Signed feature-hash code of every word.

    For a word with lower-case hex digest h = md5(word): the bucket is
    int(h[0:8], 16) mod dim and the sign is + when h[8] is 0-7.  The code is
    sign * (bucket + 1), so one integer carries both; a vectorised
    bincount turns codes into counts.
    """
    digests = np.frombuffer(b"".join(hashlib.md5(w, usedforsecurity=False).digest() for w in words), ">u4").reshape(-1, 4)
    codes = (digests[:, 0] % dim + 1).astype(np.int32)
    return np.where(digests[:, 1] < 1 << 31, codes, -codes)


def _codes_udf(dim: int):
    @F.arrow_udf("array<int>")
    def codes(token_lists: pa.Array) -> pa.Array:
        # Texts share most of their words, so each is hashed once.
        words = pc.list_flatten(token_lists).dictionary_encode()
        of_word = pa.array(signed_codes(words.dictionary.cast(pa.binary()).to_pylist(), dim), pa.int32())
        ends = np.cumsum(pc.list_value_length(token_lists).to_numpy(zero_copy_only=False))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), of_word.take(words.indices))

    return codes


def text_codes(text: str | Column, n_chars: int = config.DEFAULT.embed_text_chars,
               dim: int = config.DEFAULT.text_dim) -> Column:
    """Signed bucket codes of the tokens in the first ``n_chars`` code points."""
    t = F.col(text) if isinstance(text, str) else text
    # Never NULL; said so, since a filter on NULL would hash all tokens once more.
    return F.coalesce(_codes_udf(dim)(tokens(cap(t, n_chars))), F.array().cast("array<int>"))


def encoder_name(settings: config.Settings = config.DEFAULT) -> str:
    """Names the text encoder and its parameters; an index answers only questions encoded alike."""
    return f"signed-hash-{settings.text_dim}-{settings.embed_text_chars}"


def counts_matrix(values: np.ndarray, parents: np.ndarray, n_rows: int, dim: int) -> np.ndarray:
    """Dense (n_rows, dim) float64 matrix of signed counts from flattened codes."""
    if len(values) == 0:
        return np.zeros((n_rows, dim))
    values = values.astype(np.int64)
    idx = parents.astype(np.int64) * dim + (np.abs(values) - 1)
    return np.bincount(idx, weights=np.sign(values), minlength=n_rows * dim).reshape(n_rows, dim)


def unit_rows(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows divided by their L2 norm (zero rows stay zero), and the norms."""
    norms = np.sqrt(np.einsum("ij,ij->i", m, m))
    safe = np.where(norms > 0, norms, 1.0)
    return m / safe[:, None], norms


def _hashed_vector_udf(dim: int):
    def vectors(codes: pd.Series) -> np.ndarray:
        lengths = codes.map(lambda c: 0 if c is None else len(c)).to_numpy()
        flat = np.concatenate([c for c in codes if c is not None and len(c)]) if lengths.sum() else np.zeros(0, np.int64)
        parents = np.repeat(np.arange(len(codes)), lengths)
        return unit_rows(counts_matrix(flat, parents, len(codes), dim))[0].astype(np.float32)

    @F.pandas_udf("array<float>")
    def hashed_vector(codes: pd.Series) -> pd.Series:
        # A batch may hold many long texts, so only a few are expanded at a time.
        return pd.Series([v for i in range(0, len(codes), TEXTS_AT_ONCE) for v in vectors(codes.iloc[i:i + TEXTS_AT_ONCE])])

    return hashed_vector


def embed_text(docs: DataFrame, text_col: str = "text", out_col: str = "vector",
               settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Add the signed feature-hashed vector of the first 8,000 code points.

    Documents without tokens, or whose signed counts cancel, get all zeros.
    The model is lexical, not semantic: equal token multisets give equal vectors.
    """
    codes = text_codes(text_col, settings.embed_text_chars, settings.text_dim)
    return docs.withColumn(out_col, _hashed_vector_udf(settings.text_dim)(codes))


def byte_pair_matrix(blobs: list[bytes], dim: int) -> np.ndarray:
    """(n, dim) counts of (257 * b[i] + b[i+1]) mod dim over adjacent bytes."""
    out = np.zeros((len(blobs), dim))
    for i, blob in enumerate(blobs):
        if blob is None or len(blob) < 2:
            continue
        b = np.frombuffer(bytes(blob), dtype=np.uint8).astype(np.int64)
        out[i] = np.bincount((257 * b[:-1] + b[1:]) % dim, minlength=dim)
    return out


def _byte_pair_udf(dim: int):
    @F.pandas_udf("array<float>")
    def byte_pair_vector(blobs: pd.Series) -> pd.Series:
        vectors = []
        for i in range(0, len(blobs), TEXTS_AT_ONCE):
            unit, norms = unit_rows(byte_pair_matrix(list(blobs.iloc[i:i + TEXTS_AT_ONCE]), dim))
            vectors += [v if n > 0 else None for v, n in zip(unit.astype(np.float32), norms)]
        return pd.Series(vectors, dtype=object)

    return byte_pair_vector


def embed_images(images: DataFrame, bytes_col: str = "image_bytes", out_col: str = "image_vector",
                 settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Add the unit-length byte-pair histogram of each image (NULL under 2 bytes).

    It measures byte similarity, not visual similarity; a semantic image
    model can be supplied in its place with the same output column.
    """
    return images.withColumn(out_col, _byte_pair_udf(settings.image_dim)(F.col(bytes_col)))


NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def cast_vectors(df: DataFrame, json_col: str, dim: int) -> DataFrame:
    """Turn encoder output (a JSON number list) into ``vector`` array<float> and ``error``.

    A vector is set only for a JSON array of exactly ``dim`` finite numbers;
    anything else leaves it NULL with a reason.
    """
    v = F.try_parse_json(F.col(json_col))
    arr = F.when(F.schema_of_variant(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))

    def numeric(x: Column) -> Column:
        s = F.schema_of_variant(x)
        return s.isin(*NUMERIC_VARIANT_TYPES) | s.startswith("DECIMAL")

    doubles = F.transform(arr, lambda x: F.try_variant_get(x, "$", "double"))
    floats = F.transform(doubles, lambda x: x.cast("float"))
    finite = F.forall(floats, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    error = (F.when(F.col(json_col).isNull(), F.lit("encoder returned nothing"))
             .when(v.isNull(), F.lit("encoder output is not valid JSON"))
             .when(arr.isNull(), F.lit("encoder output is not a JSON array"))
             .when(F.size(arr) != dim, F.format_string("expected %d values, got %d", F.lit(dim), F.size(arr)))
             .when(~F.forall(arr, numeric), F.lit("encoder output holds a non-number"))
             .when(~finite, F.lit("encoder output holds a non-finite number")))
    return df.withColumn("error", error).withColumn(
        "vector", F.when(F.col("error").isNull(), floats))
