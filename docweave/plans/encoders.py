"""Text encoders as arguments: the corpus's vectors by encoder, and search with the one in use.

The vectors of each encoder stay in the store under its name.  Switching encodes only the corpus
rows that have no vector of the new encoder, and takes effect with the commit; until then
searches use the one before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions.text import cap
from docweave.operators import search
from docweave.operators.embed import TEXTS_AT_ONCE, byte_pair_matrix
from docweave.plans.store import Store


@dataclass(frozen=True)
class Encoder:
    """A text encoder.

    ``load`` is called once per task and returns the model: a function from texts (None among them) to
    a matrix with a row of ``dim`` numbers for each.  A row of zeros means that the text has no vector.
    """

    name: str
    dim: int
    load: Callable[[], Callable[[list[str | None]], np.ndarray]]


def byte_pair_encoder(dim: int = 1024) -> Encoder:
    """Counts of adjacent bytes of the text in UTF-8, the model for images applied to texts."""
    def load() -> Callable[[list[str | None]], np.ndarray]:
        return lambda texts: byte_pair_matrix([None if t is None else t.encode() for t in texts], dim)

    return Encoder(f"byte-pairs-{dim}", dim, load)


def encode(rows: DataFrame, encoder: Encoder, text_col: str = "text", out_col: str = "vector",
           settings: config.Settings = config.DEFAULT) -> DataFrame:
    """Add the encoder's vector of each text's first 8,000 code points, NULL where it has none."""
    @F.pandas_udf("array<float>")
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = encoder.load()
        for batch in batches:
            rows = []
            # The model sees a few texts at a time, since its working memory grows with them.
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                texts = [None if pd.isna(t) else t for t in batch.iloc[start:start + TEXTS_AT_ONCE]]
                matrix = np.asarray(model(texts), np.float32).reshape(len(texts), encoder.dim)
                rows += [row if row.any() else None for row in matrix]
            yield pd.Series(rows, dtype=object)

    return rows.withColumn(out_col, vectors(cap(F.col(text_col), settings.embed_text_chars)))


def encoder_in_use(store: Store) -> tuple[str, int] | None:
    """Name and dimension of the encoder that was switched to last."""
    last = (store.read_by_run("encoders").join(store.commits().select("run_id", "seq"), "run_id")
            .orderBy(F.desc("seq")).select("encoder", "dim").first())
    return last and (last.encoder, last.dim)


def switch_encoder(store: Store, encoder: Encoder, now: _dt.datetime, settings: config.Settings = config.DEFAULT) -> None:
    """Encode the corpus with ``encoder`` where that is not done yet, and use it from then on."""
    spark, name = store.spark, F.lit(encoder.name).alias("encoder")
    done = store.read("encodings").filter(F.col("encoder") == encoder.name)
    new = store.read("corpus").select("file_name", "text").join(done, "file_name", "left_anti")
    run_id = f"append-encoder-{store.next_seq():06d}"
    store.write("encodings", encode(new, encoder, settings=settings).select("file_name", name, "vector"), run_id)
    store.write("encoders", spark.createDataFrame([(encoder.name, encoder.dim, now)], "encoder string, dim int, switched_at timestamp_ntz"),
                run_id)
    store.commit(run_id, now, 0)


def search_encoded(store: Store, questions: DataFrame, encoder: tuple[str, int], k: int = config.DEFAULT.top_k,
                   settings: config.Settings = config.DEFAULT) -> DataFrame:
    """``query_id, rank, file_name, score``: the ``k`` nearest documents by cosine of each question.

    ``questions`` has ``query_id, vector``, made by the encoder with the given name and dimension; one
    other than the encoder in use is refused.
    """
    current = encoder_in_use(store)
    if current != encoder:
        raise ValueError(f"the corpus is encoded by {current}, the questions by {encoder}")
    documents = store.read("encodings").filter(F.col("encoder") == encoder[0])
    hits = search.dense_top_k(store.spark, documents, ["file_name"], "vector", questions, "vector", "dense", encoder[1], k,
                              settings=settings)
    return search.rank_top_k(hits, k, ["file_name"]).select("query_id", F.col("rank").cast("int"), "file_name", "score")
