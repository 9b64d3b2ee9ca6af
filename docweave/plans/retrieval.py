"""Search over what was ingested, answered from the index segments that the runs stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.operators import search
from docweave.operators.embed import encoder_name
from docweave.plans.segments import keyword_index
from docweave.plans.store import Store


def search_store(store: Store, questions: DataFrame, k: int = config.DEFAULT.top_k,
                 settings: config.Settings = config.DEFAULT) -> DataFrame:
    """The ``k`` best ingested documents per question (``query_id, query_text``), with their corpus row.

    No document is tokenized or encoded here: postings, statistics and token counts come from the
    committed index segments.  An index made by another text encoder is refused.
    """
    if not store.ingested():
        raise ValueError(f"no committed run under {store.root}")
    postings, statistics, documents = keyword_index(store)
    other = documents.filter(F.col("encoder") != encoder_name(settings)).select("encoder").first()
    if other:
        raise ValueError(f"the index was made by encoder {other.encoder}, not {encoder_name(settings)}")
    top = search.hybrid_top_k(postings, statistics, documents, questions, k, settings)
    return (top.withColumnRenamed("doc_id", "file_name").withColumn("rank", F.col("rank").cast("int"))
            .join(store.read("corpus"), "file_name"))
