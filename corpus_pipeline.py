"""Prepares a corpus for training: quality rules, near duplicates, secrets, packing.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)`` and
returns a DataFrame that is stored as Parquet and read again by the next step;
all but the last return the columns of the documents, whatever further ones there are
and whatever they are called.

Documents without text fail the quality rules and go.  Repeated rows are near duplicates
of each other, so one id stays.  An empty table passes every stage and ends empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docweave.llm import jaccard, jobs, packing, quality, secrets
from docweave.llm.words import free_name
from docweave.session import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    verdict = free_name(docs, "quality")
    scored = quality.with_quality(docs, jobs.trusted_documents(spark, root), jobs.poor_documents(spark, root), result=verdict)
    return scored.where(f"{verdict}.kept").drop(verdict)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and counts the characters anew."""
    return secrets.redact(docs).selectExpr(
        *["CAST(length(text) AS BIGINT) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs what is left into training sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, jobs.byte_tokenizer(), end_id=0)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root`` and returns the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        folder = new_folder(spark, "stage")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
