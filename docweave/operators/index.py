"""Search indexes: keyword postings and statistics, and the vector index.

Terms are counted document by document with Arrow's grouping, so a shuffle carries
one row per distinct term of a document.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave import config
from docweave.functions import vectors as V
from docweave.functions.text import cap, tokens

# Documents whose tokens are counted at a time.
DOCUMENTS_AT_ONCE = 256


def document_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n_chars: int = config.DEFAULT.stored_text_chars, keep: list[str] | None = None) -> DataFrame:
    """``id, *keep, tokens, doc_len`` over the stored (capped) text; NULL text has no tokens."""
    return (docs.select(F.col(id_col), *keep or [], tokens(cap(F.col(text_col), n_chars)).alias("tokens"))
            .withColumn("doc_len", F.size("tokens").cast("bigint")))


def term_counts(doc_tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``term, id, tf, doc_len`` for every term of every row, counted where the row is: nothing is shuffled."""
    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                tokens = part.column("tokens")
                terms = pa.table({"row": pc.list_parent_indices(tokens), "term": pc.list_flatten(tokens)})
                found = terms.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")])
                docs = pa.Table.from_batches([part.select([id_col, "doc_len"])]).take(found["row"])
                yield from pa.table([found["term"], docs[id_col], found["count_all"], docs["doc_len"]],
                                    names=["term", id_col, "tf", "doc_len"]).to_batches()

    return doc_tokens.select(id_col, "doc_len", "tokens").mapInArrow(
        count, f"term string, {id_col} {dict(doc_tokens.dtypes)[id_col]}, tf bigint, doc_len bigint")


def _merged(counts: DataFrame) -> DataFrame:
    """One row per term and id: an id that comes in several rows has their terms together."""
    return (counts.groupBy(*counts.columns[:2]).agg(F.sum("tf").alias("tf"), F.first("doc_len").alias("doc_len")))


def postings(doc_tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``term, id, tf, doc_len``: one row per term occurring in a document."""
    return _merged(term_counts(doc_tokens, id_col))


def sorted_postings(doc_tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The postings as :func:`by_term` sorts them, merged after its shuffle instead of by one of their own."""
    return _merged(term_counts(doc_tokens, id_col).repartitionByRange("term", id_col)).sortWithinPartitions("term", id_col)


def corpus_stats(doc_tokens: DataFrame) -> DataFrame:
    """One row: ``n_docs`` and ``avg_len`` (mean tokens per document)."""
    return doc_tokens.agg(F.count("*").alias("n_docs"),
                          F.avg(F.col("doc_len").cast("double")).alias("avg_len"))


def idf(df: F.Column, n_docs: F.Column) -> F.Column:
    """BM25 inverse document frequency, ln(1 + (N - df + 0.5) / (df + 0.5))."""
    return F.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))


def index_statistics(post: DataFrame, doc_tokens: DataFrame) -> DataFrame:
    """``term, df, idf, n_docs, avg_len`` for every distinct term."""
    stats = corpus_stats(doc_tokens)
    n_docs = stats.select("n_docs").scalar()
    avg_len = stats.select("avg_len").scalar()
    dfs = post.groupBy("term").agg(F.count("*").alias("df"))
    return dfs.select("term", "df", idf(F.col("df"), n_docs).alias("idf"),
                      n_docs.alias("n_docs"), avg_len.alias("avg_len"))


def by_term(post: DataFrame) -> DataFrame:
    """Postings range-partitioned and sorted by term and document, so that a term is found by file statistics."""
    return post.repartitionByRange("term", post.columns[1]).sortWithinPartitions("term", post.columns[1])


def write_keyword_index(post: DataFrame, stats: DataFrame, path: str) -> None:
    """Write the postings, sorted already, plus the statistics."""
    post.write.mode("overwrite").parquet(f"{path}/postings")
    stats.write.mode("overwrite").parquet(f"{path}/statistics")


def build_vector_index(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """Unit-length copies of non-zero vectors of the most common length, all in cell 0.

    Returns ``id, vector, cell, dim``; the norm is computed in double precision.
    """
    sized = vectors.filter(F.col(vec_col).isNotNull()).withColumn("dim", F.size(vec_col))
    common = (sized.groupBy("dim").agg(F.count("*").alias("n"))
              .orderBy(F.desc("n"), F.desc("dim")).limit(1).select("dim"))
    dim = common.scalar()
    return (sized.filter(F.col("dim") == dim)
            .withColumn("_norm", V.l2_norm(F.col(vec_col)))
            .filter(F.col("_norm") > 0)
            .select(F.col(id_col), V.divide(F.col(vec_col), F.col("_norm"), "float").alias("vector"),
                    F.lit(0).cast("int").alias("cell"), "dim"))


def write_vector_index(index: DataFrame, path: str) -> None:
    """Write the vectors partitioned by cell and record the encoder dimension."""
    index.drop("dim").write.mode("overwrite").partitionBy("cell").parquet(f"{path}/vectors")
    index.select("dim").distinct().write.mode("overwrite").parquet(f"{path}/encoder")
