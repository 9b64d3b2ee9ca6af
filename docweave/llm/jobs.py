"""Named jobs ``(spark, root) -> DataFrame`` over the tables under ``root``.

Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm import (bpe, jaccard, lexical, packing, quality, secrets, sentence_pieces, token_counts, token_store,
                          top_k, url_filter, warc, whitening)
from docweave.session import new_folder

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Sites whose pages are left out unless a rule says otherwise, under each of their domains.
BLOCKED_SITES = ("adult-x", "ads-track", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_DOMAINS = ("example.com", "example.net", "example.org")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids as Parquet and returns their places and checksums as read back."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, root, "documents"), path, byte_tokenizer(), end_id=2)
    return token_store.checksums(spark, path)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, root, "documents"), byte_tokenizer())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Packs all documents into training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), byte_tokenizer(), end_id=0)


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return _table(spark, root, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def poor_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as bad."""
    return _table(spark, root, "labels").where("quality = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    scored = quality.with_quality(_table(spark, root, "documents").select("doc_id", "text"),
                                  trusted_documents(spark, root), poor_documents(spark, root))
    return scored.select("doc_id", "quality.*").withColumnRenamed("failed", "base_failed")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    marked = secrets.with_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    spans, kinds = F.col("secret_spans"), [p.kind for p in secrets.PATTERNS]
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return marked.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in kinds],
        F.sha2(secrets.joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256"),
        secrets.joined(spans).alias("spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least three quarters alike."""
    return jaccard.near_duplicates(_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    entries = [(e, verdict, True) for e, verdict in URL_RULES.items()]
    entries += [(f"{site}.{domain}/", "block", False) for site in BLOCKED_SITES for domain in BLOCKED_DOMAINS]
    index = url_filter.share_index(spark, url_filter.build_index(entries))
    return url_filter.filter_urls(_table(spark, root, "pages"), index)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram model of the byte-level vocabulary."""
    return token_counts.count_tokens(_table(spark, root, "documents"), byte_tokenizer())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what the archives hold when read back."""
    path = new_folder(spark, "warc")
    warc.write_pages(_table(spark, root, "pages"), path)
    records = warc.read_archives(spark, path, with_payload=False).where("gap IS NULL")
    return records.select(warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", warc.page_id(F.col("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _table(spark, root, "embeddings")
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, of the text decoded from them and of the pieces' places."""
    pieces = sentence_pieces.encode_pieces(_table(spark, root, "documents"), piece_model())
    return pieces.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.crc32(F.concat("starts", "ends")).alias("places_crc32"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return lexical.search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first four whitened components, with the share of variance that each explains."""
    return whitening.whiten(_table(spark, root, "embeddings"), components=4)
