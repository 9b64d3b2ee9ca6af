"""Ranked lexical search: every item's best documents by whole-number BM25 scores.

Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  Documents are tokenized once per block of items and stored as counts of the
items' terms.  Tasks then multiply tiles: a document tile holds the impact of each
term on each document, an item tile the terms' weights times their occurrences in
the item.  All factors are whole numbers, and an item tile ends before a sum could
reach 2^53, so products in float64 are exact.  A task keeps only each item's k best
documents, equal scores by the smaller id.

Every row is a document of its own, also if it repeats an id; null and blank texts
have no terms and match nothing.  An item id that repeats is answered once, for its
smallest text.  Without documents or items the result is empty.  Other columns are not
read.  Memory is bounded by one item block and one document tile.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.bpe import text_slices
from docweave.session import new_folder

# Items of a block times their terms: the size of its dense matrix.  A longer item has its own block.
BLOCK_CELLS = 1 << 23
ITEM_TILE_TERMS = 2_048
DOCUMENT_TILE_ROWS = 1_024
# No impact of a term on a document reaches this.
IMPACT_BOUND = 10 ** 6
EXACT = 1 << 53
_NO_ID = -(1 << 63)

# Bytes as terms have them: A-Z lowered, everything that separates terms as a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class ItemBlock:
    """Items that are searched for together, with their terms numbered."""

    ids: list
    counts: list[Counter]
    vocabulary: dict[bytes, int]


def item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[ItemBlock]:
    """Blocks of items in id order; only one is held at a time."""
    once = (items.groupBy(F.col(id_column).alias("id")).agg(F.min(text_column).alias("text")).orderBy("id"))
    block = ItemBlock([], [], {})
    for item in once.toLocalIterator():
        counts = Counter(terms((item.text or "").encode()))
        if block.ids and (len(block.ids) + 1) * (len(block.vocabulary) + len(counts)) > BLOCK_CELLS:
            yield block
            block = ItemBlock([], [], {})
        block.ids.append(item.id)
        block.counts.append(counts)
        for term in counts:
            block.vocabulary.setdefault(term, len(block.vocabulary))
    if block.ids:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: all terms of each document, and how often it holds those of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, size = shared.value.get, len(shared.value)
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                at, n_terms, keys = offsets.tolist(), [], []
                for d, (a, b) in enumerate(zip(at, at[1:])):
                    found = terms(data[a:b])
                    n_terms.append(len(found))
                    places = np.fromiter(map(place, found, repeat(-1)), np.int64, len(found))
                    keys.append(places[places >= 0] + d * size)
                keys, counts = np.unique(np.concatenate(keys), return_counts=True)
                ends = np.searchsorted(keys, np.arange(end - row + 1) * size)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(n_terms, pa.int64()),
                     lists(keys % max(size, 1)), lists(counts)], names=["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def item_tiles(block: ItemBlock, weights: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """``first term, end, matrix (terms, items)`` of the block's vocabulary, cut so that products stay exact.

    A single term that could exceed 2^53 alone has a tile of whole numbers.
    """
    matrix = np.zeros((len(block.vocabulary), len(block.ids)), np.int64)
    for i, counts in enumerate(block.counts):
        for term, n in counts.items():
            matrix[block.vocabulary[term], i] = n
    matrix *= weights[:, None]
    tiles, first = [], 0
    while first < len(matrix):
        sums = np.cumsum(matrix[first:first + ITEM_TILE_TERMS], axis=0).max(axis=1)
        width = int(np.searchsorted(sums, EXACT // IMPACT_BOUND))
        tile = matrix[first:first + max(width, 1)]
        tiles.append((first, first + len(tile), tile.astype(np.float64) if width else tile))
        first += len(tile)
    return tiles


def document_impacts(rows: pa.RecordBatch, low: int, high: int, norm: np.ndarray) -> np.ndarray:
    """Impacts (documents, terms from ``low`` to ``high``) from the stored counts and the documents' length terms."""
    lists = rows.column("terms")
    of = np.repeat(np.arange(rows.num_rows), np.asarray(lists.value_lengths()))
    places, tf = lists.flatten().to_numpy(), rows.column("counts").flatten().to_numpy().astype(np.int64)
    here = (places >= low) & (places < high)
    of, places, tf = of[here], places[here] - low, tf[here]
    out = np.zeros((rows.num_rows, high - low))
    out[of, places] = (10 ** 9 * tf) // (1000 * tf + 8 * norm[of])
    return out


def keep_best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's ``k`` highest scores, equal ones by the smaller id."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    kept = np.arange(len(items)) - np.searchsorted(items, items) < k
    return items[kept], ids[kept], scores[kept]


def _search_block(stored: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of each task and item place."""
    n_docs, length = stored.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found = dict(stored.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.get(t, 0) + 1)))
                        for t in range(len(block.vocabulary))], np.int64)
    shared = stored.sparkSession.sparkContext.broadcast(item_tiles(block, weights))
    n_items = len(block.ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(n_items, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENT_TILE_ROWS):
                rows = batch.slice(first, DOCUMENT_TILE_ROWS)
                norm = 25 + (75 * n_docs * rows.column("n_terms").to_numpy()) // max(length, 1)
                scores = np.zeros((rows.num_rows, n_items), np.int64)
                for low, high, tile in shared.value:
                    scores += (document_impacts(rows, low, high, norm).astype(tile.dtype, copy=False) @ tile).astype(np.int64)
                if rows.num_rows > k:
                    least = np.maximum(least, np.partition(scores, rows.num_rows - k, axis=0)[rows.num_rows - k])
                at, items = np.nonzero(scores >= least)
                ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
                best = keep_best(*map(np.concatenate, zip(best, (items, ids[at], scores[at, items]))), k)
                full = np.bincount(best[0], minlength=n_items) == k
                least[full] = np.maximum(least[full], best[2][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], names=["item", "doc_id", "score"])

    return stored.mapInArrow(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id", item_text: str = "text",
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents with a score above 0.

    The documents are read once for every block of items.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "lexical")
    kind = items.schema[item_id].dataType.simpleString()
    (spark.createDataFrame([], f"item_id {kind}, doc_id long, score long").write.parquet(f"{folder}/found/block=-1"))
    for number, block in enumerate(item_blocks(items, item_id, item_text)):
        counts = f"{folder}/counts-{number}"
        count_terms(docs, block.vocabulary, id_column, text_column).write.parquet(counts)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, item_id {kind}")
        (_search_block(spark.read.parquet(counts), block, k).join(F.broadcast(names), "item")
         .select("item_id", "doc_id", "score").write.parquet(f"{folder}/found/block={number}"))
    order = Window.partitionBy("block", "item_id").orderBy(F.desc("score"), "doc_id")
    return (spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
