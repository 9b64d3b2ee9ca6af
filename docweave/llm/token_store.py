"""Token ids stored as Parquet list columns that can be read in part.

A dataset holds one row per document in ascending id order: ``part`` (the file's
number), ``first`` (ids before the document in its part), ``n_tokens`` and
``ids``.  Ids are dictionary-encoded, counts and positions delta-encoded; row
groups and pages are small enough that a filter on the document id reads only
the pages it needs, through the page indexes, and metadata reads skip the ids.

Null texts count as empty: such a document holds the end id alone.  Repeated
document ids stay repeated.  Columns other than id and text are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.llm.bpe import encoder_for, read_definition, text_slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1_000


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every whole text, appends ``end_id`` and writes the dataset to ``path``.

    The texts are range-partitioned by id, so each part holds a run of ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = encoder_for(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, stop, data, offsets in text_slices(batch.column(1)):
                raw = [r + end for r in encoder.encode(data, offsets)]
                ends = np.cumsum([0, *(len(r) // 4 for r in raw)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row),
                     pa.array(np.full(stop - row, part, np.int32)),
                     pa.array(first + ends[:-1], pa.int64()),
                     pa.array(np.diff(ends), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.frombuffer(b"".join(raw), "<i4")))],
                    names=["doc_id", "part", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"doc_id {kind}, part int, first long, n_tokens long, ids array<int>")
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def document_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, first, start, n_tokens`` of a dataset, without reading its ids.

    ``start`` counts the ids of all documents before it in the whole dataset.
    """
    index = spark.read.parquet(path).select("doc_id", "part", "first", "n_tokens")
    return _with_start(index, index)


def _with_start(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``start``: one row per part is summed up, however many documents there are."""
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    return rows.join(parts, "part").withColumn("start", F.col("part_start") + F.col("first")).drop("part_start")


def read_tokens(spark: SparkSession, path: str, low: int, high: int) -> DataFrame:
    """``doc_id, ids`` of the documents from ``low`` to ``high`` (both included).

    The filter reaches the scan, which skips row groups and pages outside it.
    """
    return spark.read.parquet(path).where(F.col("doc_id").between(low, high)).select("doc_id", "ids")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document, from its ids as read back.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1].tolist()
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<u4")).cast("B")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "part", "first")),
                 pa.array(np.diff(ends), pa.int64()),
                 pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                names=["doc_id", "part", "first", "n_tokens", "ids_crc32"])

    stored = spark.read.parquet(path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.select("doc_id", "part", "first", "ids").mapInArrow(
        sums, f"doc_id {kind}, part int, first long, n_tokens long, ids_crc32 long")
    return _with_start(rows, stored.select("part", "n_tokens")).select("doc_id", "start", "n_tokens", "ids_crc32")
