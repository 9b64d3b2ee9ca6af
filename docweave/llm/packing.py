"""Packing of token pieces into as few fixed-length sequences as can be found.

A grouping genetic algorithm after Falkenauer works on whole sequences: a
crossover injects the well-filled sequences of one parent into the other,
removes the sequences that now repeat a piece, and best-fits the displaced
pieces again.  Pieces are dealt by hash into shards of bounded size; several
islands evolve each shard from different seeds, and their elites migrate to all
islands of the shard between epochs.

Null texts count as empty (the end id alone); repeated rows are packed each on
their own; an empty table gives an empty result.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.bpe import encoder_for, read_definition, text_slices
from docweave.session import new_folder

SHARD_PIECES = 3_000
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 8


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every whole text with ``end_id`` appended.

    Only documents of more than ``capacity`` ids are cut: into pieces of that
    length, the first one taking what is left over.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        for batch in batches:
            for row, _, data, offsets in text_slices(batch.column(1)):
                rows = []
                for i, raw in enumerate(encoder.encode(data, offsets), row):
                    raw += end
                    total = len(raw) // 4
                    starts = [0, *range(total % capacity or capacity, total, capacity)]
                    rows += [(i, k, a, b - a, zlib.crc32(raw[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]
                at, *columns = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), columns[0].cast(pa.int32()), *columns[1:]],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class _Packing:
    """Sequences being filled, found by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.bins, self.room = capacity, [], []
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit r: some sequence has room r

    def add_bin(self, pieces: list[int], room: int) -> None:
        self.bins.append(pieces)
        self.room.append(room)
        self._by_room[room].append(len(self.bins) - 1)
        self._rooms |= 1 << room

    def best_fit(self, pieces: list[int], lengths: list[int]) -> None:
        """Puts each piece where the least room is left, opening a sequence if it fits nowhere."""
        for p in pieces:
            size = lengths[p]
            fits = self._rooms >> size
            if not fits:
                self.add_bin([p], self.capacity - size)
                continue
            room = size + (fits & -fits).bit_length() - 1
            same = self._by_room[room]
            b = same.pop()
            if not same:
                self._rooms ^= 1 << room
            self.bins[b].append(p)
            self.room[b] = left = room - size
            self._by_room[left].append(b)
            self._rooms |= 1 << left

    def fitness(self) -> float:
        """Mean squared fill: fewer and fuller sequences score higher."""
        return sum((1 - r / self.capacity) ** 2 for r in self.room) / max(1, len(self.bins))


def _crossover(into: _Packing, source: _Packing, lengths: list[int], rng: random.Random) -> _Packing:
    """Injects about half of the best-filled sequences of ``source`` into ``into``."""
    full = sorted(range(len(source.bins)), key=source.room.__getitem__)[:max(1, len(source.bins) // 2)]
    chosen = [b for b in full if rng.random() < 0.5] or full[:1]
    injected = {p for b in chosen for p in source.bins[b]}
    child, displaced = _Packing(into.capacity), []
    for b in chosen:
        child.add_bin(list(source.bins[b]), source.room[b])
    for pieces, room in zip(into.bins, into.room):
        if injected.isdisjoint(pieces):
            child.add_bin(list(pieces), room)
        else:
            displaced += [p for p in pieces if p not in injected]
    displaced.sort(key=lengths.__getitem__, reverse=True)
    child.best_fit(displaced, lengths)
    return child


def evolve(lengths: list[int], migrants: list[list[int]], capacity: int, seed: int) -> list[int]:
    """One island's epoch: the sequence number of each piece in its best packing.

    ``migrants`` are earlier results of the shard's islands.  It stops early at
    the lower bound, which no packing can beat.
    """
    rng = random.Random(seed)
    fewest = -(-sum(lengths) // capacity)
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    population = []
    for assignment in migrants:
        held: dict[int, list[int]] = {}
        for p, b in enumerate(assignment):
            held.setdefault(b, []).append(p)
        packing = _Packing(capacity)
        for pieces in held.values():
            packing.add_bin(pieces, capacity - sum(lengths[p] for p in pieces))
        population.append(packing)
    spread = 0.0
    while len(population) < POPULATION:
        packing = _Packing(capacity)
        noisy = sorted(order, key=lambda p: lengths[p] * (1 + spread * rng.random()), reverse=True)
        packing.best_fit(noisy if spread else order, lengths)
        population.append(packing)
        if len(packing.bins) <= fewest:
            break
        spread += 0.2
    rank = lambda packing: (-len(packing.bins), packing.fitness())
    population.sort(key=rank, reverse=True)
    for _ in range(GENERATIONS):
        if len(population[0].bins) <= fewest or len(population) < 2:
            break
        one, other = rng.sample(population, 2)
        population += [_crossover(one, other, lengths, rng), _crossover(other, one, lengths, rng)]
        population = sorted(population, key=rank, reverse=True)[:POPULATION]
    assignment = [0] * len(lengths)
    for b, pieces in enumerate(population[0].bins):
        for p in pieces:
            assignment[p] = b
    return assignment


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces (``doc_id, piece, length, ...``).

    ``pieces`` is read more than once, so pass a table, not a costly plan.
    Pieces of full length take a sequence each; the others are evolved.
    """
    short = pieces.where(F.col("length") < capacity)
    shards = max(1, -(-short.count() // SHARD_PIECES))
    row = F.struct("length", *[c for c in pieces.columns if c != "length"])
    packed = (short.groupBy(F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard"))
              .agg(F.sort_array(F.collect_list(row)).alias("rows"))
              .withColumn("elites", F.array().cast("array<array<int>>")))

    @F.pandas_udf("array<int>")
    def epoch(lengths: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([evolve([int(x) for x in a], [[int(x) for x in e] for e in b], capacity, int(s))
                          for a, b, s in zip(lengths, elites, seed)])

    for number in range(EPOCHS):
        islands = packed.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        seed = F.col("shard") * (EPOCHS * ISLANDS) + number * ISLANDS + F.col("island")
        evolved = islands.withColumn("elite", epoch("rows.length", "elites", seed))
        packed = evolved.groupBy("shard").agg(F.any_value("rows").alias("rows"),
                                              F.sort_array(F.collect_list("elite")).alias("elites"))
    best = F.expr("array_min(transform(elites, e -> struct(array_max(e) AS last, e AS bins)))").getField("bins")
    placed = (packed.select("shard", F.explode(F.arrays_zip("rows", best.alias("bin"))).alias("x"))
              .select("shard", F.col("x.bin").alias("bin"), "x.rows.*"))
    before = (Window.partitionBy("shard", "bin").orderBy(F.desc("length"), "doc_id", "piece")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.select(*pieces.columns, (F.col("shard") * F.lit(1 << 32) + F.col("bin")).alias("sequence_id"),
                           F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Packs every document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The texts are encoded once; their pieces are written to the session's shared
    folder and packed from there.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "pieces")
    token_pieces(docs, tokenizer_path, end_id, capacity).write.parquet(folder)
    return pack_pieces(spark.read.parquet(folder), capacity)
