"""Near duplicates: all documents whose word-shingle sets have a Jaccard similarity of 0.75 or more.

The join is exact and needs no pair of documents beyond those inside small
candidate groups:

1. Shingles are counted over the whole corpus.  Tasks exchange them in blocks by
   hash range and get back those that other documents share; a document with too
   few shared shingles can have no partner and is done.
2. The others take a prefix of their shingles, rarest first.  A rare shingle is a
   signature by itself.  Frequent shingles are divided into classes and signed in
   pairs, for which the prefix is extended until two similar sets must agree on at
   least one signature.
3. Documents that share a signature form candidate groups, within which the sets
   are compared.  Groups too large for a task are compared block by block.

Equal sets are compared once.  Shingles are held as 64-bit hashes.  Null texts and
texts without words have an empty set and no partner; a text of fewer words than
a shingle gives one shingle.  Repeated rows are copies of each other.  Only the id
and the text are read, whatever other columns there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.bpe import text_slices
from docweave.llm.components import connected_components
from docweave.llm.shingles import mix, shingles
from docweave.session import new_folder

SHINGLE_WORDS = 5
# The similarity is NUMERATOR / 100.
NUMERATOR = 75
# Shingles in this many documents or more are signed in pairs.
FREQUENT = 64
# Within one block of texts, a shingle of so many documents is sent as a count.
LOCALLY_FREQUENT = 16
# Shingles that one comparison task may hold.
GROUP_SHINGLES = 4_000_000
BLOCK_BYTES = 4 << 20
# Texts in a block are numbered in 16 bits, of which the highest number means a count.
BLOCK_TEXTS = 0xFFFF
# Hash ranges for counting, per shuffle partition of the session.
RANGES_PER_PARTITION = 4

_COUNTED = BLOCK_TEXTS
_EXCHANGED = "bucket long, block long, tokens binary, texts binary, counts binary, ids array<long>, sizes binary, keys binary"
_SETS = "doc_id long, n_shingles long, set_key binary, tokens binary, signatures array<long>"


def _least_overlap(n: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set of ``n`` must share with a partner at least."""
    return -(-NUMERATOR * n // 100)


def _packed(values: np.ndarray) -> bytes:
    """The values compressed, the bytes of each place together, since the high ones are much alike."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    n, kind = int.from_bytes(data[:8], "little"), np.dtype(kind)
    planes = pa.decompress(data[8:], n * kind.itemsize, "zstd", asbytes=True) if n else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, n).T).view(kind).reshape(n)


def _packed_tokens(tokens: np.ndarray) -> bytes:
    """Sorted shingles as the gaps between them, which are far smaller."""
    return _packed(np.diff(tokens, prepend=np.uint64(0)))


def _unpacked_tokens(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, "<u8"), dtype=np.uint64)


def _row(**values) -> dict:
    return dict.fromkeys(("bucket", "block", "tokens", "texts", "counts", "ids", "sizes", "keys")) | values


def _table(rows: list[dict]) -> pa.Table:
    kinds = {"bucket": pa.int64(), "block": pa.int64(), "ids": pa.list_(pa.int64())}
    names = ("bucket", "block", "tokens", "texts", "counts", "ids", "sizes", "keys")
    return pa.table({c: pa.array([r[c] for r in rows], kinds.get(c, pa.binary())) for c in names})


def _block_rows(ids: pa.Array, data: bytes, offsets: np.ndarray, block: int, ranges: int) -> list[dict]:
    """What one block of texts sends: its distinct sets' shingles by hash range, and a row for itself."""
    n = len(offsets) - 1
    tokens, texts = shingles(np.frombuffer(data, np.uint8), offsets, SHINGLE_WORDS)
    order = np.argsort(tokens, kind="stable")
    by_token, by_text = tokens[order], texts[order]
    new = np.ones(len(order), bool)
    new[1:] = (by_token[1:] != by_token[:-1]) | (by_text[1:] != by_text[:-1])
    sizes = np.bincount(by_text[new], minlength=n)
    # Two sums over the set's scrambled members, and its size, tell sets apart.
    kept = np.zeros(len(order), bool)
    kept[order[new]] = True
    own = np.where(kept, tokens, np.uint64(0))
    keys = np.zeros((n, 2), np.uint64)
    some = np.flatnonzero(sizes)
    if len(some):
        begins = np.searchsorted(texts, some)
        for k, salt in enumerate((np.uint64(0x51ED270B), np.uint64(0xA0761D64))):
            keys[some, k] = np.add.reduceat(np.where(kept, mix(own + salt), np.uint64(0)), begins)
    raw_keys = [k.tobytes() for k in keys]
    smallest: dict[bytes, int] = {}
    numbers = ids.to_pylist()
    for i in sorted(some.tolist(), key=lambda i: (numbers[i] is None, numbers[i])):
        smallest.setdefault(raw_keys[i], i)
    stands = np.zeros(n, bool)
    stands[list(smallest.values())] = True
    new &= stands[by_text]
    by_token, by_text = by_token[new], by_text[new].astype("<u2")
    starts = np.flatnonzero(np.concatenate([[True], by_token[1:] != by_token[:-1]])) if len(by_token) else np.empty(0, int)
    counts = np.diff(np.append(starts, len(by_token)))
    heavy = np.repeat(counts >= LOCALLY_FREQUENT, counts)
    rows = [_row(bucket=-1 - block, block=block, ids=numbers, sizes=sizes.astype("<u4").tobytes(), keys=keys.tobytes(),
                 tokens=_packed_tokens(by_token[heavy]), texts=_packed(by_text[heavy]), counts=stands.tobytes())]
    # Frequent shingles travel once, with their count in place of the texts.
    often = starts[counts >= LOCALLY_FREQUENT]
    sent = ~heavy
    sent[often] = True
    weights = np.ones(len(by_token), "<u4")
    weights[often] = counts[counts >= LOCALLY_FREQUENT]
    by_text = by_text.copy()
    by_text[often] = _COUNTED
    by_token, by_text, weights = by_token[sent], by_text[sent], weights[sent]
    width = -(-(1 << 64) // ranges)
    bounds = np.searchsorted(by_token, np.array([k * width for k in range(1, ranges)], np.uint64))
    bounds = [0, *bounds.tolist(), len(by_token)]
    rows += [_row(bucket=k, block=block, tokens=_packed_tokens(by_token[a:b]), texts=_packed(by_text[a:b]),
                  counts=_packed(weights[a:b]) if (weights[a:b] > 1).any() else None)
             for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    return rows


def _shared_only(table: pa.Table) -> pa.Table:
    """Of one hash range: the shingles held by at least two sets, with their counts, to each block."""
    if table["bucket"][0].as_py() < 0:
        return table
    rows = table.select(["block", "tokens", "texts", "counts"]).to_pylist()
    blocks = [_unpacked(r["texts"], "<u2") for r in rows]
    tokens = np.concatenate([_unpacked_tokens(r["tokens"]) for r in rows])
    weights = np.concatenate([_unpacked(r["counts"], "<u4") if r["counts"] else np.ones(len(b), "<u4")
                              for r, b in zip(rows, blocks)])
    order = np.argsort(tokens)
    ordered = tokens[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.empty(len(tokens), "<u4")
    counts[order] = np.repeat(np.add.reduceat(weights[order], starts), np.diff(np.append(starts, len(tokens))))
    out, low = [], 0
    for r, texts in zip(rows, blocks):
        high = low + len(texts)
        at = np.flatnonzero(counts[low:high] > 1)
        if len(at):
            out.append(_row(bucket=0, block=r["block"], tokens=_packed_tokens(tokens[low + at]), texts=_packed(texts[at]),
                            counts=_packed(counts[low + at])))
        low = high
    return _table(out)


def signatures(tokens: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Signatures of a set of ``size`` shingles, of which ``tokens`` are shared by ``counts`` sets.

    Both are sorted by count, then shingle.  The shingles of no other set come
    first in the order and need no signature.
    """
    needed = size - _least_overlap(size) + 1 - (size - len(tokens))
    rare = int(np.searchsorted(counts, FREQUENT))
    if rare >= needed:
        return mix(tokens[:needed])
    out = [mix(tokens[:rare])]
    frequent = tokens[rare:]
    # A pair of sets is signed under the size of the larger one.
    for level in {int(math.log2(size)), int(math.log2(100 * size // NUMERATOR))}:
        classes = (mix(frequent + np.uint64(level)) % np.uint64(max(1, 2 ** level // 16))).astype(np.int64)
        # The first member of a class adds no pair.
        _, firsts = np.unique(classes, return_index=True)
        adds = np.ones(len(classes), np.int64)
        adds[firsts] = 0
        end = int(np.searchsorted(np.cumsum(adds), needed - rare)) + 1
        for c in np.unique(classes[:end]):
            members = np.sort(frequent[:end][classes[:end] == c])
            i, j = np.triu_indices(len(members), 1)
            out.append(mix(mix(members[i] + np.uint64(level)) + members[j]))
    return np.unique(np.concatenate(out))


def _with_signatures(table: pa.Table) -> pa.Table:
    """Of one block of texts: each document's set size and key; shared shingles and signatures if it may have partners."""
    rows = table.to_pylist()
    home = next(r for r in rows if r["bucket"] < 0)
    rows = [r for r in rows if r["bucket"] >= 0]
    sizes = np.frombuffer(home["sizes"], "<u4").astype(np.int64)
    read = lambda c, kind: np.concatenate([np.empty(0, kind)] + [_unpacked(r[c], kind) for r in rows])
    texts, counts = read("texts", "<u2"), read("counts", "<u4")
    tokens = np.concatenate([np.empty(0, "<u8")] + [_unpacked_tokens(r["tokens"]) for r in rows])
    counted = texts == _COUNTED
    known, known_counts = tokens[counted], counts[counted]
    order = np.argsort(known)
    heavy = _unpacked_tokens(home["tokens"])
    heavy_counts = known_counts[order][np.searchsorted(known[order], heavy)] if len(heavy) else np.empty(0, "<u4")
    tokens = np.concatenate([tokens[~counted], heavy])
    texts = np.concatenate([texts[~counted], _unpacked(home["texts"], "<u2")]).astype(np.int64)
    counts = np.concatenate([counts[~counted], heavy_counts])
    enough = np.bincount(texts, minlength=len(sizes)) >= np.maximum(_least_overlap(sizes), 1)
    at = np.flatnonzero(enough[texts])
    at = at[np.lexsort((tokens[at], counts[at], texts[at]))]
    tokens, texts, counts = tokens[at], texts[at], counts[at]
    bounds = np.searchsorted(texts, np.arange(len(sizes) + 1)).tolist()
    sets, signed = [None] * len(sizes), [None] * len(sizes)
    for i in np.flatnonzero(enough).tolist():
        a, b = bounds[i], bounds[i + 1]
        sets[i] = tokens[a:b].tobytes()
        signed[i] = signatures(tokens[a:b], counts[a:b], int(sizes[i])).view(np.int64)
    return pa.table({"doc_id": pa.array(home["ids"], pa.int64()), "n_shingles": pa.array(sizes),
                     "set_key": pa.array([home["keys"][16 * i:16 * i + 16] if n else None for i, n in enumerate(sizes)],
                                         pa.binary()),
                     "tokens": pa.array(sets, pa.binary()), "signatures": pa.array(signed, pa.list_(pa.int64()))})


def shingle_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, set_key, tokens, signatures``, one row per document.

    ``tokens`` (the shingles that other sets share) and ``signatures`` are null
    where no partner is possible or an equal set of the same block stands in.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in (b.slice(low, BLOCK_TEXTS) for b in batches for low in range(0, b.num_rows, BLOCK_TEXTS)):
            for row, end, data, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                yield from _table(_block_rows(batch.column(0).slice(row, end - row), data, offsets, block,
                                              ranges)).to_batches()
                block += 1

    sent = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(send, _EXCHANGED)
    shared = sent.groupBy("bucket").applyInArrow(_shared_only, _EXCHANGED)
    return shared.groupBy("block").applyInArrow(_with_signatures, _SETS)


def _compare(sets: list[np.ndarray], sizes: list[int]) -> list[int]:
    """The smallest member's position that each set reaches by links, by position."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    ordered, owners = tokens[order], owner[order]
    # For each member: where its shingle's holders begin, and how many of them come before it.
    begin = np.searchsorted(ordered, tokens)
    place = np.empty(len(tokens), np.int64)
    place[order] = np.arange(len(tokens))
    before = place - begin
    all_sizes, low = np.array(sizes), 0
    for i, s in enumerate(sets):
        high = low + len(s)
        n = before[low:high]
        at = np.repeat(begin[low:high] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(int(n.sum()))
        overlap = np.bincount(owners[at], minlength=i)[:i] if i else np.empty(0, int)
        for j in np.flatnonzero(100 * overlap >= NUMERATOR * (all_sizes[:i] + sizes[i] - overlap)).tolist():
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
        low = high
    return [find(i) for i in range(len(sets))]


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares runs of rows with equal ``part``; yields each member that is not its group's smallest."""
    def links(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: r[1])
        roots = _compare([np.frombuffer(r[3], "<u8") for r in rows], [r[2] for r in rows]) if len(rows) > 1 else [0]
        found = [(rows[i][1], rows[r][1]) for i, r in enumerate(roots) if i != r]
        return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0][0] != row[0]:
                yield links(held)
                held = []
            held.append(row)
    if held:
        yield links(held)


def _links(nodes: DataFrame) -> DataFrame:
    """``a, b``: spanning links of all similar pairs among stored ``node, n_shingles, tokens, signatures``."""
    signed = nodes.select("node", F.explode("signatures").alias("signature"))
    folder = new_folder(nodes.sparkSession, "hubs")
    (signed.groupBy("signature").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
     .where("n > 1").select("signature", "hub").write.parquet(folder))
    hubs = nodes.sparkSession.read.parquet(folder)
    near = signed.join(hubs, "signature").where("node > hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(near)
    groups = groups.union(groups.select("root", "root").distinct()).toDF("node", "root")
    members = groups.join(nodes.drop("signatures"), "node")
    blocks = (members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Every two blocks of a group meet in one task.
    parts = members.join(blocks, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    return (parts.select(part.alias("part"), "node", "n_shingles", "tokens")
            .repartition("part").sortWithinPartitions("part").mapInArrow(_compare_groups, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest id that the document reaches by links.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "shingles")
    shingle_sets(docs, id_column, text_column).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    classes = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    (sets.where("tokens IS NOT NULL").join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
     .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "n_shingles", "tokens", "signatures")
     .write.parquet(f"{folder}/nodes"))
    linked = connected_components(_links(spark.read.parquet(f"{folder}/nodes")))
    (classes.join(linked, "node", "left").select("set_key", F.coalesce("root", "node").alias("component_id"))
     .write.parquet(f"{folder}/classes"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(spark.read.parquet(f"{folder}/classes"), "set_key", "left")
            .select(F.col("doc_id"), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keeps the document with the smallest id of each group; rows that repeat its id stay with it."""
    dropped = (near_duplicates(docs, id_column, text_column).where("component_id <> doc_id")
               .select(F.col("doc_id").alias(id_column)))
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)
