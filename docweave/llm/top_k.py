"""Exact top-k search by inner product, by distributed selection on score histograms.

Queries and candidates are dealt into groups that meet pairwise in tasks, where
all scores come from matrix products.  Histograms of the scores, summed over all
tasks, close in on each query's k-th best score; then only the candidates at or
above it are kept, and ties go to the smaller id.  A task passes on at most k
scores a query, which suffices because no other can be among the k best.

Components are turned into integers, floor(256 * x), so sums are exact.  Vectors
that are null or hold null or non-finite components take no part; shorter vectors
count as padded with zeros.  Rows that repeat an id are candidates of their own; as
a query an id is answered once.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import new_folder

QUERY_GROUP = 2_048
CANDIDATE_GROUP = 4_096
BINS = 1_024
_LONGEST = (1 << 63) - 1


def integer_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector``: the usable vectors, with components floor(256 * x) held as doubles."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Rounded down as doubles, since large components exceed the long range.
    down = lambda x: F.when(F.abs(x) < 2.0 ** 52, F.floor(x).cast("double")).otherwise(x)
    return (rows.where(vector.isNotNull() & usable)
            .select(F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: down(256 * x)).alias("vector")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held to the range of a long."""
    width = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :width], candidates[:, :width]
    if width * np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) < 2.0 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(candidates).T, -_LONGEST, _LONGEST).astype(np.int64)


def _best(queries: pa.Table, candidates: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, candidate ids and scores of each query's k best candidates within its range, ties by id."""
    ids = candidates["vec_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, own = ids[order], queries["vec_id"].to_numpy()
    scores = _scores(_matrix(queries["vector"]), _matrix(candidates["vector"]))[:, order]
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    found = []
    for q, row in enumerate(scores):
        at = np.flatnonzero((row >= low[q]) & (row <= high[q]) & (ids != own[q]))
        if len(at) > k:
            least = np.partition(row[at], len(at) - k)[len(at) - k]
            at = at[row[at] >= least]
            at = at[np.argsort(-row[at], kind="stable")[:k]]
        found.append((np.full(len(at), q), ids[at], row[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _histogram(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts the scores of a query group and a candidate group in bins of ``width`` above each range's start."""
    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "bin", "n")})
        rows, _, scores = _best(left, right, k)
        bins = (scores - left["low"].to_numpy()[rows]) // width
        pairs, n = np.unique(np.stack([rows, bins]), axis=1, return_counts=True)
        return pa.table({"vec_id": left["vec_id"].to_numpy()[pairs[0]], "bin": pairs[1], "n": n})

    return count


def top_k(candidates: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best candidates other than itself."""
    spark, folder = candidates.sparkSession, new_folder(candidates.sparkSession, "vectors")
    integer_vectors(candidates, id_column, vector_column).write.parquet(f"{folder}/candidates")
    (integer_vectors(queries, id_column, vector_column).where("vec_id IS NOT NULL")
     .groupBy("vec_id").agg(F.min("vector").alias("vector")).write.parquet(f"{folder}/queries"))
    stored, asked = (spark.read.parquet(f"{folder}/{t}") for t in ("candidates", "queries"))
    groups = lambda table, size: max(1, -(-table.count() // size))
    n_candidates, n_queries = groups(stored, CANDIDATE_GROUP), groups(asked, QUERY_GROUP)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    right = stored.select(dealt(n_candidates).alias("c"), every(n_queries).alias("q"), "vec_id", "vector").groupBy("q", "c")

    def met(ranges: DataFrame, answer, schema: str) -> DataFrame:
        left = asked.join(ranges, "vec_id").select(dealt(n_queries).alias("q"), every(n_candidates).alias("c"),
                                                   "vec_id", "vector", "low", "high")
        return left.groupBy("q", "c").cogroup(right).applyInArrow(answer, schema)

    # No score lies beyond the largest squared length.
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = stored.union(asked).agg(F.max(square)).first()[0] or 0.0
    bound = int(min(longest, float(_LONGEST >> 1))) + 1
    span = 2 * bound + 1
    ranges = asked.select("vec_id", F.lit(-bound).cast("long").alias("low"), F.lit(bound).cast("long").alias("high"),
                          F.lit(0).cast("long").alias("above"))
    step = 0
    while span > 1:
        width = -(-span // BINS)
        counts = met(ranges, _histogram(width, k), "vec_id long, bin long, n long").groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        placed = (counts.withColumn("before", F.sum("n").over(down) - F.col("n")).join(ranges, "vec_id")
                  .where(F.col("above") + F.col("before") < k)
                  .where(F.col("above") + F.col("before") + F.col("n") >= k)
                  .select("vec_id", "bin", "before"))
        # A query with fewer than k candidates keeps the lowest bound and gets them all.
        low = F.col("low") + F.coalesce("bin", F.lit(0)) * width
        refined = (ranges.join(placed, "vec_id", "left")
                   .select("vec_id", low.alias("low"), F.when(F.col("bin").isNull(), F.col("high"))
                           .otherwise(low + (width - 1)).alias("high"),
                           (F.col("above") + F.coalesce("before", F.lit(0))).alias("above")))
        refined.write.parquet(f"{folder}/ranges-{step}")
        ranges = spark.read.parquet(f"{folder}/ranges-{step}")
        span, step = width, step + 1

    def select(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        rows, ids, scores = _best(left, right, k)
        return pa.table({"query_id": left["vec_id"].to_numpy()[rows], "vec_id": ids, "score": scores})

    kept = met(ranges.withColumn("high", F.lit(_LONGEST)), select, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
