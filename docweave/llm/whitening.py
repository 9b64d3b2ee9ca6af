"""Whitening of vectors by their leading principal components, found by Jacobi-Davidson.

The covariance matrix is never formed.  Its products with a few vectors at a time are
distributed sums over the centred rows.  Each step takes the best eigenvector estimates
from a small subspace (Rayleigh-Ritz), solves a projected correction equation for every
one that has not converged by some steps of MINRES, and adds the corrections to the subspace.
Converged pairs are locked: later corrections stay orthogonal to them.  It ends when all
residuals are as small as double precision allows.

Components are turned into whole numbers, floor(256 * x), and each different vector counts
once in the mean and covariance.  Vectors that are null or hold null or non-finite entries
are left out; shorter ones count as padded with zeros.  Every other row is whitened, repeated
rows too.  Components without variance are left out, so equal vectors, a single one or none
give an empty result.  Other columns are not read.

The driver holds as many vectors of the table's width as the subspace has, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.top_k import integer_vectors
from docweave.session import new_folder

BLOCK_BYTES = 4 << 20
# A residual this small against the largest eigenvalue is down to rounding.
TOLERANCE = 2e-14
INNER_STEPS = 3
MOST_STEPS = 200
# Estimates that are corrected, and the largest subspace, for each wanted component.  A pass over the
# rows costs about the same for one vector as for twenty, so the next components are followed as well.
FOLLOWED = 4
SUBSPACE = 24
_LARGEST = (1 << 63) - 1

Multiply = Callable[[np.ndarray], np.ndarray]


def _orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal ``against``."""
    kept = []
    for v in vectors.T:
        size = np.linalg.norm(v)
        for _ in range(3):
            basis = np.column_stack([against, *kept])
            v = v - basis @ (basis.T @ v)
        if size > 0 and np.linalg.norm(v) > 1e-10 * size:
            kept.append(v / np.linalg.norm(v))
    return np.column_stack(kept) if kept else np.zeros((len(vectors), 0))


def minres(multiply: Multiply, right: np.ndarray, steps: int, enough: float = 0.01) -> np.ndarray:
    """Approximate solutions of one symmetric system per column of ``right``, all advanced together."""
    size = lambda v: np.linalg.norm(v, axis=0)
    over = lambda v, by: np.divide(v, by, out=np.zeros_like(v), where=by > 0)
    beta = first = size(right)
    v, old = over(right, beta), np.zeros_like(right)
    x, w, w_old, left = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right), beta
    cos, cos_old, sin, sin_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        p = multiply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * old
        beta_next = size(p)
        # The new column of the tridiagonal matrix after the last two rotations, then this one's.
        below = cos * alpha - cos_old * sin * beta
        diagonal = np.hypot(below, beta_next)
        w, w_old = over(v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w, diagonal), w
        cos, cos_old = over(below, diagonal), cos
        sin, sin_old = over(beta_next, diagonal), sin
        x = x + cos * left * w
        left = -sin * left
        old, v, beta = v, over(p, beta_next), beta_next
        if (np.abs(left) <= enough * first).all():
            break
    return x


def leading_eigenpairs(multiply: Multiply, width: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors."""
    wanted = min(wanted, width)
    followed = min(width, FOLLOWED * wanted)
    start = np.random.default_rng(seed).standard_normal((width, followed))
    basis = _orthonormal(start, np.zeros((width, 0)))
    image = multiply(basis)
    for _ in range(MOST_STEPS):
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        turn = turn[:, ::-1]
        if basis.shape[1] > SUBSPACE * wanted:
            turn = turn[:, :2 * followed]
        # Rotated, the subspace's first vectors are the estimates.
        basis, image, values = basis @ turn, image @ turn, values[::-1][:turn.shape[1]]
        found, values = basis[:, :followed], values[:followed]
        residuals = image[:, :followed] - found * values
        errors = np.linalg.norm(residuals, axis=0)
        open_ = errors > TOLERANCE * max(values[0], 0)
        if not open_[:wanted].any() or basis.shape[1] == width:
            return values[:wanted], found[:, :wanted]
        shift = values[open_]
        outside = lambda v: v - found @ (found.T @ v)
        corrections = minres(lambda v: outside(multiply(outside(v)) - shift * v), -outside(residuals[:, open_]), INNER_STEPS)
        new = _orthonormal(corrections, basis)
        if not new.shape[1]:
            return values[:wanted], found[:, :wanted]
        basis, image = np.column_stack([basis, new]), np.column_stack([image, multiply(new)])
    raise ArithmeticError(f"residuals of {errors.max()} after {MOST_STEPS} steps")


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _summed(fit: DataFrame, width: int, add: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of fitted vectors of ``add(block)``, a flat array."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                part = add(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["place", "value"])

    kind = "long" if add(np.zeros((1, width))).dtype == np.int64 else "double"
    rows = fit.mapInArrow(sums, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toArrow().sort_by("place").column("value").to_numpy()


def _write_blocks(vectors: DataFrame, width: int, path: str) -> None:
    """Writes the different ``vector`` values as blocks of float64 numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_BYTES // (8 * width))
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                block = _matrix(batch.column(0).slice(first, rows), width)
                yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])

    vectors.select("vector").distinct().mapInArrow(pack, "block binary").write.parquet(path)


def whiten(rows: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every usable row.

    ``n`` different vectors were fitted; ``deviation`` is the squared length of n * x less the
    vectors' sum, held to the range of a long; ``explained`` is the component's share of all variance;
    ``identity_error`` is how far the whitened covariance is from the identity at most.
    """
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, "whitening")
    integer_vectors(rows, id_column, vector_column).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    kind = stored.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    width = stored.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    _write_blocks(stored, width, f"{folder}/blocks")
    fit = spark.read.parquet(f"{folder}/blocks")
    *sums, n = _summed(fit, width, lambda x: np.append(x.sum(axis=0), len(x)).astype(np.int64)).tolist()
    mean = np.array([s / n for s in sums])

    def multiply(vectors: np.ndarray) -> np.ndarray:
        def add(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return (x.T @ (x @ vectors)).ravel()

        return _summed(fit, width, add).reshape(vectors.shape) / n

    values, directions = leading_eigenpairs(multiply, width, components)
    real = values > 1e-12 * max(values[0], 1e-300)
    values, directions = values[real], directions[:, real]
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled, k = directions / np.sqrt(values), len(values)

    def moments(x: np.ndarray) -> np.ndarray:
        x = x - mean
        y = x @ scaled
        return np.concatenate([[np.square(x).sum()], y.sum(axis=0), (y.T @ y).ravel()])

    trace, *rest = _summed(fit, width, moments) / n
    middle, squares = np.array(rest[:k]), np.array(rest[k:]).reshape(k, k)
    identity_error = float(np.abs(squares - np.outer(middle, middle) - np.eye(k)).max())
    explained = values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            whitened = (x - mean) @ scaled
            each = np.repeat(np.arange(len(x)), k)
            fixed = lambda value, kind: pa.array(np.full(len(each), value), kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 fixed(n, pa.int64()), pa.array(_deviations(x, n, sums)[each], pa.int64()), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(x))), fixed(identity_error, pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return stored.select("vec_id", "vector").mapInArrow(project, schema)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Exact squared lengths of n * x - sums, at most the largest long."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if x.shape[1] * largest ** 2 <= _LARGEST:
        return np.square(n * x.astype(np.int64) - np.array(sums, np.int64)).sum(axis=1)
    whole = np.vectorize(int, otypes=[object])
    exact = np.square(n * whole(x) - np.array(sums, object)).sum(axis=1)
    return np.minimum(exact, _LARGEST).astype(np.int64)
