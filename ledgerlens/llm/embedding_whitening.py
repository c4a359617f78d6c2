"""Whitening of quantised embeddings along their leading principal components.

The covariance is never formed.  A Jacobi-Davidson search asks only for products of it
with a few vectors, and one pass over all embeddings answers for all of them:

1. Rayleigh-Ritz in a small subspace gives approximate eigenvectors and their residuals.
2. Each one that has not converged gets a correction equation, projected to what is
   orthogonal to the approximations.  MINRES solves them all side by side, with one pass
   for each of its steps.
3. The corrections widen the subspace.  Pairs whose residual has reached double precision
   are locked: they get no further corrections.  So do the next ones below the wanted
   pairs, until they are known to stay below.

The driver holds a few vectors as long as an embedding, whatever the number of rows.

Defined results: each distinct vector counts once in the statistics; rows with a null
vector, or with null components, are left out; shorter vectors are filled with zeros;
repeated rows are all returned; directions without variance give no component, so that an
empty table, or one with a single distinct vector, has no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from ledgerlens.session import ensure_checkpoint_dir

#: Vectors in one block of the table that is read for every product, and in one of its partitions.
BLOCK_ROWS, PARTITION_ROWS = 4096, 1 << 16
#: Partitions whose sums go to the driver one by one; more are added up in tasks before.
PARTS_AT_DRIVER = 64
#: MINRES steps of a correction, and how far it need lower its residual.
INNER_STEPS, INNER_DROP = 3, 1e-4
#: The search restarts from its best vectors when it holds this many for each wanted one.
HELD = 16
#: A residual of so many times the largest eigenvalue is rounding alone.
ROUNDING = 2e-14

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int = INNER_STEPS, drop: float = INNER_DROP) -> np.ndarray:
    """Approximate solutions for the columns of ``right``; ``apply`` is symmetric in each column."""
    size = np.linalg.norm(right, axis=0)
    first = np.where(size > 0, size, 1)
    new, old, w, w_old, x = right / first, *(np.zeros_like(right) for _ in range(4))
    beta, left = np.zeros_like(size), size.copy()
    cos, cos_old, sin, sin_old = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = apply(new)
        alpha = (new * image).sum(axis=0)
        image = image - alpha * new - beta * old
        norm = np.linalg.norm(image, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        r1, r2, r3 = np.hypot(delta, norm), sin * alpha + cos_old * cos * beta, sin_old * beta
        r1 = np.where(r1 > 0, r1, 1)
        w, w_old = (new - r3 * w_old - r2 * w) / r1, w
        cos, cos_old, sin, sin_old = delta / r1, cos, norm / r1, sin
        x += cos * left * w
        left = -sin * left
        old, new, beta = new, image / np.where(norm > 0, norm, 1), norm
        if (np.abs(left) <= drop * size).all():
            break
    return x


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    for _ in range(2):
        sizes = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, sizes > 0] / sizes[sizes > 0]
        vectors = vectors - basis @ (basis.T @ vectors)
        left, scale, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, scale > 1e-10]
    return vectors


def leading_eigenpairs(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    watched = min(width, 2 * wanted)
    basis = _orthonormal(np.random.default_rng(13).standard_normal((width, watched)), np.zeros((width, 0)))
    images = product(basis)
    while True:
        values, turn = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turn = values[::-1][:watched], turn[:, ::-1][:, :watched]
        ritz, image = basis @ turn, images @ turn
        residual = image - ritz * values
        size = np.linalg.norm(residual, axis=0)
        # An eigenvalue lies within ``size`` of each value; some below the wanted ones may still belong above.
        open_ = (size > ROUNDING * np.abs(values).max()) & (values + size >= values[min(wanted, len(values)) - 1])
        if not open_.any() or basis.shape[1] == width:
            return values[:wanted], ritz[:, :wanted]
        if basis.shape[1] + open_.sum() > HELD * wanted:
            basis, images = ritz, image
        shift, beside = values[open_], lambda v: v - ritz @ (ritz.T @ v)
        found = minres(lambda v: beside(product(beside(v)) - shift * v), -beside(residual[:, open_]))
        new = _orthonormal(found, basis)
        if not new.shape[1]:
            return values[:wanted], ritz[:, :wanted]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of equal length as matrices of up to ``BLOCK_ROWS`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.column(0).slice(start, BLOCK_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(part)], pa.int64()), pa.array([part.flatten().to_numpy().tobytes()])], ["n", "block"])

    return vectors.mapInArrow(pack, "n bigint, block binary")


def _added(parts: DataFrame, make: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> DataFrame:
    """The sum of all arrays that ``make`` finds in a partition, as one row for each partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in make(batch):
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    return parts.mapInArrow(add, "part binary")


def _summed(blocks: DataFrame, make: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type = np.float64) -> np.ndarray:
    """The sum over all blocks of what ``make`` returns for each.

    Many partitions' sums are added up in tasks first, so that the driver receives few.
    """
    sums = _added(blocks, lambda batch: (
        make(np.frombuffer(block.as_buffer(), np.int64).reshape(n, -1)).astype(kind) for n, block in zip(batch.column(0).to_pylist(), batch.column(1))))
    partitions = blocks.rdd.getNumPartitions()
    if partitions > PARTS_AT_DRIVER:
        sums = _added(sums.repartition(isqrt(partitions)), lambda batch: (np.frombuffer(x.as_buffer(), kind) for x in batch.column(0)))
    return np.sum([np.frombuffer(row["part"], kind) for row in sums.collect()], axis=0).reshape(shape)


@dataclass(frozen=True)
class Whitening:
    """What ``whitened`` needs: ``count`` distinct vectors with their ``sums``, and the components."""

    count: int
    sums: np.ndarray
    values: np.ndarray  # variances along the components, falling
    components: np.ndarray  # unit vectors as columns
    total: float  # variance in all directions
    identity_error: float  # the largest entry of the whitened covariance less the identity


def _usable(vector: str) -> Column:
    return F.col(vector).isNotNull() & ~F.exists(F.col(vector), lambda x: x.isNull())


def _filled(vector: str, width: int) -> Column:
    """The vector as ``bigint`` with zeros up to ``width``."""
    own = F.col(vector).cast("array<bigint>")
    return F.concat(own, F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size(own)))


def fit_whitening(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Components of the distinct vectors; ``vector`` holds whole numbers."""
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.where(_usable(vector))
    width = usable.agg(F.max(F.size(vector))).first()[0] or 0
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    distinct = usable.select(_filled(vector, width).alias("x")).distinct().checkpoint()
    count = distinct.count()
    blocks = _blocks(distinct.coalesce(-(-count // PARTITION_ROWS))).checkpoint()
    sums = _summed(blocks, lambda x: x.sum(axis=0), (width,), np.int64)
    mean = sums / count
    total = float(_summed(blocks, lambda x: ((x - mean) ** 2).sum(axis=0), (width,)).sum() / count)

    def product(v: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ v)
        return _summed(blocks, part, v.shape) / count

    if not total:
        return Whitening(count, sums, np.zeros(0), np.zeros((width, 0)), 0.0, 0.0)
    values, found = leading_eigenpairs(product, width, min(components, width))
    some = values > ROUNDING * width * total
    values, found = values[some], found[:, some]
    white = found / np.sqrt(values)
    error = np.abs(white.T @ product(white) - np.eye(len(values))).max()
    return Whitening(count, sums, values, found, total, float(error))


def _deviations(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares by row; null where a sum exceeds 64 bits."""
    if not len(centred) or (centred.astype(np.float64) ** 2).sum(axis=1).max() < 2.0 ** 62:
        return pa.array((centred ** 2).sum(axis=1), pa.int64())
    exact = [sum(int(v) ** 2 for v in row) for row in centred]
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def whitened(vectors: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """A row per vector and component (from 1), with the vector's place along it in standard deviations.

    ``deviation`` is the squared distance from the mean, times the squared number of distinct vectors.
    """
    schema = StructType([vectors.schema[key], StructField("component", IntegerType()), StructField("deviation", LongType()),
                         StructField("whitened", DoubleType())])
    width, number = model.components.shape if len(model.values) else (0, 0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            centred = model.count * x - model.sums
            along = (centred / model.count) @ (model.components / np.sqrt(model.values))
            row = pa.array(np.repeat(np.arange(len(x)), number))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                 _deviations(centred).take(row), pa.array(along.ravel())], [key, "component", "deviation", "whitened"])

    if not number:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.where(_usable(vector)).select(F.col(key), _filled(vector, width).alias("_x")).mapInArrow(project, schema)
