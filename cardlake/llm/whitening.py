"""Whitening of embeddings on their leading principal components.

Entries are rounded down to whole steps of 1/64 first, so sums over all
vectors are exact. The components are eigenvectors of the covariance, found by
the Jacobi-Davidson method: the covariance itself is never formed, only its
product with a few directions at a time, in one pass over the vectors. Each
round takes the best directions of the current search space (Rayleigh-Ritz),
locks those whose residual has fallen to the rounding error of doubles, and
widens the space by an approximate solution (MINRES) of the correction equation
of each of the others. A task keeps one matrix of dimensions x directions, and
those matrices are added up by Spark.

Vectors take no part if they are null or empty, hold entries that are null, not
finite or of 2 ** 40 and more, or have another length than the longest vector.
Repeated rows are vectors of their own. Directions in which the vectors do not
differ cannot be whitened, so there may be fewer components than asked for, and
none if there is no vector. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.staging import stage

STEPS = 64
# Bytes of the vectors that are stored and multiplied together.
BLOCK_BYTES = 4 << 20
# Residuals, as a share of the largest eigenvalue, that count as rounding errors.
PRECISION = 2e-14
INNER_STEPS = 8


@dataclass(frozen=True)
class Whitening:
    """sums: of each dimension over all n vectors, in steps; variances: of the
    components, largest first; axes: their unit vectors as columns; trace: the
    sum of all variances; identity_error: how far the covariance of the whitened
    vectors is from the identity, at most."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0


def _usable(vector: str) -> str:
    return f"size({vector}) > 0 AND forall({vector}, x -> x IS NOT NULL AND abs(x) < {1 << 40})"


def _steps(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow column as rows of whole steps."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * values).astype(np.int64).reshape(len(column), -1)


def _blocks(vectors: DataFrame, vector_col: str, size: int) -> DataFrame:
    rows = max(1, BLOCK_BYTES // (8 * size))

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                steps = _steps(batch.column(0).slice(at, rows))
                yield pa.RecordBatch.from_arrays([pa.array([steps.tobytes()]), pa.array([steps.sum(axis=0)])], names=["block", "sums"])

    return stage(vectors.select(vector_col).mapInArrow(stored, "block binary, sums array<bigint>"), "zstd")


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, shape: tuple[int, int]) -> np.ndarray:
    """The sum over all blocks of ``part``, a matrix of ``shape``."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                total += part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    places = (blocks.select("block").mapInArrow(added, "place bigint, value double")
              .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    summed = np.zeros(shape[0] * shape[1])
    summed[places["place"].to_numpy()] = places["value"].to_numpy()
    return summed.reshape(shape)


def _minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column."""
    length = lambda m: np.maximum(np.sqrt((m * m).sum(axis=0)), 1e-300)
    beta = length(right)
    old, new = np.zeros_like(right), right / beta
    way_old, way, found = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    rest, cos_old, cos, sin_old, sin = beta, 1.0, 1.0, 0.0, 0.0
    for _ in range(steps):
        image = product(new)
        alpha = (new * image).sum(axis=0)
        image = image - alpha * new - beta * old
        after = length(image)
        diagonal = cos * alpha - cos_old * sin * beta
        scale = np.hypot(diagonal, after)
        way_old, way = way, (new - sin_old * beta * way_old - (sin * alpha + cos_old * cos * beta) * way) / scale
        cos_old, sin_old, cos, sin = cos, sin, diagonal / scale, after / scale
        found = found + cos * rest * way
        rest = -sin * rest
        old, new, beta = new, image / after, after
    return found


def _orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    for _ in range(2):
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-300)
        columns = columns - against @ (against.T @ columns)
        left, size, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, size > 1e-10]
    return columns


def leading_axes(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> np.ndarray:
    """Unit eigenvectors of the ``wanted`` largest eigenvalues of a symmetric,
    positive matrix that is only known by its ``product`` with columns."""
    locked = np.zeros((size, 0))
    space = _orthonormal(np.random.default_rng(7).standard_normal((size, min(size, wanted + 8))), locked)
    images, top, best = product(space), 0.0, np.inf
    for _ in range(500):
        values, turn = np.linalg.eigh(space.T @ images)
        turn = turn[:, ::-1]
        space, images, values = space @ turn, images @ turn, values[::-1]
        top = max(top, values[0])
        missing = wanted - locked.shape[1]
        guess = space[:, :missing]
        residuals = images[:, :missing] - guess * values[:missing]
        residuals -= locked @ (locked.T @ residuals)
        far = np.linalg.norm(residuals, axis=0) > PRECISION * np.sqrt(size) * top
        # The best first, so that none is passed over.
        done = missing if not far.any() else int(np.argmax(far))
        locked = np.hstack([locked, space[:, :done]])
        if done == missing:
            return locked
        space, images, values = space[:, done:], images[:, done:], values[done:]
        guess, residuals = guess[:, done:], residuals[:, done:]
        if space.shape[1] > 4 * wanted + 16:
            space, images = space[:, :2 * wanted], images[:, :2 * wanted]
        known = np.hstack([locked, guess])
        away = lambda m: m - known @ (known.T @ m)
        shifts = values[:guess.shape[1]]
        steps = _minres(lambda m: away(product(away(m)) - shifts * m), -away(residuals), INNER_STEPS)
        more = _orthonormal(steps, np.hstack([locked, space]))
        worst = float(np.linalg.norm(residuals, axis=0).max())
        if more.shape[1] == 0 or (worst > 0.9 * best and worst < 1e-11 * top):
            return np.hstack([locked, guess])  # rounding hides anything better
        best = min(best, worst) if done == 0 else np.inf
        space, images = np.hstack([space, more]), np.hstack([images, product(more)])
    raise ArithmeticError("the principal components did not settle")


def fit(vectors: DataFrame, *, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """The whitening of all usable vectors."""
    usable = vectors.where(_usable(vector_col))
    size = usable.agg(F.max(F.size(vector_col))).first()[0]
    if size is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    blocks = _blocks(usable.where(F.size(vector_col) == size), vector_col, size)
    sums = (blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum"))
            .toPandas().sort_values("pos")["sum"].to_numpy(np.int64))
    n = blocks.agg(F.sum(F.length("block"))).first()[0] // (8 * size)

    centred = lambda steps: (n * steps - sums) / n
    trace = float(_summed(blocks, lambda s: (centred(s) ** 2).sum(axis=0)[:, None], size, (size, 1)).sum()) / n
    if trace == 0:
        return Whitening(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0)

    def product(columns: np.ndarray) -> np.ndarray:
        def part(steps: np.ndarray) -> np.ndarray:
            rows = centred(steps)
            return rows.T @ (rows @ columns)

        return _summed(blocks, part, size, columns.shape) / n

    axes = leading_axes(product, size, min(components, size))
    values, turn = np.linalg.eigh(axes.T @ product(axes))
    values, axes = values[::-1], axes @ turn[:, ::-1]
    varied = values > 1e-12 * values[0]
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)

    def whitened_products(steps: np.ndarray) -> np.ndarray:
        rows = centred(steps) @ scaled
        return rows.T @ rows

    error = _summed(blocks, whitened_products, size, (len(values), len(values))) / n - np.eye(len(values))
    return Whitening(n, sums, values, axes, trace, float(np.abs(error).max()))


def _squares(rows: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row."""
    if len(rows) and np.abs(rows).max() >= int((2 ** 63 / rows.shape[1]) ** 0.5):
        rows = rows.astype(object)
    return [Decimal(int(total)) for total in (rows * rows).sum(axis=1)]


def whiten(vectors: DataFrame, model: Whitening, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The id of each usable vector; ``deviation``, the exact square of n times
    its distance from the mean, in steps; and ``whitened``, one value for each
    component."""
    scaled = model.axes / np.sqrt(model.variances)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = model.n * _steps(batch.column(1)) - model.sums
                values = pa.array((away / model.n @ scaled).ravel())
                ends = pa.array(np.arange(len(away) + 1) * scaled.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(_squares(away), pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, values)],
                    names=[id_col, "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return (vectors.where(_usable(vector_col)).where(F.size(vector_col) == len(model.sums)).select(id_col, vector_col)
            .mapInArrow(turned, f"`{id_col}` {kind}, deviation decimal(38,0), whitened array<double>"))
