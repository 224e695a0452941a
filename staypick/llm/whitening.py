"""Whiten embeddings: project them on the leading axes of their covariance, with unit variance on each.

The covariance is never built. A block Jacobi-Davidson search needs only its products with a few
vectors, and each product is one pass over all rows: a task centres its rows, multiplies them, and sends
back sums of the size of the answer. Every round takes the best approximations within the search space
(Rayleigh-Ritz), locks those whose residual is down to double precision, and widens the space by a few
steps of MINRES on the projected correction equations, for all open axes at once.

Vectors are whitened on a grid: every component becomes ``floor(scale * c) + shift``, so that means and
squared distances can be stated exactly.

Defined cases: vectors that are null, empty, hold null or non-finite components or ones beyond 2**40, or
differ in length from most others take no part; zero vectors do. Repeated rows count as often as they
stand there. Axes without variance are left out, so a single vector, like an empty table, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypick.session import new_output_dir, write_table

BLOCK_VALUES = 1 << 18
PRECISION = 64 * np.finfo(float).eps


def _usable(vectors: DataFrame) -> DataFrame:
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= float(2**40)))
    kept = vectors.select("vec_id", "embedding").filter(F.coalesce(fits, F.lit(False)) & (F.size("embedding") > 0))
    common = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size("embedding") == (common["n"] if common else 0))


def _on_grid(column: pa.Array, scale: int, shift: int) -> np.ndarray:
    """One row of whole numbers per vector."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(scale * values) + shift).reshape(len(column), -1)


@dataclass
class Grid:
    """The vectors on their grid, packed in blocks of rows, with count and exact sums."""

    blocks: DataFrame
    n: int
    sums: list[int]

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(Decimal(s) / self.n) for s in self.sums])

    def covariance_times(self, right: np.ndarray) -> np.ndarray:
        """The covariance of all rows times ``right``, in one pass over the rows."""
        mean, n, dims = self.mean, self.n, len(self.sums)

        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(right.shape)
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer()).reshape(-1, dims) - mean
                    total += rows.T @ (rows @ right)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

        sums = self.blocks.select("block").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        found = sums.toPandas().sort_values("at")
        return found["value"].to_numpy().reshape(right.shape) / n

    def total_variance(self) -> float:
        mean, n, dims = self.mean, self.n, len(self.sums)

        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(float(((np.frombuffer(b.as_buffer()).reshape(-1, dims) - mean) ** 2).sum()) for batch in batches for b in batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], names=["value"])

        return self.blocks.select("block").mapInArrow(partial, "value double").agg(F.sum("value")).first()[0] / n


def pack(rows: DataFrame, scale: int, shift: int) -> Grid:
    """Write usable vectors as blocks of grid rows."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _on_grid(batch.column(0), scale, shift)
            step = max(1, BLOCK_VALUES // grid.shape[1])
            parts = [grid[i:i + step] for i in range(0, len(grid), step)]
            sums = [[Decimal(int(v)) for v in part.astype(np.int64).sum(axis=0)] for part in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(p) for p in parts], pa.int64()), pa.array(sums, pa.list_(pa.decimal128(38, 0))), pa.array([p.tobytes() for p in parts])],
                names=["n", "sums", "block"],
            )

    blocks = rows.select("embedding").mapInArrow(packed, "n long, sums array<decimal(38,0)>, block binary")
    blocks = write_table(blocks, new_output_dir(rows.sparkSession, "whitening"))
    n = blocks.agg(F.sum("n")).first()[0] or 0
    sums = blocks.select(F.posexplode("sums").alias("at", "s")).groupBy("at").agg(F.sum("s").alias("s")).orderBy("at").collect()
    return Grid(blocks, n, [int(r["s"]) for r in sums])


def minres(product: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, each column a system of its own with symmetric matrix."""

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    size = np.linalg.norm(right, axis=0)
    left, beta = size, np.zeros_like(size)
    v, before = over(right, size), np.zeros_like(right)
    x, w, w_before = (np.zeros_like(right) for _ in range(3))
    cos, cos_before = np.ones_like(size), np.ones_like(size)
    sin, sin_before = np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        next_beta = np.linalg.norm(image, axis=0)
        # Two earlier rotations act on the new column of the tridiagonal matrix, a third clears its last entry.
        diagonal = cos * alpha - cos_before * sin * beta
        above, top = sin * alpha + cos_before * cos * beta, sin_before * beta
        length = np.hypot(diagonal, next_beta)
        cos_before, sin_before = cos, sin
        cos, sin = over(diagonal, length), over(next_beta, length)
        w, w_before = over(v - top * w_before - above * w, length), w
        x = x + cos * left * w
        left = -sin * left
        before, v, beta = v, over(image, next_beta), next_beta
    return x


def _new_directions(found: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal columns of ``known``."""
    for _ in range(2):
        found = found - known @ (known.T @ found)
        length = np.linalg.norm(found, axis=0)
        found = found[:, length > 0] / length[length > 0]
    axes, sizes, _ = np.linalg.svd(found, full_matrices=False)
    axes = axes[:, sizes > 1e-8]
    return np.linalg.qr(axes - known @ (known.T @ axes))[0]


def leading_axes(
    product: Callable[[np.ndarray], np.ndarray], dims: int, k: int, inner_steps: int = 6, widest: int = 0, rounds: int = 500, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of the ``k`` largest eigenvalues of a symmetric matrix.

    ``product`` multiplies the matrix with a block of columns. The search space is cut back to its best
    ``3 * k`` directions when it would grow beyond ``widest`` columns (ten times ``k`` if not given).
    """
    k = min(k, dims)
    widest = widest or 10 * k
    locked, values = np.zeros((dims, 0)), []
    space = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, min(dims, 2 * k))))[0]
    images = product(space)
    for _ in range(rounds):
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = k - len(values)
        residual = images[:, :wanted] - ritz[:wanted] * space[:, :wanted]
        residual -= locked @ (locked.T @ residual)
        whole = space.shape[1] + len(values) == dims  # nothing is left to add: these are the eigenvectors
        precise = np.linalg.norm(residual, axis=0) <= PRECISION * max([*values, ritz[0]])
        done = wanted if whole else int(np.argmin([*precise, False]))
        locked, values = np.column_stack((locked, space[:, :done])), [*values, *ritz[:done]]
        if len(values) == k:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        space, images, ritz, residual = space[:, done:], images[:, done:], ritz[done:], residual[:, done:]
        open_axes = residual.shape[1]
        fixed = np.column_stack((locked, space[:, :open_axes]))

        def projected(columns: np.ndarray) -> np.ndarray:
            return columns - fixed @ (fixed.T @ columns)

        def corrected(columns: np.ndarray) -> np.ndarray:
            columns = projected(columns)
            return projected(product(columns) - ritz[:open_axes] * columns)

        step = minres(corrected, projected(-residual), inner_steps)
        if space.shape[1] + open_axes > widest:
            space, images = space[:, : 3 * k], images[:, : 3 * k]
        new = _new_directions(step, np.column_stack((locked, space)))
        space, images = np.column_stack((space, new)), np.column_stack((images, product(new)))
    raise RuntimeError(f"{k - len(values)} axes did not reach double precision in {rounds} rounds")


def whiten(vectors: DataFrame, k: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """One row per usable vector: n, its exact squared distance from the mean times n squared, and ``axes``.

    ``axes`` lists the whitened value on every leading axis; ``explained`` the axes' shares of the total
    variance. ``identity_error`` tells how far the whitened covariance is from the identity.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    rows = _usable(vectors)
    grid = pack(rows, scale, shift)
    variance = grid.total_variance() if grid.n else 0
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_axes(grid.covariance_times, len(grid.sums), k)
    held = values > PRECISION * variance
    values, axes = values[held], axes[:, held]
    unit = axes / np.sqrt(values)
    error = float(np.abs(unit.T @ grid.covariance_times(unit) - np.eye(len(values))).max())
    mean, n, sums, explained = grid.mean, grid.n, grid.sums, (values / variance).tolist()

    def whitened(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _on_grid(batch.column(1), scale, shift)
            # Whole numbers of any size: n times a component soon leaves 64 bits when squared.
            far = [Decimal(sum((n * x - s) ** 2 for x, s in zip(row, sums))) for row in points.astype(np.int64).tolist()]
            same = [pa.array([value] * len(batch), type) for value, type in ((explained, pa.list_(pa.float64())), (error, pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n] * len(batch), pa.int64()), pa.array(far, pa.decimal128(38, 0)), pa.array(list((points - mean) @ unit), pa.list_(pa.float64())), *same],
                names=["vec_id", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(whitened, schema)
