"""Whitening of embedding vectors by shifted CholeskyQR.

The covariance of vectors that nearly depend on each other loses their small directions when it is taken apart
directly. Here the centred rows are made orthogonal first: each pass adds up their Gram matrix over all tasks, and the
rows are divided by its Cholesky factor R through a triangular solve. The first factors come from shifted matrices,
so that they exist for any table; repeating the step removes what the shift left. The rows are then Q R with the
product R of all factors, and the singular vectors of that small matrix are the components.

Vectors are taken as fixed-point numbers. Their sums and deviations are exact and the same on every run, however the
table is partitioned. Only matrices of the vectors' own width reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

#: Fixed-point form of an entry c: floor(SCALE * c) + OFFSET. Larger entries than LARGEST / SCALE count as that.
SCALE, OFFSET, LARGEST = 64, 1_000_000, float(1 << 40)
#: Passes that make the rows orthogonal; one more measures what is left.
PASSES = 3


@dataclass(frozen=True)
class Whitening:
    """Mean (sums over n vectors), unit components as columns, their variances, falling, and the total variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total_variance).tolist()


def fixed_point(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x) of the vectors that are not null or empty and have only finite entries."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(LARGEST)),
                                                              F.lit(-LARGEST))) + F.lit(OFFSET).cast("long"))
    return vectors.where((F.size("embedding") > 0) & finite).select("vec_id", x.alias("x"))


def matrix_of(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q of rows = Q R for an upper triangular R, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Deviations from the mean, each rounded once."""
    return (x * n - sums) / n


def gram(points: DataFrame, n: int, sums: np.ndarray, factors: list[np.ndarray],
         components: np.ndarray | None = None) -> np.ndarray:
    """Sum over all rows of the products of their entries, after the given solves and projection."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = centred(matrix_of(batch.column(0), width), n, sums)
            for factor in factors:
                rows = solved(rows, factor)
            rows = rows if components is None else rows @ components
            total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            row, column = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])],
                                             ["row", "column", "total"])

    size = width if components is None else components.shape[1]
    out = np.zeros((size, size))
    sums_of_cells = points.select("x").mapInArrow(run, "row long, column long, total double").groupBy("row", "column")
    for cell in sums_of_cells.agg(F.sum("total").alias("total")).collect():
        out[cell.row, cell.column] = out[cell.column, cell.row] = cell.total
    return out


def common_width(points: DataFrame) -> int:
    """The length that most vectors have, of equally common ones the smallest; 0 without vectors."""
    widths = points.groupBy(F.size("x").alias("width")).count()
    most = widths.agg(F.min(F.struct(-F.col("count"), "width")).alias("most")).first().most
    return most.width if most else 0


def column_sums(points: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each of their entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total += np.r_[batch.num_rows, matrix_of(batch.column(0), width).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(total)], ["place", "total"])

    cells = points.select("x").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    found = dict(cells.collect())
    return found[0], np.array([found[i + 1] for i in range(width)], np.int64)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Principal components of the vectors (vec_id, embedding), as many as asked for; None without vectors.

    Vectors that are null or empty or hold a null or non-finite entry are left out, and so are those of another length
    than most have. Directions in which the vectors do not vary are no components.
    """
    points = fixed_point(vectors)
    width = common_width(points)
    if not width:
        return None
    points = points.where(F.size("x") == width)
    n, sums = column_sums(points, width)
    factors, product = [], np.eye(width)
    for _ in range(PASSES):
        products = gram(points, n, sums, factors)
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.trace(products)
        factors.append(np.linalg.cholesky(products + min(shift, np.trace(products)) * np.eye(width)).T
                       if shift else np.eye(width))
        product = factors[-1] @ product
    left, turn = np.linalg.eigh(gram(points, n, sums, factors))
    root = np.sqrt(np.maximum(left, 0))[:, None] * turn.T
    _, singular, axes = np.linalg.svd(root @ product)
    variances = singular ** 2 / n
    kept = min(components, int((singular > singular[0] * max(n, width) * np.finfo(float).eps).sum()))
    return Whitening(n, sums, axes[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, over all of them."""
    points = fixed_point(vectors).where(F.size("x") == len(whitening.sums))
    scaled = whitening.components / np.sqrt(whitening.variances)
    covariance = gram(points, whitening.n, whitening.sums, [], scaled) / whitening.n
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Rows (vec_id, deviation, whitened) of the vectors that the whitening can take (see `fit_whitening`).

    `whitened` has one number for each component, of mean 0 and variance 1 over the fitted vectors. `deviation` is the
    exact squared distance from the mean times n squared, in fixed-point units; null if that exceeds 64 bits.
    Repeated rows each get a row; other columns are left out.
    """
    n, sums, width = whitening.n, whitening.sums, len(whitening.sums)
    scaled = whitening.components / np.sqrt(whitening.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column(1), width)
            away = x * n - sums
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62.9
            values = (away / n) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((away ** 2).sum(axis=1), mask=~fits), lists],
                                             ["vec_id", "deviation", "whitened"])

    points = fixed_point(vectors).where(F.size("x") == width)
    schema = (StructType([points.schema["vec_id"]]).add("deviation", LongType()).add("whitened", ArrayType(DoubleType())))
    return points.mapInArrow(run, schema)
