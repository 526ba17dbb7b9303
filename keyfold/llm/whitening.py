"""Whitening of vectors: principal directions of equal variance, by shifted Cholesky QR.

The components come from the centred rows themselves, not from an eigenvalue
problem of their covariance: each pass sums a small Gram matrix over all rows and
makes the rows more nearly orthonormal by solving with its Cholesky factor. The
factors' product is the triangular factor of the centred rows, and its singular
values and vectors are theirs. Directions of small variance thereby keep
their digits, which squaring would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Added to a Gram matrix's diagonal, as a share of its trace: above the rounding
# errors of the sums, so that the Cholesky factor exists. Nearly orthonormal rows need none.
SHIFT = 1e-12
MAX_PASSES = 8
# Directions with less than this share of the largest standard deviation are constant.
CONSTANT = 1e-12


@dataclass
class Whitening:
    """What a fit found; ``components`` holds one unit vector per row, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite entries; false for a null one."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column, scale: float, offset: int) -> Column:
    """Entries as whole numbers, ``floor(scale * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("bigint"))


def fit(vectors: DataFrame, column: str) -> Whitening:
    """Whitening of all rows of ``vectors``, whose ``column`` is an array of whole numbers.

    Sums of whole numbers are exact in any order, so the rows are centred
    without loss, however far they lie from zero. Short vectors count as filled
    up with zeros. Repeated rows count each time. Constant directions give no
    component, so no rows, or only equal ones, give no components at all.
    """
    vectors = vectors.select(F.col(column).cast("array<bigint>").alias("x")).where("x is not null")
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = _summed(vectors, width, width, "bigint", lambda x: x.sum(axis=1))
    factors: list[np.ndarray] = []
    total = 0.0
    while width and len(factors) < MAX_PASSES:
        gram = _summed(vectors, width, width * width, "double", _gram(rows, sums, factors)).reshape(width, width)
        trace = float(np.trace(gram))
        if not factors:
            total = trace
        if trace == 0:
            break
        near_one = np.linalg.eigvalsh(gram) if factors else np.zeros(width)   # from the second pass on, at most one
        shift = 0.0 if near_one[0] > 0.5 else SHIFT * trace
        factors.append(np.linalg.cholesky(gram + shift * np.eye(width)).T)
        # A direction of any variance has grown to one by the third pass; constant ones stay at zero.
        if np.all((near_one > 0.5) | ((near_one < 1e-8) & (len(factors) > 2))):
            break
    if not factors:
        return Whitening(rows, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    product = np.eye(width)
    for r in factors:
        product = r @ product
    _, spread, directions = np.linalg.svd(product)
    kept = spread > CONSTANT * spread[0]
    return Whitening(rows, sums, directions[kept], spread[kept] ** 2 / rows, total / rows)


def whiten(vectors: DataFrame, column: str, model: Whitening, key: str, components: int | None = None) -> DataFrame:
    """(key, deviation, whitened): each row's place along the first ``components`` directions, in standard deviations.

    deviation is the exact squared distance from the mean, times the squared
    number of fitted rows. A null vector gives nulls, and other columns are left out.
    """
    kind = vectors.schema[key].dataType.simpleString()
    width = len(model.sums)
    axes = (model.components / np.sqrt(model.variances)[:, None])[:components]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            present = b.column(1).is_valid()
            far = _from_mean(_matrix(b.column(1), width), model.rows, model.sums)
            out = (axes @ (far / model.rows)).T
            cuts = np.arange(len(out) + 1, dtype=np.int32) * len(axes)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(out.ravel(), pa.float64()))
            none = pa.nulls(len(out), lists.type)
            square = _squares(far)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pc.if_else(present, square, pa.scalar(None, square.type)),
                 pc.if_else(present, lists, none)], ["key", "deviation", "whitened"])

    return (vectors.select(F.col(key).alias("key"), F.col(column).cast("array<bigint>"))
            .mapInArrow(run, f"key {kind}, deviation decimal(38,0), whitened array<double>")
            .withColumnRenamed("key", key))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest difference between the covariance of whitened rows and the identity; None without components."""
    rows, width = whitened.agg(F.count(column), F.max(F.size(column))).first()
    if not rows or not width:
        return None
    lists = whitened.select(F.col(column).alias("x")).where("x is not null")
    mean = _summed(lists, width, width, "double", lambda y: y.sum(axis=1)) / rows

    def gram(y: np.ndarray) -> np.ndarray:
        y = y - mean[:, None]
        return (y @ y.T).ravel()

    found = _summed(lists, width, width * width, "double", gram).reshape(width, width) / rows
    return float(np.abs(found - np.eye(width)).max())


def _gram(rows: int, sums: np.ndarray, factors: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """Gram matrix of centred rows after solving with each factor so far."""
    def run(x: np.ndarray) -> np.ndarray:
        y = _from_mean(x, rows, sums) / rows
        for r in factors:
            for i in range(len(y)):   # forward substitution, for all rows at once
                y[i] = (y[i] - r[:i, i] @ y[:i]) / r[i, i]
        return (y @ y.T).ravel()
    return run


def _summed(vectors: DataFrame, width: int, cells: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of blocks of rows (as columns of a matrix), summed per task and then over tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0), width)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells, dtype=np.int32)), pa.array(total)], ["cell", "value"])

    out = np.zeros(cells, np.int64 if kind == "bigint" else np.float64)
    for cell, value in vectors.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value   # as many rows as the matrix has cells
    return out


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the columns of a matrix, short and null ones filled up with zeros."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    out = np.zeros((len(lists), width), lists.type.value_type.to_pandas_dtype())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out.T)


def _from_mean(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """``rows * x - sums``, exact; Python integers take over where 64 bits might not do."""
    if x.size and max(int(np.abs(x).max()) * rows, int(np.abs(sums).max())) >= 2**62:
        x, sums = x.astype(object), sums.astype(object)
    return rows * x - sums[:, None]


def _squares(far: np.ndarray) -> pa.Array:
    """Exact sum of squares per column."""
    if far.size and int(np.abs(far).max()) ** 2 * len(far) >= 2**63:
        far = far.astype(object)
    total = (far * far).sum(axis=0)
    if total.dtype == object:
        from decimal import Decimal
        return pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0))
    return pa.array(total, pa.int64()).cast(pa.decimal128(38, 0))
