"""Whitening of vectors: projections on the leading principal components, each with variance one.

Components are found by spectrum slicing.  By Sylvester's law of inertia, the
signs in an LDLᵀ factorisation of the covariance shifted by ``s`` count the
eigenvalues above ``s``.  Such counts cut out an interval that holds one
eigenvalue of known number; Rayleigh quotient iteration then finds it, gaining
three times the digits each step, and two more counts certify its number.

The covariance is exact.  Entries are whole numbers; they are centred at their
rounded mean, multiplied and summed as integers, and what rounding the mean
left over is taken off as a fraction.  So means far from zero cost no digits, and
the result doesn't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.vectors import all_finite, matrix

# Entry x counts as floor(SCALE * x) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Pivots at least this share of the largest other entry keep the factorisation stable.
PIVOT_SHARE = (1 + 17**0.5) / 8
# Integers below this are exact in a double.
EXACT = 2**53


def eigenvalues_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric matrix ``a`` exceed ``shift``: positive signs in D of LDLᵀ.

    Pivots are the largest entries left, single ones or blocks of two.  A
    block of two is taken where no diagonal entry is large enough; it has one
    positive and one negative eigenvalue.
    """
    a, above = a - shift * np.eye(len(a)), 0
    while len(a):
        sizes = np.abs(a)
        single = int(np.argmax(np.diag(sizes)))
        pair = np.unravel_index(np.argmax(sizes - np.diag(np.diag(sizes))), a.shape)
        if not sizes.any():
            break
        if sizes[single, single] >= PIVOT_SHARE * sizes[pair]:
            pivot = [single]
            above += a[single, single] > 0
        else:
            pivot = list(pair)
            above += 1
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        columns = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_(pivot, pivot)], columns.T)
        a = (a + a.T) / 2
    return above


def _rayleigh(a: np.ndarray, found: np.ndarray, value: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the shift ``value``, at right angles to the vectors ``found``."""
    size = np.abs(a).sum(axis=1).max()
    vector = np.random.default_rng(len(found)).standard_normal(len(a))
    for step in range(30):
        try:
            vector = np.linalg.solve(a - value * np.eye(len(a)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(a - (value + size * 1e-15) * np.eye(len(a)), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ a @ vector)
        if np.linalg.norm(a @ vector - quotient * vector) <= 8 * np.finfo(float).eps * size:
            break
        # The first solutions with an unchanged shift turn the random vector towards the nearest eigenvector.
        value = quotient if step else value
    return quotient, vector


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Equal eigenvalues can't be told apart by counts; theirs are any vectors at
    right angles.  Values of zero, up to rounding, are left out.
    """
    size = float(np.abs(a).sum(axis=1).max(initial=0))
    least = size * len(a) * np.finfo(float).eps
    values, vectors = [], np.zeros((0, len(a)))
    for number in range(1, min(count, eigenvalues_above(a, least) if size else 0) + 1):
        # Eigenvalue ``number`` lies in (low, high]; it is alone there once the counts at both ends say so.
        low, high, above_low, above_high = least, size + least, len(a), 0
        while True:
            if above_low == number and above_high == number - 1 or high - low <= least:
                value, vector = _rayleigh(a, vectors, (low + high) / 2)
                if low - least <= value <= high + least or high - low <= least:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(a, middle)
            low, high, above_low, above_high = (middle, high, above, above_high) if above >= number else (low, middle, above_low, above)
        if not eigenvalues_above(a, value + 4 * least) < number <= eigenvalues_above(a, value - 4 * least):
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What a table of vectors was found to be like: rows, sums per dimension, total variance and leading components."""

    n: int
    sums: list[int]
    variance: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.eigenvalues / self.variance).tolist()


def _entries(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.floor(SCALE * matrix(batch["vector"], width).astype(np.float64)).astype(np.int64) + SHIFT


def _sum_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            total = [t + s for t, s in zip(total, _entries(batch, width).sum(axis=0).tolist())]
        yield _cells(np.arange(width), total)

    return run


def _sum_products(centre: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre), len(centre)), dtype=object)
        for batch in batches:
            rows = _entries(batch, len(centre)) - np.array(centre)
            exact = int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < EXACT
            rows = rows.astype(np.float64 if exact else object)
            products = rows.T @ rows
            total += products.astype(np.int64).astype(object) if exact else products
        yield _cells(np.arange(len(centre) ** 2), total.ravel().tolist())

    return run


def _cells(places: np.ndarray, numbers: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(map(str, numbers), pa.string())], names=["place", "number"])


def _summed(partial: DataFrame) -> list[int]:
    """Exact totals per place; one number per dimension, or pair of dimensions, comes to the driver."""
    totals = partial.groupBy("place").agg(F.sum(F.col("number").cast("decimal(38,0)")).alias("n"))
    return [int(r["n"]) for r in sorted(totals.collect())]


def _valid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    kept = vectors.where(all_finite(vector_column))
    return kept.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", count: int = 8) -> Whitening:
    """The mean and the ``count`` leading components of all vectors without a null or non-finite entry.

    Repeated rows count as often as they are there.  A shorter vector is
    filled up with zeros.  There are fewer components if fewer directions
    vary, and none without rows.
    """
    rows = _valid(vectors, vector_column, vector_column).select("vector")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    if not n or not width:
        return Whitening(n, [0] * width, 0.0, np.zeros(0), np.zeros((0, width)))
    sums = _summed(rows.mapInArrow(_sum_rows(width), "place long, number string"))
    centre = [round(s / n) for s in sums]
    products = _summed(rows.mapInArrow(_sum_products(centre), "place long, number string"))
    left = [s - n * c for s, c in zip(sums, centre)]
    covariance = np.array([(n * p - left[i // width] * left[i % width]) / n**2 for i, p in enumerate(products)]).reshape(width, width)
    return Whitening(n, sums, float(np.trace(covariance)), *leading_components(covariance, count))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector that counts: its id, ``whitened``, and ``deviation``, the squared length of ``n`` times its distance from the mean.

    ``whitened`` has one entry per component of ``model``.  ``deviation`` is
    exact, and null where it exceeds a long.
    """
    rows = _valid(vectors, id_column, vector_column)
    width = len(model.sums)
    directions = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.n * _entries(batch, width) - np.array(model.sums)
            fits = int(np.abs(away).max(initial=0)) ** 2 * width < 2**63
            squares = (away if fits else away.astype(object)) ** 2
            deviation = [d if d < 2**63 else None for d in squares.sum(axis=1).tolist()]
            whitened = away / model.n @ directions
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(away) + 1) * whitened.shape[1], pa.int32()), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], lists, pa.array(deviation, pa.int64())], names=["id", "whitened", "deviation"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, whitened array<double>, deviation long").withColumnRenamed("id", id_column)


def identity_error(whitened: DataFrame, count: int) -> float | None:
    """Largest absolute entry of the covariance of ``whitened``, minus the identity matrix; null without components."""
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    if not pairs:
        return None
    found = whitened.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
