"""Whitening of embeddings: their first principal components, each scaled to variance 1.

The components are the leading eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration.  The covariance itself is never formed: a pass over the centred vectors
X multiplies a narrow block Q by X'X, and a polynomial recurrence of such passes damps the part
of Q that belongs to the unwanted end of the spectrum.  QR and a Rayleigh-Ritz step then
give the components, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortstats.llm.stored import stored
from cohortstats.llm.vectors import matrix

DEGREE = 10  # of the polynomial
BOUND_STEPS = 8  # Lanczos steps that find the lower end of the spectrum
CERTIFIED = 1e-11  # residual of a component, as a share of the largest eigenvalue
CYCLES = 100


@dataclass
class Whitening:
    count: int
    sums: list  # per dimension, exact for whole numbers
    components: np.ndarray  # a column for each, by falling eigenvalue
    values: np.ndarray
    total: float  # the sum of all eigenvalues

    def centred(self, table: np.ndarray) -> np.ndarray:
        """``table`` minus the means, without the rounding of a large common offset."""
        near = [s // self.count if isinstance(s, int) else s / self.count for s in self.sums]
        rest = [(s - n * self.count) / self.count for s, n in zip(self.sums, near)]
        return (table - np.array(near, dtype=table.dtype)).astype("f8") - np.array(rest, dtype="f8")


def _products(blocks: DataFrame, size: int):
    """A function that multiplies X'X by a block of columns in one pass, and also returns the sum of all squares."""

    def multiply(basis: np.ndarray) -> tuple[np.ndarray, float]:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(basis.shape), 0.0
            for batch in batches:
                for block in batch.column("block"):
                    x = np.frombuffer(block.as_buffer(), "f8").reshape(-1, size)
                    total += x.T @ (x @ basis)
                    squares += float(np.einsum("ij,ij->", x, x))
            yield pa.RecordBatch.from_arrays([pa.array([[*total.ravel(), squares]])], ["sums"])

        sums = blocks.mapInArrow(partial, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
        flat = np.zeros(basis.size + 1)
        for place, value in sums:
            flat[place] = value
        return flat[:-1].reshape(basis.shape), flat[-1]

    return multiply


def lower_end(multiply, size: int, start: np.ndarray) -> float:
    """A number close below the smallest eigenvalue, or 0, from a few Lanczos steps."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(BOUND_STEPS, size)):
        new = multiply(basis[-1][:, None])[:, 0]
        diagonal.append(float(new @ basis[-1]))
        for _ in range(2):
            new = new - np.array(basis).T @ (np.array(basis) @ new)
        beside.append(float(np.linalg.norm(new)))
        if beside[-1] <= 1e-12 * max(diagonal[0], 1e-300):
            break
        basis.append(new / beside[-1])
    steps = np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(steps)[0]) - beside[-1] / 2)


def filtered(multiply, basis: np.ndarray, product: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """``basis`` after the Chebyshev polynomial that is small from ``low`` to ``high`` and 1 at ``top``; ``product`` is its first multiple."""
    half, middle = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - middle)
    before, now = basis, (product - middle * basis) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (multiply(now) - middle * now) - scale * following * before
        scale = following
    return now


def leading(multiply, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, and their eigenvectors.

    ``multiply`` applies the matrix to columns.  Half as many columns again take part,
    so that the last wanted ones stand out from what the polynomial damps.
    """
    rng = np.random.default_rng(seed)
    width = min(size, wanted + max(wanted // 2, 8))
    basis = np.linalg.qr(rng.standard_normal((size, width)))[0]
    low = lower_end(multiply, size, rng.standard_normal(size)) if width < size else 0.0
    for _ in range(CYCLES):
        product = multiply(basis)
        inner = basis.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        off = np.linalg.norm(product - basis * values, axis=0)[:wanted].max(initial=0)
        if off <= CERTIFIED * values[0] or width == size:
            return values[:wanted], basis[:, :wanted]
        high = max(values[-1], 1e-9 * values[0])
        basis = np.linalg.qr(filtered(multiply, basis, product, min(low, high / 2 if low >= high else low), high, values[0]))[0]
    raise RuntimeError(f"the components are not certified after {CYCLES} cycles")


def _blocks(vectors: DataFrame, centred) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([centred(matrix(batch.column("vector"))).tobytes()], pa.binary())], ["block"])

    return stored(vectors.select("vector").mapInArrow(pack, "block binary"), "centred-vectors")


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn from all of ``vectors`` (``vector``, arrays of one length without nulls).

    There are at most as many components as dimensions.  Those without variance are
    left out, since nothing can scale them to 1; so there are none for an empty table
    or equal vectors.  Repeated rows count each time.
    """
    totals = sorted(vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col"), F.count(F.lit(1))).collect())
    if not totals:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    count, size = totals[0][2], len(totals)
    found = Whitening(count, [t[1] for t in totals], np.zeros((size, 0)), np.zeros(0), 0.0)
    multiply = _products(_blocks(vectors, found.centred), size)
    found.total = multiply(np.zeros((size, 1)))[1] / count
    if found.total > 0:
        values, basis = leading(lambda columns: multiply(columns)[0] / count, size, min(components, size))
        real = values > 1e-12 * values[0]
        found.values, found.components = values[real], basis[:, real]
    return found


def whiten(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, a number for each component, in place of ``vector`` and of a column of that name."""
    vectors = vectors.drop("whitened")
    others = [c for c in vectors.columns if c != "vector"]
    schema = vectors.select(*others, F.array(F.lit(0.0)).alias("whitened")).schema
    scaled = learned.components / np.sqrt(learned.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = learned.centred(matrix(batch.column("vector"))) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, max(found.shape[1], 1), dtype="i4")[: len(found) + 1] if found.size else np.zeros(len(found) + 1, "i4"), found.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), lists], [*others, "whitened"])

    return vectors.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, learned: Whitening) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity, measured over all rows."""
    size = len(learned.values)
    if not size:
        return 0.0
    rows = whitened.select(F.col("whitened").alias("vector"))
    sums = dict(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    means = np.array([sums[i] for i in range(size)]) / learned.count
    covariance = _products(_blocks(rows, lambda table: table - means), size)(np.eye(size))[0] / learned.count
    return float(np.abs(covariance - np.eye(size)).max())
