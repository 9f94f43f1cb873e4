"""Whitens embeddings: unrelated components of variance 1, by spectral divide and conquer.

Spark counts the distinct vectors and adds up their covariance, in whole numbers and
so without rounding.  That matrix, whose size depends on the vectors' length alone, is
split on the driver: the polar factor of the matrix less a shift tells the directions
above the shift from those below, and each part is split again until single components
are left.  The projection is then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import stored

STEPS, OFFSET = 64, 1_000_000                      # grid steps per unit, and where zero lies
LARGEST = 2.0 ** 40                                # in grid steps; keeps sums of products within 64 bits
NO_VARIANCE = 1e-12                                # of the total


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and x, each usable vector's entries as whole grid steps.

    Left out: null and empty vectors, those with null, infinite, NaN or (beyond 2**40
    steps) too large entries, and those whose length is not the most common one
    (ties: the longer).
    """
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double") * STEPS) < LARGEST, F.lit(False)))
    steps = F.transform(column, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    rows = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & usable).select("vec_id", steps.alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (length["size"] if length else 0))


def _summed(rows: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over blocks of the vectors, each task sending one matrix of integers."""
    def add(batches):
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if len(batch):
                total += part(np.stack(batch["x"].to_numpy()))
        row, column = np.indices(shape)
        yield pd.DataFrame({"row": row.ravel(), "column": column.ravel(), "value": total.ravel()})

    sums = rows.select("x").mapInPandas(add, "row long, column long, value long")
    out = np.zeros(shape, object)
    for row, column, value in sums.groupBy("row", "column").agg(F.sum("value")).collect():
        out[row, column] = value
    return out


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor by weighted Halley steps on QR factors (QDWH).

    For a symmetric matrix it has the same eigenvectors, and their signs as eigenvalues.
    """
    size = len(matrix)
    x, low = matrix / np.linalg.norm(matrix), np.finfo(float).eps / size
    while abs(1 - low) > 1e-15:
        step = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        a = np.sqrt(1 + step) + np.sqrt(8 - 4 * step + 8 * (2 - low ** 2) / (low ** 2 * np.sqrt(1 + step))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * low ** 2) / (1 + c * low ** 2))
    return (x + x.T) / 2


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    tiny = 4 * np.finfo(float).eps * np.linalg.norm(matrix)
    draws = np.random.default_rng(0)

    def split(part: np.ndarray, wanted: int) -> np.ndarray:
        """Basis whose first columns are the leading eigenvectors of ``part``, as many as wanted."""
        size = len(part)
        middle = np.trace(part) / size                 # eigenvalues lie on both sides
        spread = np.linalg.norm(part - middle * np.eye(size))
        if size == 1 or spread <= tiny:
            return np.eye(size)
        for turn in range(1, 20):
            signs = polar_factor(part - middle * np.eye(size))
            above = (signs + np.eye(size)) / 2
            if np.linalg.norm(above @ above - above) < 1e-8:
                break
            middle += spread / (8 * size * turn)       # an eigenvalue lies on the shift itself
        rank = int(round(np.trace(above)))
        basis, _ = np.linalg.qr(above @ draws.standard_normal((size, rank)), mode="complete")
        for columns, left in ((slice(0, rank), wanted), (slice(rank, size), wanted - rank)):
            if left > 0:
                inner = basis[:, columns].T @ part @ basis[:, columns]
                basis[:, columns] = basis[:, columns] @ split((inner + inner.T) / 2, left)
        return basis

    vectors = split(matrix, count)[:, :count]
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """One row per usable vector (see ``on_grid``) and component.

    Fitted on each distinct vector once, so copies weigh nothing.  Columns: vec_id,
    component (from 1, falling variance), n (distinct vectors), deviation (n squared times
    the squared distance from the mean; null beyond a long), whitened (projection with
    mean 0 and variance 1), explained (share of all variance) and identity_error (largest
    error in the covariance of ``whitened``).  Components without variance are left out, so
    equal vectors alone give no rows.  Repeated rows are returned each.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    rows = on_grid(vectors, column)
    fit = stored(rows.select("x").distinct())
    n = fit.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    size = len(fit.first()["x"])
    sums = _summed(fit, (1, size), lambda x: x.sum(axis=0, keepdims=True))[0]
    centre = np.array([round(s / n) for s in sums.tolist()], np.int64)
    # Mean and products about the nearest whole centre: small numbers, added exactly.
    mean = np.array([(s - n * c) / n for s, c in zip(sums.tolist(), centre.tolist())])
    products = _summed(fit, (size, size), lambda x: (x - centre).T @ (x - centre))
    covariance = (products / n).astype(float) - np.outer(mean, mean)
    values, directions = leading_components(covariance, min(components, size))
    kept = values > NO_VARIANCE * np.trace(covariance)
    values, directions = values[kept], directions[:, kept]
    projection = directions / np.sqrt(values)
    error = np.abs(projection.T @ covariance @ projection - np.eye(len(values))).max(initial=0.0)
    shares = values / np.trace(covariance) if len(values) else values
    rest = np.array([s - n * c for s, c in zip(sums.tolist(), centre.tolist())], object)

    def project(batches):
        for batch in batches:
            if not len(batch) or not len(values):
                continue
            x = np.stack(batch["x"].to_numpy()) - centre
            whitened = (x - mean) @ projection
            far = n ** 2 * ((x - mean) ** 2).sum(axis=1) > 2.0 ** 62
            exact = pd.array(np.zeros(len(x), np.int64), "Int64")
            exact[~far] = ((n * x[~far] - rest.astype(np.int64)) ** 2).sum(axis=1)
            exact[far] = pd.NA
            each = len(values)
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(each).to_numpy(), "component": np.tile(np.arange(1, each + 1), len(x)),
                "n": n, "deviation": exact.repeat(each), "whitened": whitened.ravel(),
                "explained": np.tile(shares, len(x)), "identity_error": error})

    return rows.mapInPandas(project, schema)
