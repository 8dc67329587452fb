"""Whitening of embeddings: uncorrelated components of equal variance.

The principal components come from spectral divide and conquer.  The polar factor
of a shifted covariance has the eigenvalues 1 and -1, so it gives the projector
on all components above the shift.  That splits the space in two, and each half
goes on by itself until single components are left.  Polar factors are found by
dynamically weighted Halley steps, made of QR decompositions.

Spark adds up the covariance and applies the components to all vectors; only
matrices as wide as a vector reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.vectors import finite_vectors, matrix, sum_in_tasks
from pagetide.llm.working import share_package, stored

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a symmetric matrix; None if it is singular."""
    n, x = len(a), a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        return None
    if not low > n * EPS:
        return None
    change = 1.0
    while change > EPS ** (1 / 3):
        # The weights that bring singular values from ``low`` up closest to 1.
        low = min(low, 1.0)
        square = low * low
        g = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + g)
        w = root + np.sqrt(max(0.0, 8 - 4 * g + 8 * (2 - square) / (square * root))) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        new = b / c * x + (w - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low *= (w + b * square) / (1 + c * square)
        change, x = np.linalg.norm(new - x), new
    return (x + x.T) / 2


def split_space(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first ``k`` vectors span the components above a
    shift and the others those below, and ``k``."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    # The median halves the work; only the mean is sure to lie between eigenvalues.
    for shift in [np.median(np.diag(a)), mean, *(mean + spread * s for s in (.01, -.01, .1, -.1))]:
        polar = polar_factor(a - shift * np.eye(n))
        k = 0 if polar is None else round((np.trace(polar) + n) / 2)
        if 0 < k < n:
            break
    else:
        raise ArithmeticError("no shift divides the components")
    above = (polar + np.eye(n)) / 2
    basis = np.random.default_rng(0).standard_normal((n, n))
    for _ in range(3):
        basis = np.linalg.qr(np.hstack([above @ basis[:, :k],
                                        basis[:, k:] - above @ basis[:, k:]]))[0]
    return basis, k


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances in falling order, and unit components as columns."""
    scale = np.linalg.norm(covariance)
    open_parts = [(covariance, np.eye(len(covariance)))]
    variances, components = [], []
    while open_parts:
        a, basis = open_parts.pop()
        rest = np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a)))
        if len(a) == 1 or rest <= 4 * len(a) * EPS * scale:
            variances += list(np.diag(a))
            components += list(basis.T)
            continue
        turned, k = split_space(a)
        for part in (turned[:, :k], turned[:, k:]):
            own = part.T @ a @ part
            open_parts.append(((own + own.T) / 2, basis @ part))
    order = np.argsort(variances)[::-1]
    return np.array(variances)[order], np.array(components)[order].T


def on_grid(values: np.ndarray) -> np.ndarray:
    """Components as positive integers."""
    return np.floor(SCALE * values).astype(np.int64) + OFFSET


def covariance_about(vectors: DataFrame, column: str, centre: np.ndarray, grid: bool) -> np.ndarray:
    """Covariance, centred near the mean before values are multiplied.

    Integers stay exact up to 2^53, so their sums don't depend on the order.
    """
    def add(batch: pa.RecordBatch) -> list[np.ndarray]:
        values = matrix(batch[column], len(centre))
        near = (on_grid(values) if grid else values) - centre
        return [np.full(1, float(len(near))), near.sum(axis=0, dtype=float),
                near.T.astype(float) @ near.astype(float)]

    n, sums, products = sum_in_tasks(vectors.select(column), add, "double")
    return products / n - np.outer(sums / n, sums / n)


def exact_deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sum over the dimensions of ``(n * x - sum)^2`` as exact decimals."""
    largest = max(n * int(np.abs(x).max()), max(map(abs, sums))) if len(x) else 0
    if x.shape[1] * (2 * largest) ** 2 < 2 ** 63:
        found = ((n * x - np.array(sums)) ** 2).sum(axis=1)
    else:
        found = ((x.astype(object) * n - np.array(sums, object)) ** 2).sum(axis=1)
    return pa.array([Decimal(int(d)) for d in found], pa.decimal128(38, 0))


WHITENED = "n long, deviation decimal(38,0), whitened array<double>"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    One row per vector and component, numbered from 1 by falling variance.
    ``whitened`` is the vector's value on the component, with mean 0 and variance
    1 over all vectors, and null on a component without variance.  ``explained``
    is the component's share of all variance, ``deviation`` the vector's squared
    distance from the mean, times the squared number of vectors ``n``.
    ``identity_error`` says how far the result's measured covariance is from the
    identity.

    Rows whose embedding is null or empty, or holds a null or a value that is not
    finite, are left out.  Repeated rows stay; an empty table gives no rows.
    """
    kept = finite_vectors(vectors, "vec_id")
    vec_id = kept.schema["vec_id"].dataType.simpleString()
    first = kept.select("embedding").head()
    size = len(first["embedding"]) if first else 0

    def count(batch: pa.RecordBatch) -> list[np.ndarray]:
        x = on_grid(matrix(batch["embedding"], size))
        return [np.full(1, len(x)), x.sum(axis=0)]

    (n,), sums = sum_in_tasks(kept, count, "long") if first else ([0], np.zeros(0, np.int64))
    n, sums = int(n), [int(s) for s in sums]
    centre = np.array([s // n for s in sums], np.int64)
    offset = np.array([s % n / n for s in sums])
    if first:
        variances, axes = principal_components(
            covariance_about(kept, "embedding", centre, grid=True))
        total = variances.sum()
        filled = variances[:components] > size * EPS * max(total, EPS)
        variances, axes = variances[:components], axes[:, :components]
    else:
        variances, axes, total, filled = np.zeros(0), np.zeros((0, 0)), 0.0, np.zeros(0, bool)
    weights = axes[:, filled] / np.sqrt(variances[filled])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = on_grid(matrix(batch["embedding"], size))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(np.full(len(x), n)), exact_deviations(x, n, sums),
                 pa.array(list((x - centre - offset) @ weights), pa.list_(pa.float64()))],
                names=["vec_id", "n", "deviation", "whitened"])

    share_package(vectors.sparkSession.sparkContext)
    rows = stored(kept.mapInArrow(project, f"vec_id {vec_id}, {WHITENED}"), "whitened")
    error = None
    if filled.any():
        measured = covariance_about(rows, "whitened", np.zeros(int(filled.sum())), grid=False)
        error = float(np.abs(measured - np.eye(len(measured))).max())
    explained = [float(v / total) if total > 0 else None for v in variances]
    shares = F.array(*[F.lit(v).cast("double") for v in explained]).cast("array<double>")
    numbers = F.array(*[F.lit(i + 1) for i in range(len(explained))]).cast("array<int>")
    return (rows.withColumn("component", F.explode(numbers))
            .select("vec_id", "component", "n", "deviation",
                    F.get("whitened", F.col("component") - 1).alias("whitened"),
                    F.get(shares, F.col("component") - 1).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
