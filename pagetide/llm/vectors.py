"""Embeddings as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.working import share_package


def finite_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``embedding`` as doubles, without the rows whose
    embedding is null or empty or holds a null or a value that is not finite."""
    embedding = vectors["embedding"].cast("array<double>")
    finite = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return (vectors.select(*[vectors[c] for c in columns], embedding.alias("embedding"))
            .where(finite & (F.size(embedding) > 0)))


def matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """One row per vector; all must have ``size`` components."""
    if any(n != size for n in column.value_lengths().unique().to_pylist()):
        raise ValueError(f"every embedding must have {size} components, as the first one has")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def sum_in_tasks(vectors: DataFrame, tables: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
                 kind: str) -> list[np.ndarray]:
    """Sums over all vectors of the tables of numbers that a batch adds up to.

    Each task sends one number per cell, and Spark adds them up.  The driver
    receives the cells alone, so their number must not grow with the rows.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                found = list(tables(batch))
                totals = [a + b for a, b in zip(totals, found)] if totals else found
        for i, total in enumerate(totals):
            flat = total.ravel()
            shape = pa.array([list(total.shape)] * len(flat), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), i, np.int32)), shape,
                 pa.array(np.arange(len(flat))), pa.array(flat)],
                names=["part", "shape", "cell", "total"])

    share_package(vectors.sparkSession.sparkContext)
    rows = (vectors.mapInArrow(add_up, f"part int, shape array<int>, cell long, total {kind}")
            .groupBy("part", "shape", "cell").agg(F.sum("total").alias("total")).toPandas())
    sums = []
    for _, cells in rows.sort_values(["part", "cell"]).groupby("part"):
        sums.append(cells["total"].to_numpy().reshape(tuple(cells["shape"].iat[0])))
    return sums
