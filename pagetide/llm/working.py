"""Helpers shared by the operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide import tables

#: Longer keys are rare and their values are worked out each time.
MAX_REMEMBERED_CHARS = 64


@cache
def _package_archive() -> str:
    """This package as a zip file in a new folder on the driver."""
    package = Path(tables.__file__).parent
    return shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="pagetide-"), "pagetide"),
                               "zip", package.parent, package.name)


@cache
def share_package(context: SparkContext) -> None:
    """Hand this package to the executors, which need not have it installed.

    Every operator that runs Python in its tasks calls this first.
    """
    context.addPyFile(_package_archive())


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so costly columns are computed once and a lost executor
    costs a reread instead of a recomputation.
    """
    path = tables.fresh_path(df.sparkSession, kind)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_texts(docs: DataFrame, start: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The documents whose text passes a test, with all their columns.

    Each task calls ``start`` once to build the test and filters its own rows,
    so no text is shuffled.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = start()
        for batch in batches:
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch["text"]], pa.bool_()))

    share_package(docs.sparkSession.sparkContext)
    return docs.mapInArrow(keep, docs.schema)


class Memo(dict):
    """Results by word, for a bounded number of words.

    When ``capacity`` is reached, the entries become the older generation, and
    those used again move back: frequent words stay, rare ones go.
    """

    def __init__(self, compute, capacity: int = 200_000):
        super().__init__()
        self.compute, self.capacity = compute, capacity
        self.older: dict = {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.capacity:
            self.older = self.copy()
            self.clear()
        if len(word) <= MAX_REMEMBERED_CHARS:
            self[word] = value
        return value
