"""Access to the input tables and to the shared working folder.

Input tables are Parquet files named ``<folder>/<table>.parquet``.  Jobs that
write (the page store, exports, streaming state) write under the folder the
cluster names in ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor can reach.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

HOURLY_VIEWS = "hourly_views"
DUMP_LINES = "dump_lines"
BLACKLIST = "blacklist"
PAGE_CATEGORIES = "page_categories"
LOAD_REQUESTS = "load_requests"
LOADED_HOURS = "loaded_hours"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one input table of a table folder, with its schema where one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``.

    When the session names none and runs on one machine, as in tests, a fresh
    folder is made and registered as the checkpoint folder, so later calls
    agree.  On a cluster a missing setting is an error, as executors would each
    write to a disk of their own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="pagetide-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/pagetide/{kind}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
