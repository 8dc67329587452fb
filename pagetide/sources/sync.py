"""Copy dump files that are new or corrected, and leave all others alone.

The log has one entry per look at a file that found something new: its length,
time of change and checksum.  While length and time stay the same, a file is not
read.  If they change, it is copied under a hidden name and unpacked to the end,
which proves it complete; only other content than before replaces the copy.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import shutil
import sys
import uuid
from collections.abc import Iterator
from email.utils import parsedate_to_datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pagetide.functions import calendar as cal
from pagetide.sources.dump_source import TIMEOUT, open_uri
from pagetide.sources.fetch import mounted_folder
from pagetide.sources.store import is_missing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE = ["length", "modified", "checksum"]
FOUND = ("hour_ts timestamp_ntz, file_name string, uri string, status string, length long, "
         "modified timestamp_ntz, checksum string, error string")
LOG = ("hour_ts timestamp_ntz, file_name string, status string, length long, "
       "modified timestamp_ntz, checksum string, logged_at timestamp")


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All entries of the log; none when there is no log yet."""
    try:
        return spark.read.schema(LOG).parquet(log_path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], LOG)
        raise


def append_log(found: DataFrame, log_path: str) -> None:
    """Record the files that were copied, or whose time changed but not their content."""
    (found.where(F.col("status").isin("copied", "touched"))
     .select("hour_ts", "file_name", "status", *STATE, F.current_timestamp().alias("logged_at"))
     .write.mode("append").parquet(log_path))


def _content_checksum(path: str) -> str:
    """Checksum of the unpacked text; packing alone may differ between copies."""
    digest = hashlib.sha256()
    with gzip.open(path) as text:
        while part := text.read(1 << 20):
            digest.update(part)
    return digest.hexdigest()


def copy_if_changed(uri: str, dest: str, known: tuple, timeout: float = TIMEOUT) -> tuple:
    """Look at one file: ``status, length, modified, checksum, error``.

    ``known`` is its last logged state.  The status is ``copied``, ``touched``
    (same content, other time), ``unchanged``, ``missing`` or ``failed``.
    """
    tmp = os.path.join(os.path.dirname(dest), f".{os.path.basename(dest)}.{uuid.uuid4().hex}")
    try:
        source = open_uri(uri, timeout)
        if source is None:
            return "missing", None, None, None, None
        with source:
            length, modified = (source.headers.get(h) for h in ("Content-Length", "Last-Modified"))
            length = int(length) if length else None
            modified = parsedate_to_datetime(modified).replace(tzinfo=None) if modified else None
            if None not in (length, modified) and (length, modified) == known[:2] \
                    and os.path.exists(dest):
                return "unchanged", *known, None
            os.makedirs(os.path.dirname(dest), exist_ok=True)
            with open(tmp, "wb") as out:
                shutil.copyfileobj(source, out, length=1 << 20)
        if length is not None and length != os.path.getsize(tmp):
            return "failed", None, None, None, f"{os.path.getsize(tmp)} of {length} bytes arrived"
        checksum = _content_checksum(tmp)
        if checksum == known[2] and os.path.exists(dest):
            return "touched", length, modified, checksum, None
        os.replace(tmp, dest)
        return "copied", length, modified, checksum, None
    except (OSError, EOFError, ValueError, gzip.zlib.error) as err:
        return "failed", None, None, None, str(err)
    finally:
        if os.path.exists(tmp):
            os.remove(tmp)


def copy_changed_files(manifest: DataFrame, landing: str, log: DataFrame,
                       tasks: int = 32) -> DataFrame:
    """Bring the copies under ``landing`` up to date: one status row per file.

    ``manifest`` has ``hour_ts, file_name, uri``; ``uri`` in the result is that
    of the copy.  At most ``tasks`` files are copied at a time.
    """
    root = mounted_folder(landing)

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            rows = []
            for f in files.itertuples():
                dest = f"{root}/{f.sub}/{f.file_name}"
                known = tuple(None if pd.isna(v) else v for v in (f.length, f.modified, f.checksum))
                rows.append((f.hour_ts, f.file_name, "file://" + dest,
                             *copy_if_changed(f.uri, dest, known)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    last = log.groupBy("file_name").agg(F.max_by(F.struct(*STATE), "logged_at").alias("last"))
    sub = F.concat_ws("/", cal.year_text("hour_ts"),
                      F.concat_ws("-", cal.year_text("hour_ts"), cal.month_text("hour_ts")))
    files = (manifest.select("hour_ts", "file_name", "uri", sub.alias("sub")).distinct()
             .join(last, "file_name", "left")
             .select("hour_ts", "file_name", "uri", "sub", *[f"last.{c}" for c in STATE]))
    return files.repartition(tasks, "file_name").mapInPandas(look, FOUND)
