"""Fetch remote hourly dump files to storage the cluster can scan.

The manifest (one row per hour: hour_ts, file_name, uri) is spread over
tasks and each task copies its files, so downloads run in parallel across
executors instead of one by one on the driver.  A copy goes to a hidden
temporary name and is renamed when complete, so a retried or killed task
never leaves a partial file under the final name; a file already present
is not fetched again.
"""

from __future__ import annotations

import os
import shutil
import sys
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal

# The copy function runs in executors, which need not have this package
# installed: ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_STATUS = "hour_ts timestamp_ntz, file_name string, uri string, path string, " \
               "status string, bytes long, error string"


def mounted_folder(path: str) -> str:
    """The mounted folder behind a path; other storage is not written to."""
    path = path.removeprefix("file://")
    if "://" in path or path.startswith("file:"):
        raise ValueError(f"dump files can only be fetched to a mounted folder, not {path}")
    return path.rstrip("/")


def _copy_one(uri: str, dest: str, timeout: float) -> tuple[str, int, str | None]:
    if os.path.exists(dest):
        return "present", os.path.getsize(dest), None
    os.makedirs(os.path.dirname(dest), exist_ok=True)
    tmp = os.path.join(os.path.dirname(dest), f".{os.path.basename(dest)}.{uuid.uuid4().hex}")
    try:
        with urllib.request.urlopen(uri, timeout=timeout) as src, open(tmp, "wb") as out:
            shutil.copyfileobj(src, out, length=1 << 20)
            expected = src.headers.get("Content-Length")
        if expected is not None and int(expected) != os.path.getsize(tmp):
            return "failed", 0, f"{os.path.getsize(tmp)} of {expected} bytes arrived"
        os.replace(tmp, dest)
        return "fetched", os.path.getsize(dest), None
    except FileNotFoundError as err:
        return "missing", 0, str(err)
    except OSError as err:
        text = str(err)
        return ("missing" if "404" in text or "No such file" in text else "failed"), 0, text
    finally:
        if os.path.exists(tmp):
            os.remove(tmp)


def fetch_dumps(manifest: DataFrame, landing_dir: str, tasks: int = 32,
                timeout: float = 300.0) -> DataFrame:
    """Copy every manifest file to ``landing_dir/yyyy/yyyy-MM/<file_name>``.

    ``tasks`` caps the number of concurrent downloads (politeness towards
    the source).  Returns one status row per hour: fetched, present,
    missing or failed.  Runs when the result is acted on.
    """
    root = mounted_folder(landing_dir)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for hour, name, uri, sub in zip(pdf["hour_ts"], pdf["file_name"], pdf["uri"],
                                             pdf["sub"]):
                dest = f"{root}/{sub}/{name}"
                status, size, error = _copy_one(uri, dest, timeout)
                rows.append((hour, name, uri, dest, status, size, error))
            yield pd.DataFrame(rows, columns=["hour_ts", "file_name", "uri", "path", "status",
                                              "bytes", "error"])

    files = (manifest.select("hour_ts", "file_name", "uri").distinct()
             .withColumn("sub", F.concat(cal.year_text("hour_ts"), F.lit("/"),
                                         cal.year_text("hour_ts"), F.lit("-"),
                                         cal.month_text("hour_ts"))))
    return files.repartition(tasks, "file_name").mapInPandas(copy, FETCH_STATUS)
