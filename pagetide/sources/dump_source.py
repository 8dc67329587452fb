"""Read hourly dump files straight from where they are published.

``DumpSource`` is a Spark data source, for batches and for streams::

    spark.dataSource.register(DumpSource)
    (spark.read.format("pageview_dumps")
     .option("hours", "2031-03-31 00:00:00+24")
     .load("https://dumps.example.org/pageviews"))

Each hour is a partition of its own, so a file is read by the task that parses it
and never stored in between.  A file starts with a row numbered 0 without a line,
which tells an empty file from a missing one.  A missing file gives no rows; a
broken or incomplete one is an error, so no part of it is taken for the whole.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

# Readers run in Python processes that need not have this package installed:
# ship this module's classes and functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "pageview_dumps"
LINES = "hour_ts timestamp_ntz, file_name string, line_no long, line string"
BATCH_LINES = 50_000
TIMEOUT = 300.0
HOUR = dt.timedelta(hours=1)


def open_uri(uri: str, timeout: float = TIMEOUT, method: str = "GET"):
    """An open response for ``file:``, ``http:`` and ``https:`` addresses; None
    when there is no such file."""
    try:
        return urllib.request.urlopen(urllib.request.Request(uri, method=method), timeout=timeout)
    except urllib.error.HTTPError as err:
        if err.code in (404, 410):
            return None
        raise
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason):
            return None
        raise


def read_dump(uri: str, name: str, hour: dt.datetime | None,
              timeout: float = TIMEOUT) -> Iterator[pa.RecordBatch]:
    """The lines of one gzip file, in batches of bounded size."""
    source = open_uri(uri, timeout)
    if source is None:
        return
    with source, io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20) as text:
        lines: list[str | None] = [None]
        first = 0
        while lines:
            n = len(lines)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(hour, pa.timestamp("us")), n), pa.repeat(name, n),
                 pa.array(range(first, first + n), pa.int64()), pa.array(lines, pa.string())],
                names=["hour_ts", "file_name", "line_no", "line"])
            first += n
            lines = [line.removesuffix(b"\n").decode(errors="replace")
                     for line in islice(text, BATCH_LINES)]


def file_name(hour: dt.datetime) -> str:
    return f"pageviews-{hour:%Y%m%d-%H}0000.gz"


def file_uri(base: str, hour: dt.datetime) -> str:
    return f"{base.rstrip('/')}/{hour:%Y/%Y-%m}/{file_name(hour)}"


def parse_hours(text: str) -> list[tuple[dt.datetime, int]]:
    """Runs of hours written as ``first hour+number``, separated by commas."""
    runs = (run.rsplit("+", 1) for run in text.split(",") if run)
    return [(dt.datetime.fromisoformat(start), int(n)) for start, n in runs]


class DumpHour(InputPartition):
    """The file of one hour."""

    def __init__(self, hour: dt.datetime):
        super().__init__(None)
        self.hour = hour


class _Reader:
    def __init__(self, base: str, timeout: float):
        self.base, self.timeout = base, timeout

    def read(self, partition: DumpHour) -> Iterator[pa.RecordBatch]:
        return read_dump(file_uri(self.base, partition.hour), file_name(partition.hour),
                         partition.hour, self.timeout)


class DumpReader(_Reader, DataSourceReader):
    """Reads the files of given runs of hours."""

    def __init__(self, base: str, timeout: float, runs: list[tuple[dt.datetime, int]]):
        super().__init__(base, timeout)
        self.runs = runs

    def partitions(self) -> list[DumpHour]:
        return [DumpHour(start + i * HOUR) for start, n in self.runs for i in range(n)]


class DumpStreamReader(_Reader, DataSourceStreamReader):
    """Reads hours in order, up to the newest one that is published.

    An offset is the first hour not read yet.  Hours that are missing when the
    stream passes them give no rows; a load of pending hours fetches them later.
    """

    def __init__(self, base: str, timeout: float, start: dt.datetime, end: dt.datetime | None):
        super().__init__(base, timeout)
        self.start, self.end, self.unread = start, end, start

    def initialOffset(self) -> dict:
        return {"hour": self.start.isoformat()}

    def latestOffset(self) -> dict:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        hour = self.end or now.replace(minute=0, second=0, microsecond=0)
        while hour >= self.unread:
            found = open_uri(file_uri(self.base, hour), self.timeout, "HEAD")
            if found is not None:
                found.close()
                # Published hours stay published: look no further back next time.
                self.unread = hour + HOUR
                break
            hour -= HOUR
        return {"hour": self.unread.isoformat()}

    def partitions(self, start: dict, end: dict) -> list[DumpHour]:
        first, last = (dt.datetime.fromisoformat(o["hour"]) for o in (start, end))
        return [DumpHour(first + i * HOUR) for i in range((last - first) // HOUR)]


class DumpSource(DataSource):
    """Options: ``path`` is the address above the folders of the years.  Batches
    need ``hours``; streams need ``from``, and may end with the hour ``to``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return LINES

    def _common(self) -> tuple[str, float]:
        return self.options["path"], float(self.options.get("timeout", TIMEOUT))

    def reader(self, schema) -> DumpReader:
        return DumpReader(*self._common(), parse_hours(self.options["hours"]))

    def streamReader(self, schema) -> DumpStreamReader:
        end = self.options.get("to")
        return DumpStreamReader(*self._common(), dt.datetime.fromisoformat(self.options["from"]),
                                dt.datetime.fromisoformat(end) if end else None)


def scan_source(spark: SparkSession, base: str, runs: list[tuple[dt.datetime, int]]) -> DataFrame:
    """Lines of the dump files of runs of hours, read from their source."""
    spark.dataSource.register(DumpSource)
    hours = ",".join(f"{start.isoformat(sep=' ')}+{n}" for start, n in runs)
    return spark.read.format(FORMAT).option("hours", hours).load(base)


def scan_files(files: DataFrame) -> DataFrame:
    """Lines of listed dump files: ``hour_ts, file_name, uri``.

    The list stays distributed, and each file is read by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from read_dump(row["uri"], row["file_name"], row["hour_ts"])

    return files.select("hour_ts", "file_name", "uri").mapInArrow(read, LINES)
