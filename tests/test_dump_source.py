"""Reading dump files from their source, and following its corrections.

The dump files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random

import pytest
from pyspark.sql import functions as F
from pagetide.schemas import BLACKLIST
from pagetide.sources import dump_source, requests, store

HOUR = dt.datetime(2031, 3, 3)
REQUESTS = "request_id long, start_text string, end_text string"
NO_HOURS = "year string, month string, day string, hour string"


def publish(root: str, hour: int, text: str, changed: int = 0) -> str:
    when = HOUR + dt.timedelta(hours=hour)
    path = f"{root}/{when:%Y/%Y-%m}/{dump_source.file_name(when)}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write(text)
    os.utime(path, (1_900_000_000 + changed,) * 2)
    return path


@pytest.fixture()
def remote(scratch_dir) -> str:
    root = os.path.join(scratch_dir, "remote")
    publish(root, 0, "fr A 5 0\nfr B x 0\n\n 9 9\nfr Bad\n")
    publish(root, 1, "fr C 7 0\nfr C 7 0\nde " + "D" * 300 + " 1 1")
    publish(root, 3, "")
    publish(root, 4, "fr Unwanted 3 3\n")
    return root


def stored(spark, path):
    return sorted((r.hour, r.domain_code or "", r.page_title or "", r.count_views)
                  for r in store.scan_store(spark, path).collect())


def test_an_incomplete_file_stops_the_load(spark, remote, scratch_dir):
    path = publish(remote, 0, "fr A 5 0\n" * 1000)
    os.truncate(path, os.path.getsize(path) - 10)
    lines = dump_source.scan_source(spark, f"file://{remote}", [(HOUR, 2)])
    with pytest.raises(Exception, match="end-of-stream"):
        lines.collect()


def test_lines_stream_in_as_hours_are_published(spark, remote, scratch_dir):
    spark.dataSource.register(dump_source.DumpSource)
    out, checkpoint = (os.path.join(scratch_dir, p) for p in ("out", "checkpoint"))

    def run():
        lines = (spark.readStream.format(dump_source.FORMAT).option("from", "2031-03-03 00:00:00")
                 .option("to", "2031-03-03 06:00:00").load(f"file://{remote}"))
        query = (lines.where("line_no > 0").writeStream.option("checkpointLocation", checkpoint)
                 .format("parquet").start(out))
        query.processAllAvailable()
        query.stop()
        return sorted((r.hour_ts.hour, r.line_no) for r in spark.read.parquet(out).collect())

    first = run()
    assert first == [(0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (1, 1), (1, 2), (1, 3), (4, 1)]
    publish(remote, 6, "fr New 1 1\n")
    assert run() == [*first, (6, 1)]


def test_requested_hours_equal_the_hours_of_every_range(spark):
    pick = random.Random(4)

    def text(minutes: int) -> str:
        return (dt.datetime(2030, 12, 20) + dt.timedelta(minutes=minutes)).strftime(
            "%Y-%m-%d %H:%M:%S")

    starts = [pick.randrange(60_000) for _ in range(60)]
    rows = [(i, text(s), text(s + pick.randrange(-100, 3000))) for i, s in enumerate(starts)]
    rows += [(99, "2031-01-01", text(5)), (100, None, text(5)), (101, text(0), text(60 * 24 * 900))]
    few = spark.createDataFrame(rows[:-1], REQUESTS)
    for requested in (few, spark.createDataFrame(rows * 3, REQUESTS)):
        expected = {r.hour_ts for r in requests.hour_range(requested).collect()}
        found = [r.hour_ts for r in requests.requested_hours(requested).collect()]
        assert len(found) == len(set(found)) and set(found) == expected
    runs = requests.hour_runs(requests.hour_range(few))
    assert {s + dt.timedelta(hours=i) for s, n in runs for i in range(n)} == {
        r.hour_ts for r in requests.hour_range(few).collect()}
    assert len(runs) < 60


def test_equal_requests_become_hours_once(spark):
    """A range requested a thousand times leaves a single run before hours are listed."""
    many = spark.range(1000).select(F.col("id").alias("request_id"),
                                    F.lit("2031-03-01 00:00:00").alias("start_text"),
                                    F.lit("2031-03-20 00:00:00").alias("end_text"))
    assert requests.hour_runs(requests.requested_hours(many)) == [(dt.datetime(2031, 3, 1), 457)]
    bounds = requests._bounds(many).select(F.lit(1).alias("first"), F.lit(457).alias("last"))
    assert requests._merged_runs(bounds).count() == 1
