"""Streams read the files of a batch no more often than they must, and of their
tables only the days that the batch touches."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest

from pagetide.schemas import BLACKLIST, DELIVERY
from pagetide.streaming import page_changes, streams


def counted_batch(spark, rows):
    """A batch, and the number of its rows read so far."""
    read = spark.sparkContext.accumulator(0)

    def count(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(count), DELIVERY), read


def spoil_day(path, day, *hour):
    """A file that no reader accepts, made up for the test."""
    folder = os.path.join(path, f"view_date={day}", *hour)
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "w") as file:
        file.write("not a Parquet file")


def delivery(day, title, views, landed=1, domain="fr"):
    hour = day and dt.datetime(2031, 3, day)
    return hour, domain, title, views, 0, dt.datetime(2031, 4, landed)


@pytest.fixture()
def after_batch(spark, monkeypatch, scratch_dir):
    """Runs a stream over one more batch.  Returns its rows, and how often each row
    of the batch was read."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    blacklist = spark.createDataFrame([("fr", "Hidden")], BLACKLIST)
    epochs = itertools.count()

    def run(stream, rows, *tables):
        batch, read = counted_batch(spark, rows)
        monkeypatch.setattr(streams, "_run", lambda session, source, checkpoint, fn:
                            fn(batch, next(epochs)))
        paths = [os.path.join(scratch_dir, t) for t in (*tables, "checkpoint")]
        found = stream(spark, landing, blacklist, *paths).collect()
        return found, read.value / len(rows)

    return run


def test_spike_alerts_read_a_batch_twice_and_only_days_near_it(after_batch, scratch_dir):
    def alerts_after(rows):
        found, reads = after_batch(streams.stream_spike_alerts, rows, "store", "daily", "alerts")
        assert reads == 2
        return {(r.view_date.day, r.page_title, r.views) for r in found}

    spoil_day(os.path.join(scratch_dir, "store"), "2030-01-01", "hour=00")
    spoil_day(os.path.join(scratch_dir, "daily"), "2030-01-01")
    quiet = [delivery(day, title, views) for title in ("A", None)
             for day, views in ((10, 10), (11, 12), (12, 11))]
    odd = [delivery(None, "A", 900), delivery(11, "B", None), delivery(12, "Hidden", 900)]
    high = [delivery(13, "A", 90), delivery(13, None, 80), delivery(13, None, 80)]
    assert alerts_after(quiet + odd + high) == {(13, "A", 90), (13, None, 80)}
    # A correction of the day takes one alert back, one without pages the other.
    correction = [delivery(13, "A", 11, landed=2), delivery(13, None, 80, landed=2)]
    assert alerts_after(correction) == {(13, None, 80)}
    assert alerts_after([delivery(13, "Hidden", 5, landed=3)]) == set()


def test_first_hours_read_a_batch_twice_and_the_store_for_pages_that_left(
        after_batch, scratch_dir, spark):
    def first_after(rows):
        found, reads = after_batch(streams.stream_first_seen_in_store, rows, "store", "first", "log")
        assert reads == 2
        return {(r.page_title, r.first_hour.day, r.first_rank, r.first_views) for r in found}

    spoil_day(os.path.join(scratch_dir, "store"), "2030-01-01", "hour=00")
    assert first_after([delivery(10, "A", 5), delivery(10, None, None), delivery(10, None, None),
                        delivery(None, "B", 9)]) == {("A", 10, 1, 5), (None, 10, 2, None)}
    assert first_after([delivery(11, "A", 7), delivery(11, None, 8), delivery(12, "C", 1)]) == {
        ("A", 10, 1, 5), (None, 10, 2, None), ("C", 12, 1, 1)}
    # Two pages leave their first hour: both are found in the next one.
    assert first_after([delivery(10, "C", 3, landed=2)]) == {
        ("A", 11, 2, 7), (None, 11, 1, 8), ("C", 10, 1, 3)}
    # One leaves the store, one moves to a later hour of the same batch.
    assert first_after([delivery(11, "D", 4, landed=3), delivery(13, "A", 6)]) == {
        ("A", 13, 1, 6), ("C", 10, 1, 3), ("D", 11, 1, 4)}
    logged = spark.read.parquet(os.path.join(scratch_dir, "log")).collect()
    assert sorted(str(r.page_title) for r in logged) == ["A", "C", "D", "None"]


def test_a_page_without_domain_and_title_keeps_its_first_hour(after_batch):
    for day in 10, 11:
        found, _ = after_batch(streams.stream_first_seen_in_store,
                               [delivery(day, None, 5, domain=None)], "store", "first", "log")
    assert [(r.domain_code, r.page_title, r.first_hour.day) for r in found] == [(None, None, 10)]


def test_page_changes_read_a_batch_twice_and_only_its_days(spark, scratch_dir):
    versions, changes = (os.path.join(scratch_dir, n) for n in ("versions", "changes"))
    spoil_day(versions, "2030-01-01", "batch=0")
    blacklist = spark.createDataFrame([("fr", "Hidden")], BLACKLIST)
    first = [delivery(10, "A", 5), delivery(10, None, 3), delivery(10, None, 3),
             delivery(None, "B", 9), delivery(11, "C", None)]
    # The first day is corrected twice, with an empty batch in between.
    later = [delivery(10, "A", 7, landed=2)], [], [delivery(10, "A", 8, landed=3)]
    for epoch, rows in enumerate([first, *later]):
        batch, read = counted_batch(spark, rows)
        page_changes.record_changes(batch, blacklist, versions, changes, epoch)
        assert read.value == 2 * len(rows)
    assert {(r.view_date.day, r.page_title, r.views)
            for r in page_changes.daily_totals(spark, changes).collect()} == {
        (10, "A", 8), (11, "C", 0)}
