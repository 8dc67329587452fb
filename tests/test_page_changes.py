"""Daily views by differences, and their change from day to day, when batches are
corrected or run again."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pagetide.schemas import BLACKLIST, DELIVERY
from pagetide.streaming import page_changes


@pytest.fixture()
def paths(scratch_dir):
    return [os.path.join(scratch_dir, n) for n in ("versions", "changes", "reports", "checkpoint")]


def record(spark, paths, epoch, day, hour, pages):
    rows = [(dt.datetime(2031, 3, day, hour), "fr", title, views, 0, dt.datetime(2031, 4, 1, epoch))
            for title, views in pages.items()]
    page_changes.record_changes(spark.createDataFrame(rows, DELIVERY),
                                spark.createDataFrame([("fr", "Hidden")], BLACKLIST),
                                *paths[:2], epoch)


def totals(spark, paths):
    return {(r.view_date.day, r.page_title): r.views
            for r in page_changes.daily_totals(spark, paths[1]).collect()}


def variation(spark, paths):
    found = page_changes.stream_daily_variation(spark, *paths[1:], min_views=10)
    return {(r.view_date.day, r.page_title): (r.views, r.prev_date and r.prev_date.day, r.variation)
            for r in found.collect()}


def test_corrections_and_repeated_batches(spark, paths):
    record(spark, paths, 0, 3, 0, {"A": 10, "B": 0, None: 30})
    record(spark, paths, 1, 3, 1, {"A": 10})
    record(spark, paths, 2, 5, 0, {"A": 40, None: 15})
    assert totals(spark, paths) == {(3, "A"): 20, (3, "B"): 0, (3, None): 30, (5, "A"): 40,
                                    (5, None): 15}
    assert variation(spark, paths) == {
        (3, "A"): (20, None, 0.0), (5, "A"): (40, 3, 100.0), (3, None): (30, None, 0.0),
        (5, None): (15, 3, -50.0)}

    # The first hour is corrected, and its batch runs twice.
    for _ in range(2):
        record(spark, paths, 3, 3, 0, {"A": 22, "C": 11})
    assert totals(spark, paths) == {(3, "A"): 32, (3, "C"): 11, (5, "A"): 40, (5, None): 15}
    expected = {(3, "A"): (32, None, 0.0), (5, "A"): (40, 3, 25.0), (3, "C"): (11, None, 0.0),
                (5, None): (15, None, 0.0)}
    assert variation(spark, paths) == expected
    record(spark, paths, 3, 3, 0, {"A": 22, "C": 11})
    assert variation(spark, paths) == expected

    # A day in between appears, and another one falls below the least views.
    record(spark, paths, 4, 4, 0, {"A": 16})
    record(spark, paths, 5, 3, 1, {"Hidden": 9})
    record(spark, paths, 6, 3, 0, {"A": 9})
    assert totals(spark, paths) == {(3, "A"): 9, (4, "A"): 16, (5, "A"): 40, (5, None): 15}
    assert variation(spark, paths) == {
        (4, "A"): (16, None, 0.0), (5, "A"): (40, 4, 150.0), (5, None): (15, None, 0.0)}
