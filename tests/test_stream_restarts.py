"""Streams keep their tables exact when a later file replaces an hour, and when a
run stops between the writes of a batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pagetide.schemas import BLACKLIST, DELIVERY
from pagetide.sources import store
from pagetide.streaming import streams

HOUR = dt.datetime(2031, 3, 3, 5)


class Stopped(Exception):
    """Stands for a run that is stopped in mid-batch."""


@pytest.fixture()
def paths(scratch_dir):
    names = ["landing", "store", "table", "log", "checkpoint"]
    return {n: os.path.join(scratch_dir, n) for n in names}


def _land(spark, paths, pages, day):
    """One delivery file of the hour, as it lands."""
    rows = [(HOUR, "fr", page, 5, 0, dt.datetime(2031, 3, day)) for page in pages]
    spark.createDataFrame(rows, DELIVERY).coalesce(1).write.mode("append").parquet(paths["landing"])


def _blacklist(spark):
    return spark.createDataFrame([("fr", "Hidden")], BLACKLIST)


def _first_seen(spark, paths):
    return streams.stream_first_seen_in_store(
        spark, paths["landing"], _blacklist(spark), paths["store"], paths["table"], paths["log"],
        paths["checkpoint"])


def test_a_delivery_with_excluded_rows_only_empties_its_hour(spark, paths):
    def run():
        return streams.stream_hourly_ingest(spark, paths["landing"], _blacklist(spark),
                                            paths["store"], paths["checkpoint"])

    _land(spark, paths, ["A"], 4)
    assert [r.page_title for r in run().collect()] == ["A"]
    _land(spark, paths, ["Hidden"], 5)
    assert run().count() == 0


def test_a_replaced_page_leaves_the_table_of_first_hours(spark, paths):
    _land(spark, paths, ["A"], 4)
    _first_seen(spark, paths)
    _land(spark, paths, ["B"], 5)
    assert [r.page_title for r in _first_seen(spark, paths).collect()] == ["B"]
    assert sorted(r.page_title for r in spark.read.parquet(paths["log"]).collect()) == ["A", "B"]


def test_first_hours_are_right_after_a_stop_between_the_writes(spark, paths, monkeypatch):
    _land(spark, paths, ["A"], 4)
    _first_seen(spark, paths)
    _land(spark, paths, ["B"], 5)

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(streams, "update_first_seen", stop)
        with pytest.raises(Exception, match="Stopped"):
            _first_seen(spark, paths)
    assert [r.page_title for r in store.scan_store(spark, paths["store"]).collect()] == ["B"]
    assert [r.page_title for r in _first_seen(spark, paths).collect()] == ["B"]
    assert sorted(r.page_title for r in spark.read.parquet(paths["log"]).collect()) == ["A", "B"]


def test_a_batch_run_again_counts_no_delivery_twice(spark, paths, monkeypatch):
    def run():
        return streams.stream_delivery_audit(spark, paths["landing"], paths["log"],
                                             paths["checkpoint"]).first()

    _land(spark, paths, ["A"], 4)
    assert run().deliveries == 1
    _land(spark, paths, ["A", "B"], 5)
    written = streams._run

    def written_then_stopped(session, source, checkpoint, batch_fn):
        def fn(batch, epoch):
            batch_fn(batch, epoch)
            raise Stopped

        written(session, source, checkpoint, fn)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "_run", written_then_stopped)
        with pytest.raises(Exception, match="Stopped"):
            run()
    audit = run()
    assert (audit.deliveries, audit.current_rows) == (2, 2)
