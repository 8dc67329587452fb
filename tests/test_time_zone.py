"""Calendar stamps do not move with the session time zone."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pagetide.functions import calendar as cal
from pagetide.functions.titles import row_key
from pagetide.operators import deliveries, ranks_over_time
from pagetide.schemas import BLACKLIST, DELIVERY


def test_daylight_saving_gap_hour_keeps_its_stamp(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2031-03-09 does not exist in New York (clocks jump to 03:00).
        df = spark.createDataFrame([(dt.datetime(2031, 3, 9, 2, 30), "en", "Page")],
                                   "t timestamp_ntz, d string, p string")
        row = df.select(*[v.alias(k) for k, v in cal.calendar_columns("t").items()],
                        row_key("d", "p", "t").alias("key"),
                        cal.hour_floor("t").alias("h")).first()
        assert (row.year, row.month, row.day, row.hour) == ("2031", "03", "09", "02")
        assert row.key.endswith("2031030902")
        assert row.h == dt.datetime(2031, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streaks_and_delays_do_not_break_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = [dt.datetime(2031, 3, 9, h) for h in range(6)]
        rows = [(h, "fr", "A", 1, 0, 1) for h in hours]
        store = spark.createDataFrame(rows, "hour_ts timestamp_ntz, domain_code string, "
                                      "page_title string, count_views long, "
                                      "total_response_size long, rank int")
        assert [r.hours for r in ranks_over_time.top_rank_streaks(store).collect()] == [6]
        views = spark.createDataFrame([(hours[1], "fr", "A", 1, 0, dt.datetime(2031, 3, 9, 3, 10))],
                                      DELIVERY)
        assert deliveries.delivery_audit(views).first().delay_minutes == 70
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
