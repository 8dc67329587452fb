"""Hand-checkable cases for the semantics the jobs must keep."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagetide.functions import pct_variation, title_key
from pagetide.functions.numbers import strict_long
from pagetide.operators import (
    categories,
    deliveries,
    ranking,
    ranks_over_time,
    sketches,
    trends,
)
from pagetide.plans import inputs, trend_reports
from pagetide.schemas import DELIVERY
from pagetide.sources import dumps, requests

T0 = dt.datetime(2031, 3, 3, 0, 0)


def _ts(h, m=0):
    return T0.replace(hour=h, minute=m)


def test_hour_range_steps_until_the_end_is_reached_or_passed(spark):
    reqs = spark.createDataFrame(
        [(1, "2031-03-03 00:00:00", "2031-03-03 02:00:00"),
         (2, "2031-03-03 00:00:00", "2031-03-03 02:30:00"),
         (3, "2031-03-03 00:30:00", "2031-03-03 02:00:00"),
         (4, "2031-03-03 02:00:00", "2031-03-03 02:00:00"),
         (5, "2031-03-03 05:00:00", "2031-03-03 02:00:00"),
         (6, "2031-03-03T00:00:00", "2031-03-03 02:00:00"),
         (7, "2031-03-03 00:00:00", None),
         (8, "2031-03-03 00:59:60", "2031-03-03 02:00:00")],
        "request_id long, start_text string, end_text string")
    got = {}
    for r in requests.hour_range(reqs).collect():
        got.setdefault(r.request_id, []).append(r.hour_ts.hour)
    assert {k: sorted(v) for k, v in got.items()} == {
        1: [0, 1, 2], 2: [0, 1, 2, 3], 3: [0, 1, 2], 4: [2], 5: [5]}


def test_dump_lines_parse_positionally_with_quotes_kept(spark):
    # Invented dump lines covering each malformation the parser tolerates.
    lines = ["a First 9 0", 'a "Quoted" 8 0', 'a "Open_quote 7 0', "a Bad x 0", "a Short",
             "a Long 5 0 extra", "a Big 3000000000 0", "", "   "]
    df = spark.createDataFrame(
        [("pageviews-20310303-050000.gz", i + 1, s) for i, s in enumerate(lines)],
        "file_name string, line_no long, line string")
    rows = dumps.parse_dump_lines(df).orderBy("line_no").collect()
    assert [(r.page_title, r.count_views, r.total_response_size) for r in rows] == [
        ("First", 9, 0), ('"Quoted"', 8, 0), ('"Open_quote', 7, 0), ("Bad", None, 0),
        ("Short", None, None), ("Long", 5, 0), ("Big", 3000000000, 0)]
    assert {r.hour_ts for r in rows} == {dt.datetime(2031, 3, 3, 5)}
    reasons = {r.line_no: r.reason for r in dumps.quarantine_bad_lines(df).collect()}
    assert reasons == {4: "bad_count", 5: "too_few_fields", 6: "too_many_fields",
                       8: "blank", 9: "blank"}


def test_hour_from_file_name_is_null_for_other_names(spark):
    df = spark.createDataFrame([("pageviews-20310303-230000.gz",), ("notes.txt",)], "n string")
    got = [r.h for r in df.select(dumps.hour_from_file_name("n").alias("h")).collect()]
    assert got == [dt.datetime(2031, 3, 3, 23), None]


def _views(spark, rows):
    landed = dt.datetime(2031, 3, 3, 6)
    return spark.createDataFrame(
        [(h, d, t, c, 0, landed) for h, d, t, c in rows],
        "hour_ts timestamp_ntz, domain_code string, page_title string, count_views long, "
        "total_response_size long, landed_at timestamp_ntz")


def test_blacklist_then_rank_with_title_tie_break(spark):
    views = _views(spark, [(_ts(0), "fr", "Home", 99), (_ts(0), "fr", "B", 10),
                           (_ts(0), "fr", "A", 10), (_ts(0), "fr", "C", 3),
                           (_ts(0), "fr", "N", None), (_ts(0), "en", "Home", 7),
                           (_ts(1), "fr", "C", 1), (_ts(1), "fr", "C", 1)])
    bl = spark.createDataFrame([("fr", "Home"), ("fr", "Home"), ("de", None)],
                               "domain_code string, page_title string")
    rows = ranking.top_pages_per_hour(views, bl, n=2).collect()
    got = sorted((r.hour_ts.hour, r.domain_code, r.page_title, r.rank) for r in rows)
    assert got == [(0, "en", "Home", 1), (0, "fr", "A", 1), (0, "fr", "B", 2),
                   (1, "fr", "C", 1)]
    assert {r.hour for r in rows} == {"00", "01"}


def test_latest_delivery_replaces_the_earlier_one(spark):
    early, late = dt.datetime(2031, 3, 3, 2), dt.datetime(2031, 3, 9, 2)
    views = spark.createDataFrame(
        [(_ts(0), "fr", "Old", 50, 0, early), (_ts(0), "fr", "Kept", 5, 0, early),
         (_ts(0), "fr", "Kept", 6, 0, late)],
        "hour_ts timestamp_ntz, domain_code string, page_title string, count_views long, "
        "total_response_size long, landed_at timestamp_ntz")
    bl = spark.createDataFrame([], "domain_code string, page_title string")
    rows = ranking.top_pages_per_hour(views, bl).collect()
    assert [(r.page_title, r.count_views) for r in rows] == [("Kept", 6)]


def _daily(spark, rows):
    return spark.createDataFrame(
        [("fr", p, dt.date(2031, 3, d), v) for p, d, v in rows],
        "domain_code string, page_title string, view_date date, views long")


SPREAD_ROWS = [("A", 1, 100), ("A", 2, 150), ("A", 3, 5), ("A", 5, 20), ("B", 1, 0),
               ("B", 2, 40), ("C", 1, 16), ("C", 2, 17), ("D", 1, 16), ("D", 2, 15),
               ("E", 1, 7)]


def test_spread_and_variation_follow_the_surviving_previous_day(spark):
    daily = _daily(spark, SPREAD_ROWS)
    spread = {r.page_title: r.spread for r in
              trends.page_view_spread(daily, trends.PAGE).collect()}
    assert spread == {"A": 145, "B": 40, "C": 1, "D": 1, "E": 0}

    def var(min_views):
        out = trends.with_variation(daily, trends.PAGE, "view_date", "prev_date", min_views)
        return {(r.page_title, r.view_date.day): r.variation for r in out.collect()}

    v0 = var(0)
    assert v0[("A", 1)] == 0.0 and v0[("A", 2)] == 50.0 and v0[("A", 3)] == -96.7
    assert v0[("A", 5)] == 300.0 and v0[("B", 2)] is None and v0[("C", 2)] == 6.3
    assert v0[("D", 2)] == -6.3 and v0[("E", 1)] == 0.0
    v10 = var(10)
    assert ("A", 3) not in v10 and v10[("A", 5)] == -86.7
    assert ("B", 1) not in v10 and v10[("B", 2)] == 0.0 and ("E", 1) not in v10


def test_running_spreads_give_one_row_per_distinct_total(spark):
    out = trends.running_spreads(_daily(spark, SPREAD_ROWS))
    top = [(r.page_title, r.spread) for r in
           trends.top_n(out, [F.desc("spread"), F.asc("domain_code"), F.asc("page_title"),
                              F.desc("max_views")], 4).collect()]
    assert top == [("A", 145), ("A", 95), ("B", 40), ("A", 15)]


def test_percentage_change_rounds_true_halves_away_from_zero(spark):
    df = spark.createDataFrame([(401, 400), (399, 400), (3, 8), (1, 3), (2, None), (5, 0)],
                               "c long, p long")
    got = [r.v for r in df.select(pct_variation("c", "p").alias("v")).collect()]
    assert got == [0.3, -0.3, -62.5, -66.7, 0.0, None]


def test_title_key_deletes_colons_and_underscores_then_lowers(spark):
    df = spark.createDataFrame([("World_Cup",), ("world_cup",), ("Catégorie:World_Cup",),
                                ("World-Cup",)], "page_title string")
    keys = [r.k for r in df.select(title_key("page_title").alias("k")).collect()]
    assert keys == ["worldcup", "worldcup", "catégorieworldcup", "world-cup"]


def test_a_number_followed_by_a_line_end_is_no_number(spark):
    df = spark.createDataFrame([("7\r",), ("7\n",), ("+7",)], "n string")
    assert [r.v for r in df.select(strict_long("n").alias("v")).collect()] == [None, None, 7]


def test_delivery_audit_rounds_early_arrivals_down(spark):
    due = dt.datetime(2031, 3, 3, 1)
    half = dt.timedelta(milliseconds=500)
    rows = [(_ts(0), "fr", "A", 1, 0, due - half), (_ts(1), "fr", "A", 1, 0, _ts(4, 10)),
            (_ts(1), "fr", "A", 1, 0, _ts(4, 10)), (_ts(1), "fr", "B", 1, 0, _ts(5, 0))]
    out = {r.hour_ts.hour: r for r in deliveries.delivery_audit(
        spark.createDataFrame(rows, DELIVERY)).collect()}
    assert out[0].delay_minutes == -1 and not out[0].late and out[0].deliveries == 1
    assert out[1].delay_minutes == 130 and out[1].deliveries == 2 and out[1].current_rows == 1


def test_a_day_with_untitled_rows_only_has_no_pages(spark):
    views = _views(spark, [(_ts(0), "fr", None, 5), (_ts(0), "en", "A", 5)])
    got = {r.domain_code: r.pages for r in
           sketches.approx_distinct_pages_per_domain_day(views).collect()}
    assert got == {"fr": 0, "en": 1}


def _stored(spark, rows):
    """Store rows from (hour, page, rank, views) of one domain."""
    return spark.createDataFrame(
        [(T0 + dt.timedelta(hours=h), "fr", p, v, 0, r) for h, p, r, v in rows],
        "hour_ts timestamp_ntz, domain_code string, page_title string, count_views long, "
        "total_response_size long, rank int")


RANKS = [(0, "A", 1, 9), (0, "B", 2, 5), (1, "B", 1, 8), (1, "C", 2, 2), (3, "A", 1, 4)]


def test_rank_changes_streaks_and_first_hours(spark):
    store = _stored(spark, RANKS)
    changes = {(r.hour_ts.hour, r.page_title): (r.rank, r.prev_rank, r.change)
               for r in ranks_over_time.hourly_rank_changes(store).collect()}
    assert changes == {(0, "A"): (1, None, None), (0, "B"): (2, None, None),
                       (1, "A"): (None, 1, None),
                       (1, "B"): (1, 2, 1), (1, "C"): (2, None, None), (3, "A"): (1, None, None)}
    streaks = sorted((r.page_title, r.start_hour.hour, r.hours, r.views, r.best_rank)
                     for r in ranks_over_time.top_rank_streaks(store).collect())
    assert streaks == [("A", 0, 1, 9, 1), ("A", 3, 1, 4, 1), ("B", 0, 2, 13, 1), ("C", 1, 1, 2, 2)]
    first = sorted((r.page_title, r.first_hour.hour, r.first_rank, r.first_views)
                   for r in ranks_over_time.first_seen_in_store(store).collect())
    assert first == [("A", 0, 1, 9), ("B", 0, 2, 5), ("C", 1, 2, 2)]
    day = ranks_over_time.rank_volatility(store).first()
    assert (day.compared_hours, day.avg_entered, day.avg_moved) == (1, 1.0, 1.0)


def test_category_ranks_share_places(spark):
    store = _stored(spark, RANKS).withColumn("view_date", F.to_date("hour_ts"))
    members = spark.createDataFrame(
        [("fr", "A", "Ports"), ("fr", "B", "Towns"), ("fr", "C", "Towns"), ("fr", "B", "Ports")],
        "domain_code string, page_title string, category string")
    top = {r.category: (r.views, r["rank"]) for r in
           categories.top_categories_per_day(store, members).collect()}
    assert top == {"Ports": (26, 1), "Towns": (15, 2)}
    shares = {r.category: round(r.share, 3) for r in
              categories.category_shares(store, members.where("page_title <> 'A'")).collect()}
    assert shares == {"Towns": 0.536, "Ports": 0.464, None: 0.464}


def test_subject_trend_has_two_orders(spark, odd):
    def key(r, by):
        change = (r.variation is None, -(r.variation or 0)) if by == "variation" else ()
        return (*change, r.title_key, r.view_date) if change else (r.view_date, r.title_key)

    found = {by: trend_reports.subject_trend(spark, odd, by=by).collect()
             for by in ("variation", "view_date")}
    for by, rows in found.items():
        assert len(rows) > 5 and rows == sorted(rows, key=lambda r: key(r, by))
    assert found["variation"] != found["view_date"]
    with pytest.raises(ValueError):
        trend_reports.subject_trend(spark, odd, by="title")


def test_true_swings_lie_within_their_bounds(spark, sf001):
    """The true totals come from all dump rows, not only the top 25."""
    views = ranking.drop_blacklisted(deliveries.current_rows(inputs.views(spark, sf001)),
                                     inputs.blacklist(spark, sf001))
    usual = (views.groupBy("hour_ts", "domain_code", "page_title").agg(F.count("*").alias("n"))
             .groupBy("domain_code", "page_title").agg(F.max("n").alias("n")).where("n = 1"))
    days = views.select(F.to_date("hour_ts").alias("view_date")).distinct().count()
    true = (views.groupBy("domain_code", "page_title", F.to_date("hour_ts").alias("d"))
            .agg(F.sum(F.coalesce("count_views", F.lit(0))).alias("views"))
            .groupBy("domain_code", "page_title")
            .agg(F.max("views").alias("best"),
                 F.when(F.count("*") < days, 0).otherwise(F.min("views")).alias("worst"))
            .join(usual, ["domain_code", "page_title"]))
    found = trend_reports.swing_bounds(spark, sf001).join(true, ["domain_code", "page_title"])
    rows = found.selectExpr("best - worst as swing", "spread_low", "spread_high").collect()
    assert len(rows) > 100
    assert all(r.spread_low <= r.swing <= r.spread_high for r in rows)
    assert any(r.spread_low > 0 for r in rows)


def test_quarantine_has_every_line_that_has_a_reason(spark):
    # Made-up lines, most of them bad on purpose.
    texts = ["en A 1 2", "en A 1 2\n", "en A 1 2 ", " A 1 2", "en  1 2", "en A +1 -2", "en A 1",
             "en A x 2", "en A 1 x", f"en A {'9' * 18} 0", f"en A {'9' * 19} 0", "en A 1 ٣",
             "en A\nB 1 2", "", "  ", None]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)],
                                  "file_name string, line_no long, line string")
    reasons = lines.select("line_no", dumps.bad_line_reason(F.col("line")).alias("reason"))
    expected = {tuple(r) for r in reasons.where("reason is not null").collect()}
    got = dumps.quarantine_bad_lines(lines).select("line_no", "reason").collect()
    assert len(got) == len(expected) > 8 and {tuple(r) for r in got} == expected
