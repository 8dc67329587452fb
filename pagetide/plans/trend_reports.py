"""Analysis jobs over the page store: swings, spikes, subject trends, series.

Every job reports on store rows: those of a written store when ``store_path``
names one, otherwise rows built from the folder's dump rows and exclusion list
(see :func:`pagetide.plans.inputs.store_rows`).  Domain and period filters are
written after the store is derived;
Catalyst pushes them below the ranking (they touch only its partition keys)
and into the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.functions.titles import normalize_text, row_key, title_key
from pagetide.operators import bounds, ranks_over_time, trends
from pagetide.operators.ranking import hourly_page_ranks as rank_pages
from pagetide.operators.trends import PAGE
from pagetide.plans import inputs

_SPREAD = ["min_views", "max_views", "spread"]
_VARIATION = ["views", "prev_views", "variation", "abs_variation"]


def daily_page_views(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Daily stored views per domain and page, all domains."""
    return trends.daily_page_views(inputs.store_rows(spark, folder, store_path))


def _domain_daily(spark: SparkSession, folder: str, domain: str,
                  store_path: str | None) -> DataFrame:
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    return trends.daily_page_views(store)


def largest_view_swings(spark: SparkSession, folder: str, domain: str = "fr",
                        n: int = 10, store_path: str | None = None) -> DataFrame:
    """Pages on matching domains with the widest gap between their best and
    worst stored day."""
    spread = trends.page_view_spread(_domain_daily(spark, folder, domain, store_path), PAGE)
    return trends.top_n(spread, [F.desc("spread"), F.asc("domain_code"),
                                 F.asc("page_title")], n).select(*PAGE, *_SPREAD)


def swings_in_period(spark: SparkSession, folder: str, domain: str = "fr",
                     first_day: str = "2031-03-12", last_day: str = "2031-03-15",
                     n: int = 10, store_path: str | None = None) -> DataFrame:
    """Largest swings over the days of a known event, ``first_day`` to
    ``last_day`` inclusive."""
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    period = F.col("view_date").between(F.lit(first_day).cast("date"),
                                        F.lit(last_day).cast("date"))
    spread = trends.page_view_spread(trends.daily_page_views(store.where(period)), PAGE)
    return trends.top_n(spread, [F.desc("spread"), F.asc("domain_code"),
                                 F.asc("page_title")], n).select(*PAGE, *_SPREAD)


def swings_across_domains(spark: SparkSession, folder: str, domain: str = "fr",
                          n: int = 10, store_path: str | None = None) -> DataFrame:
    """Largest swings with matching domains summed per title before taking
    the best and worst day."""
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    daily = trends.totals(store, ["view_date", "page_title"])
    spread = trends.page_view_spread(daily, ["page_title"])
    return trends.top_n(spread, [F.desc("spread"), F.asc("page_title")], n).select(
        "page_title", *_SPREAD)


def running_spread_top(spark: SparkSession, folder: str, n: int = 10,
                       store_path: str | None = None) -> DataFrame:
    """Distinct running (min, max, spread) per page over its daily totals in
    ascending order, the ``n`` largest spreads; one page may fill several places."""
    spreads = trends.running_spreads(daily_page_views(spark, folder, store_path))
    order = [F.desc("spread"), F.asc("domain_code"), F.asc("page_title"), F.desc("max_views")]
    return trends.top_n(spreads, order, n).select(*PAGE, *_SPREAD)


def event_impacted_pages(spark: SparkSession, folder: str, domain: str = "fr", n: int = 10,
                         min_views: int = 0, store_path: str | None = None) -> DataFrame:
    """Page-days with the steepest rise over the page's previous surviving day."""
    daily = _domain_daily(spark, folder, domain, store_path)
    trend = trends.with_variation(daily, PAGE, "view_date", "prev_date", min_views)
    return trends.top_n(trend, trends.variation_order(PAGE, "view_date"), n).select(
        *PAGE, "view_date", "views", "prev_date", "prev_views", "variation", "abs_variation")


def daily_page_variation(spark: SparkSession, folder: str, domain: str = "fr",
                         min_views: int = 11, store_path: str | None = None) -> DataFrame:
    """Full day-over-day variation table of every stored page on matching domains."""
    daily = _domain_daily(spark, folder, domain, store_path)
    trend = trends.with_variation(daily, PAGE, "view_date", "prev_date", min_views)
    return trend.select(*PAGE, "view_date", "views", "prev_date", "prev_views",
                        "variation", "abs_variation")


def _bucket_variation(spark: SparkSession, folder: str, grain: str, bucket_name: str,
                      prev_name: str, domain: str, n: int, min_views: int,
                      store_path: str | None, days: int = 3) -> DataFrame:
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    series = trends.bucket_views(store, grain, PAGE, days).withColumnRenamed("bucket",
                                                                             bucket_name)
    trend = trends.with_variation(series, PAGE, bucket_name, prev_name, min_views)
    return trends.top_n(trend, trends.variation_order(PAGE, bucket_name), n).select(
        *PAGE, bucket_name, "views", prev_name, "prev_views", "variation", "abs_variation")


def weekly_variation(spark: SparkSession, folder: str, domain: str = "fr", n: int = 10,
                     min_views: int = 0, store_path: str | None = None) -> DataFrame:
    """Week-over-week change per page (weeks start on Monday), largest rises."""
    return _bucket_variation(spark, folder, "week", "week_start", "prev_week", domain, n,
                             min_views, store_path)


def hourly_variation(spark: SparkSession, folder: str, domain: str = "fr", n: int = 10,
                     min_views: int = 0, store_path: str | None = None) -> DataFrame:
    """Hour-over-hour change per page, largest rises."""
    return _bucket_variation(spark, folder, "hour", "hour_ts", "prev_hour", domain, n,
                             min_views, store_path)


def multi_day_variation(spark: SparkSession, folder: str, domain: str = "fr", n: int = 10,
                        min_views: int = 0, days: int = 3,
                        store_path: str | None = None) -> DataFrame:
    """Change between consecutive ``days``-day buckets (aligned to 1970-01-01)."""
    return _bucket_variation(spark, folder, "days", "bucket_start", "prev_bucket", domain, n,
                             min_views, store_path, days)


def _subject_rows(spark: SparkSession, folder: str, domain: str, subject: str,
                  store_path: str | None) -> DataFrame:
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    keyed = store.withColumn("title_key", title_key("page_title"))
    return keyed.where(F.col("title_key").contains(normalize_text(subject)))


def subject_trend(spark: SparkSession, folder: str, domain: str = "fr",
                  subject: str = "lunarregatta", min_views: int = 0, by: str = "variation",
                  store_path: str | None = None) -> DataFrame:
    """Daily views and change of every title key containing the subject,
    domains and alike titles merged; largest rises first, or ``by="view_date"``."""
    daily = trends.totals(_subject_rows(spark, folder, domain, subject, store_path),
                          ["title_key", "view_date"])
    trend = trends.with_variation(daily, ["title_key"], "view_date", "prev_date", min_views)
    return trends.order_trend(trend, ["title_key"], by).select(
        "title_key", "view_date", "views", "prev_date", "prev_views", "variation",
        "abs_variation")


def subject_trend_by_domain(spark: SparkSession, folder: str, domain: str = "fr",
                            subject: str = "lunarregatta", min_views: int = 0,
                            by: str = "variation", store_path: str | None = None) -> DataFrame:
    """As :func:`subject_trend` with each domain kept apart."""
    keys = ["domain_code", "title_key"]
    rows = _subject_rows(spark, folder, domain, subject, store_path)
    daily = trends.totals(rows, [*keys, "view_date"])
    trend = trends.with_variation(daily, keys, "view_date", "prev_date", min_views)
    return trends.order_trend(trend, keys, by).select(
        *keys, "view_date", "views", "prev_date", "prev_views", "variation", "abs_variation")


def subject_pages(spark: SparkSession, folder: str, domain: str = "fr",
                  subject: str = "lunarregatta", store_path: str | None = None) -> DataFrame:
    """The distinct pages a subject search merges, with stored views and hours."""
    rows = _subject_rows(spark, folder, domain, subject, store_path)
    return (rows.groupBy(*PAGE, "title_key")
            .agg(F.sum(trends.views_or_zero()).cast("bigint").alias("views"),
                 F.count_distinct("hour_ts").cast("bigint").alias("hours")))


def _series(spark: SparkSession, folder: str, domain: str, title: str,
            bucket: F.Column, store_path: str | None) -> DataFrame:
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    rows = store.where(title_key("page_title") == F.lit(normalize_text(title)))
    return (trends.totals(rows, [bucket.alias("bucket_ts")])
            .orderBy("bucket_ts").select("bucket_ts", "views"))


def page_view_series(spark: SparkSession, folder: str, domain: str = "fr",
                     title: str = "lunarregatta", store_path: str | None = None) -> DataFrame:
    """One page's daily stored views (bucket_ts = midnight), ordered by day."""
    return _series(spark, folder, domain, title, cal.day_start("hour_ts"), store_path)


def page_view_series_hourly(spark: SparkSession, folder: str, domain: str = "fr",
                            title: str = "lunarregatta",
                            store_path: str | None = None) -> DataFrame:
    """One page's hourly stored views, ordered by hour."""
    return _series(spark, folder, domain, title, F.col("hour_ts"), store_path)


def rolling_daily_views(spark: SparkSession, folder: str, days: int = 7,
                        store_path: str | None = None) -> DataFrame:
    """Trailing seven-day sum, day count and calendar mean per page."""
    return trends.rolling_daily_views(daily_page_views(spark, folder, store_path), days)


def spike_scores(spark: SparkSession, folder: str, threshold: float = 3.0,
                 store_path: str | None = None) -> DataFrame:
    """Page-days far above the page's own trailing seven-day level."""
    return trends.spike_scores(daily_page_views(spark, folder, store_path), threshold)


def smoothed_daily_trend(spark: SparkSession, folder: str, alpha: float = 0.3,
                         store_path: str | None = None) -> DataFrame:
    """Exponentially smoothed daily views per page over its observed days."""
    out = trends.smoothed_series(daily_page_views(spark, folder, store_path), alpha)
    return out.select(*PAGE, "view_date", "views", "smoothed")


def daily_top_pages_per_domain(spark: SparkSession, folder: str, n: int = 25,
                               store_path: str | None = None) -> DataFrame:
    """Each day's most viewed stored pages per domain, numbered 1..n."""
    daily = daily_page_views(spark, folder, store_path)
    w = Window.partitionBy("view_date", "domain_code").orderBy(
        F.desc("views"), F.asc_nulls_last("page_title"))
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= F.lit(n))
            .select("view_date", "domain_code", "rank", "page_title", "views"))


def weekly_top_pages_per_domain(spark: SparkSession, folder: str, n: int = 25,
                                store_path: str | None = None) -> DataFrame:
    """Each Monday-start week's most viewed stored pages per domain, numbered
    1..n by views descending, then title ascending (nulls last)."""
    weekly = trends.bucket_views(inputs.store_rows(spark, folder, store_path), "week", PAGE)
    w = Window.partitionBy("bucket", "domain_code").orderBy(
        F.desc("views"), F.asc_nulls_last("page_title"))
    return (weekly.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= F.lit(n))
            .select(F.col("bucket").alias("week_start"), "domain_code", "rank", "page_title",
                    "views"))


def hourly_rank_changes(spark: SparkSession, folder: str,
                        store_path: str | None = None) -> DataFrame:
    """Each stored page-hour's rank beside its rank an hour earlier."""
    out = ranks_over_time.hourly_rank_changes(inputs.store_rows(spark, folder, store_path))
    return out.select("hour_ts", *PAGE, "rank", "prev_rank", "change")


def top_rank_streaks(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Maximal runs of consecutive stored hours per page."""
    out = ranks_over_time.top_rank_streaks(inputs.store_rows(spark, folder, store_path))
    return out.select(*PAGE, "start_hour", "end_hour", "hours", "views", "best_rank")


def first_seen_in_store(spark: SparkSession, folder: str,
                        store_path: str | None = None) -> DataFrame:
    """Each page's first stored hour, rank and count."""
    return ranks_over_time.first_seen_in_store(inputs.store_rows(spark, folder, store_path))


def hourly_page_ranks(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """Every non-excluded page ranked within its hour and domain, to depth ``n``."""
    return rank_pages(inputs.views(spark, folder), inputs.blacklist(spark, folder), n)


def store_row_keys(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Text key of every store row and how many rows carry it."""
    keyed = inputs.store_rows(spark, folder, store_path).select(
        row_key("domain_code", "page_title", "hour_ts").alias("row_key"))
    return keyed.groupBy("row_key").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def title_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles of one domain sharing a title key."""
    pairs = (inputs.views(spark, folder).select(*PAGE)
             .where(F.col("page_title").isNotNull()).distinct()
             .withColumn("title_key", title_key("page_title")))
    w = Window.partitionBy("domain_code", "title_key")
    return (pairs.withColumn("variants", F.count(F.lit(1)).over(w).cast("bigint"))
            .where(F.col("variants") > 1))


def view_swings_by_grain(spark: SparkSession, folder: str, domain: str = "fr", days: int = 3,
                         store_path: str | None = None) -> DataFrame:
    """Each page's smallest and largest total by hour, day, ``days`` days and
    week, side by side: a swing that lasts shows in every grain."""
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    swings = [trends.page_view_spread(trends.bucket_views(store, grain, PAGE, days), PAGE)
              .select(F.lit(grain).alias("grain"), *PAGE, *_SPREAD)
              for grain in ("hour", "day", "days", "week")]
    return reduce(DataFrame.unionByName, swings)


def domain_rank_volatility(spark: SparkSession, folder: str,
                           store_path: str | None = None) -> DataFrame:
    """Per domain and day, how many stored pages entered and moved from one hour
    to the next on average."""
    return ranks_over_time.rank_volatility(inputs.store_rows(spark, folder, store_path))


def daily_domain_digest(spark: SparkSession, folder: str,
                        store_path: str | None = None) -> DataFrame:
    """Each domain's day in one row: traffic, top page, largest riser and faller."""
    return trends.domain_digest(daily_page_views(spark, folder, store_path))


def event_subject_words(spark: SparkSession, folder: str, domain: str = "fr",
                        first_day: str = "2031-03-12", last_day: str = "2031-03-15",
                        store_path: str | None = None) -> DataFrame:
    """Words of page titles with their daily views inside and outside the days of
    an event: what people looked up because of it."""
    store = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    return trends.title_word_increase(store, F.col("view_date").between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))


def swing_bounds(spark: SparkSession, folder: str, domain: str = "fr",
                 store_path: str | None = None) -> DataFrame:
    """Each page's stored swing with the smallest and largest swing it may have
    had in truth, as the store lacks the hours in which a page was not on top."""
    rows = trends.filter_domain(inputs.store_rows(spark, folder, store_path), domain)
    hours = inputs.covered_hours(spark, folder, store_path)
    return bounds.swing_bounds(rows, hours.select(cal.view_date("hour_ts").alias("view_date")))
