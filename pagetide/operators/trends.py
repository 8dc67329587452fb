"""Series built from store rows: daily totals, spreads, variation and smoothing.

Store totals are lower bounds of true traffic: a page counts only in hours in
which it made its domain's top 25, and a day without store rows is unknown,
not zero.  No job here fills gaps.

Windows are partitioned by the series key (a page, a title key or a
category), whose rows are one per day or hour, so a partition holds one
series and never a whole hot domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.functions.arrays import fold_entries
from pagetide.functions.numbers import abs_variation, pct_variation

PAGE = ["domain_code", "page_title"]


def views_or_zero() -> Column:
    """Stored count with a null (unparsed) count read as 0."""
    return F.coalesce(F.col("count_views"), F.lit(0)).cast("bigint")


def filter_domain(df: DataFrame, domain: str | None) -> DataFrame:
    """Keep rows whose domain code contains ``domain`` (case-sensitive substring).

    ``fr`` also matches ``fr.m`` and ``frr``; an empty or missing argument
    keeps every row with a domain.
    """
    if not domain:
        return df.where(F.col("domain_code").isNotNull())
    return df.where(F.col("domain_code").contains(domain))


def totals(store: DataFrame, keys: list[str | Column], name: str = "views") -> DataFrame:
    """Sum of stored views (nulls as 0) per key."""
    return store.groupBy(*keys).agg(F.sum(views_or_zero()).cast("bigint").alias(name))


def daily_page_views(store: DataFrame) -> DataFrame:
    """Daily stored views per (view_date, domain_code, page_title), titles as stored."""
    return totals(store, ["view_date", *PAGE]).select("view_date", *PAGE, "views")


def page_view_spread(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Smallest and largest daily total per key and their difference."""
    return (daily.groupBy(*keys)
            .agg(F.min("views").alias("min_views"), F.max("views").alias("max_views"))
            .withColumn("spread", F.col("max_views") - F.col("min_views")))


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``; planned as a single top-k
    (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order).limit(n)


def with_variation(series: DataFrame, keys: list[str], order_col: str,
                   prev_name: str, min_views: int = 0) -> DataFrame:
    """Drop totals below ``min_views``, then compare each remaining row with the
    latest earlier remaining row of the same key.

    Adds ``prev_name`` (the earlier bucket), ``prev_views``, ``variation``
    (percentage change, one decimal, exact) and ``abs_variation``.  Two lags
    share one window, so Spark sorts each series once.
    """
    kept = series.where(F.col("views") >= F.lit(min_views))
    w = Window.partitionBy(*keys).orderBy(order_col)
    out = (kept.withColumn(prev_name, F.lag(order_col).over(w))
           .withColumn("prev_views", F.lag("views").over(w)))
    out = out.withColumn("variation", pct_variation("views", "prev_views"))
    return out.withColumn("abs_variation", abs_variation("variation"))


def variation_order(keys: list[str], order_col: str) -> list[Column]:
    """Largest rise first, unknown changes last, then key and bucket ascending."""
    return [F.desc_nulls_last("variation"), *[F.asc(k) for k in keys], F.asc(order_col)]


def order_trend(trend: DataFrame, keys: list[str], by: str = "variation") -> DataFrame:
    """The whole trend sorted by largest rise, or by day with ``by="view_date"``."""
    if by == "variation":
        return trend.orderBy(*variation_order(keys, "view_date"))
    if by == "view_date":
        return trend.orderBy("view_date", *keys)
    raise ValueError(f"unknown order {by!r}")


def running_spreads(daily: DataFrame) -> DataFrame:
    """Distinct running extremes per page over its totals ordered ascending.

    Over an ascending order with equal totals sharing a frame, the running
    minimum is the page's smallest total and the running maximum is the
    current total, so each distinct total ``v`` gives ``(min, v, v - min)``.
    """
    w = Window.partitionBy(*PAGE)
    return (daily.withColumn("min_views", F.min("views").over(w))
            .select(*PAGE, "min_views", F.col("views").alias("max_views"))
            .distinct()
            .withColumn("spread", F.col("max_views") - F.col("min_views")))


def day_number(col: str = "view_date") -> Column:
    """Days since 1970-01-01, for calendar-day range frames."""
    return F.unix_date(F.col(col))


def rolling_daily_views(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sum, count of days with a total, and calendar mean."""
    w = (Window.partitionBy(*PAGE).orderBy(day_number())
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        *PAGE, "view_date", "views",
        F.sum("views").over(w).cast("bigint").alias(f"sum_{days}d"),
        F.count(F.lit(1)).over(w).cast("bigint").alias(f"days_{days}d"),
        (F.sum("views").over(w) / F.lit(float(days))).alias(f"mean_{days}d"),
    )


def spike_scores(daily: DataFrame, threshold: float = 3.0, days: int = 7,
                 min_days: int = 3) -> DataFrame:
    """Page-days whose total stands ``threshold`` population standard deviations
    above the page's existing totals of the previous ``days`` calendar days.

    The score is computed from exact integer sums of the baseline, ``n``,
    ``S = sum(x)`` and ``Q = sum(x * x)``: ``(n * v - S) / sqrt(n * Q - S * S)``.
    This equals ``(v - mean) / std`` but rounds only once, so a score that is
    exactly the threshold is not lost to rounding in the deviation.
    """
    w = (Window.partitionBy(*PAGE).orderBy(day_number())
         .rangeBetween(-days, -1))
    wide = "decimal(38,0)"
    x = F.col("views").cast(wide)
    scored = daily.select(
        *PAGE, "view_date", "views",
        F.count(F.lit(1)).over(w).cast("bigint").alias("base_days"),
        F.sum(x).over(w).alias("_s"),
        F.sum(x * x).over(w).alias("_q"),
    )
    n = F.col("base_days").cast(wide)
    spread2 = (n * F.col("_q") - F.col("_s") * F.col("_s")).cast("double")
    out = scored.select(
        *PAGE, "view_date", "views", "base_days",
        (F.col("_s").cast("double") / F.col("base_days")).alias("base_mean"),
        (F.sqrt(spread2) / F.col("base_days")).alias("base_std"),
        F.when((F.col("base_days") >= min_days) & (spread2 > 0),
               (n * x - F.col("_s")).cast("double") / F.sqrt(spread2)).alias("score"),
    )
    return out.where(F.col("score") >= F.lit(threshold))


def smoothed_series(daily: DataFrame, alpha: float = 0.3,
                    keys: list[str] | None = None) -> DataFrame:
    """Exponential smoothing over each key's observed days: the first day keeps
    its total, each later day is ``alpha * views + (1 - alpha) * previous``.

    Each series is gathered, one entry per day, and folded once from its start.
    """
    keys = keys or PAGE

    def smooth(previous: Column, today: Column) -> tuple[Column, Column]:
        views = today["views"].cast("double")
        smoothed = F.coalesce(views * alpha + previous * (1.0 - alpha), views)
        return smoothed, F.array(smoothed)

    series = daily.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("view_date", "views"))).alias("days"))
    smoothed = fold_entries(F.col("days"), F.lit(None).cast("double"), smooth, "double")
    return series.select(*keys, F.inline(F.zip_with("days", smoothed, lambda day, value: F.struct(
        day["view_date"].alias("view_date"), day["views"].alias("views"),
        value.alias("smoothed")))))


def bucket_views(store: DataFrame, grain: str, keys: list[str], days: int = 3) -> DataFrame:
    """Stored views per key and time bucket: 'hour', 'day', 'week' (Monday
    start) or 'days' (``days``-day buckets aligned to 1970-01-01)."""
    if grain == "hour":
        bucket = F.col("hour_ts")
    elif grain == "day":
        bucket = F.col("view_date")
    elif grain == "week":
        bucket = cal.week_start(F.col("view_date"))
    elif grain == "days":
        bucket = cal.epoch_bucket_start(F.col("view_date"), days)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return totals(store.withColumn("bucket", bucket), [*keys, "bucket"])


def domain_digest(daily: DataFrame) -> DataFrame:
    """One row per domain and day: views, pages, the most viewed page, and the
    pages that gained and lost the most since the day before.

    A page without a total on both days has no change.  Ties go to the first
    title in binary order, a missing title last.
    """
    previous = daily.select(F.date_add("view_date", 1).alias("view_date"), *PAGE,
                            F.col("views").alias("before"))
    d, p = daily.alias("d"), previous.alias("p")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("view_date", *PAGE)]
    pages = (d.join(p, same, "left")
             .select("d.*", (F.col("views") - F.col("before")).alias("change")))

    def first(value: Column) -> Column:
        """The smallest value, with its page."""
        title = F.col("page_title")
        return F.min(F.when(value.isNotNull(), F.struct(
            value.alias("value"), title.isNull().alias("untitled"), title.alias("title"))))

    change = F.col("change")
    return pages.groupBy("view_date", "domain_code").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"),
        first(-F.col("views")).alias("top"), first(F.when(change > 0, -change)).alias("up"),
        first(F.when(change < 0, change)).alias("down")).select(
        "view_date", "domain_code", "views", "pages",
        F.col("top.title").alias("top_page"), (-F.col("top.value")).alias("top_views"),
        F.col("up.title").alias("riser"), (-F.col("up.value")).alias("rise"),
        F.col("down.title").alias("faller"), F.col("down.value").alias("fall"))


def title_word_increase(store: DataFrame, in_period: Column) -> DataFrame:
    """Per title word: pages, daily views on the period's days and on all others,
    and the increase.  Words stand between ``:`` and ``_``, in lower case."""
    rows = store.select(*PAGE, "view_date", views_or_zero().alias("views"),
                        in_period.alias("inside"))
    days = rows.select("view_date", "inside").distinct().agg(
        F.count_if("inside").alias("days_in"), F.count_if(~F.col("inside")).alias("days_out"))
    pages = rows.groupBy(*PAGE).agg(
        F.sum(F.when(F.col("inside"), F.col("views")).otherwise(0)).alias("views_in"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("views"))).alias("views_out"))
    words = F.array_distinct(F.filter(F.split(F.lower("page_title"), "[:_]"), lambda w: w != ""))
    totals_ = (pages.withColumn("word", F.explode(words)).groupBy("word")
               .agg(F.count(F.lit(1)).alias("pages"), F.sum("views_in").alias("views_in"),
                    F.sum("views_out").alias("views_out")))
    # A single row with the number of days goes to every word.
    daily = totals_.join(F.broadcast(days)).select(
        "word", "pages", F.try_divide("views_in", "days_in").alias("period_daily"),
        F.try_divide("views_out", "days_out").alias("other_daily"))
    return daily.withColumn("increase", F.col("period_daily") - F.col("other_daily"))
