"""Traffic per domain and page over all current dump rows (not only the store).

Each job reads the rows of every hour's latest delivery, identical rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.operators import deliveries
from pagetide.operators.trends import PAGE, views_or_zero


def domain_hourly_totals(views: DataFrame) -> DataFrame:
    """Views, bytes, rows and null counts per (hour_ts, domain_code) of the
    latest delivery, identical rows once, exclusions not applied."""
    return (deliveries.current_rows(views)
            .groupBy("hour_ts", "domain_code")
            .agg(F.sum(views_or_zero()).cast("bigint").alias("views"),
                 F.sum(F.coalesce("total_response_size", F.lit(0))).cast("bigint").alias("bytes"),
                 F.count(F.lit(1)).cast("bigint").alias("pages"),
                 F.count_if(F.col("count_views").isNull()).cast("bigint").alias("null_counts")))


def domain_daily_bytes_per_view(views: DataFrame) -> DataFrame:
    """Daily views and bytes per domain over rows with a known, positive size,
    with the average bytes served per view."""
    sized = deliveries.current_rows(views).where(
        F.col("count_views").isNotNull() & F.col("total_response_size").isNotNull()
        & (F.col("total_response_size") > 0))
    daily = (sized.groupBy(cal.view_date("hour_ts").alias("view_date"), "domain_code")
             .agg(F.sum("count_views").cast("bigint").alias("views"),
                  F.sum("total_response_size").cast("bigint").alias("bytes")))
    return daily.withColumn("bytes_per_view",
                            F.when(F.col("views") != 0, F.col("bytes") / F.col("views")))


def domain_hour_of_day_profile(views: DataFrame) -> DataFrame:
    """Average and largest hourly total per domain and hour of the day."""
    hourly = domain_hourly_totals(views)
    return (hourly.groupBy("domain_code", F.hour("hour_ts").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("hours"),
                 F.avg("views").alias("avg_views"),
                 F.max("views").cast("bigint").alias("max_views"))
            .withColumn("hour_of_day", F.col("hour_of_day").cast("int")))


def page_first_last_seen(views: DataFrame) -> DataFrame:
    """First and last hour, number of hours and views of every page."""
    hourly = (deliveries.current_rows(views).groupBy("hour_ts", *PAGE)
              .agg(F.sum(views_or_zero()).alias("views")))
    return (hourly.groupBy(*PAGE)
            .agg(F.min("hour_ts").alias("first_hour"), F.max("hour_ts").alias("last_hour"),
                 F.count(F.lit(1)).cast("bigint").alias("hours"),
                 F.sum("views").cast("bigint").alias("views")))


def store_coverage(views: DataFrame, store: DataFrame) -> DataFrame:
    """Share of each domain-hour's views that the store keeps."""
    total = domain_hourly_totals(views).select(
        "hour_ts", "domain_code", F.col("views").alias("total_views"), "pages")
    kept = (store.groupBy("hour_ts", "domain_code")
            .agg(F.sum(views_or_zero()).cast("bigint").alias("stored_views"),
                 F.count(F.lit(1)).cast("bigint").alias("stored_pages")))
    out = total.join(kept, ["hour_ts", "domain_code"], "left").fillna(
        0, subset=["stored_views", "stored_pages"])
    return out.select(
        "hour_ts", "domain_code", "total_views", "stored_views", "pages", "stored_pages",
        F.when(F.col("total_views") != 0,
               F.col("stored_views") / F.col("total_views")).alias("coverage"))


def blacklist_match_report(views: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows, hours and views of current rows each exclusion pair removes.

    Entries that match nothing get 0.
    """
    hourly = (deliveries.distinct_rows(deliveries.latest_rows(views)
                                       .join(pairs, PAGE, "left_semi"))
              .groupBy("hour_ts", *PAGE)
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(views_or_zero()).alias("views")))
    hit = (hourly.groupBy(*PAGE)
           .agg(F.sum("rows").cast("bigint").alias("matched_rows"),
                F.count(F.lit(1)).cast("bigint").alias("matched_hours"),
                F.sum("views").cast("bigint").alias("matched_views")))
    return (pairs.join(hit, PAGE, "left")
            .fillna(0, subset=["matched_rows", "matched_hours", "matched_views"]))
