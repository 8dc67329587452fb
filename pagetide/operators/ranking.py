"""Build the page store: each hour's most viewed pages per domain.

Plan shape (checked with ``explain``):

1. Rows of replaced deliveries go inside the scan's tasks, through a broadcast
   table of one row per hour.
2. Exclusion pairs are removed with a left anti join, which Spark broadcasts
   while they fit its own limit.
3. Each task cuts its rows to the top ``n`` distinct ones per hour and domain
   before anything is shuffled.  The cut uses a dense rank over all columns of
   the order, so identical rows share a place and none is lost to a repeat.
4. Behind the one shuffle, repeats are removed and the rest is numbered.

Each delivery is ranked alone, which is also what a streaming ingest that
sees one file at a time computes, so batch and stream agree by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.operators import deliveries
from pagetide.schemas import STORE_COLUMNS

# Default depth of the page store: pages kept per hour and domain.
STORE_DEPTH = 25


def usable_pairs(blacklist: DataFrame) -> DataFrame:
    """Distinct (domain_code, page_title) pairs with both fields present,
    kept byte for byte (no trimming or case change)."""
    return (blacklist.select("domain_code", "page_title")
            .where(F.col("domain_code").isNotNull() & F.col("page_title").isNotNull())
            .distinct())


def drop_blacklisted(views: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Remove rows whose (domain_code, page_title) equals an exclusion pair.

    Matching is exact and case-sensitive; a null never matches; repeated or
    unmatched entries have no effect.
    """
    return views.join(usable_pairs(blacklist), ["domain_code", "page_title"], "left_anti")


def page_order() -> list[Column]:
    """Order of pages within an hour and domain: views descending, then title
    ascending (binary), then response size descending; nulls last in each."""
    return [F.desc_nulls_last("count_views"), F.asc_nulls_last("page_title"),
            F.desc_nulls_last("total_response_size")]


def rank_deliveries(views: DataFrame, blacklist: DataFrame, n: int = STORE_DEPTH) -> DataFrame:
    """Top ``n`` distinct, non-excluded rows per (hour_ts, landed_at, domain_code),
    numbered from 1 in ``rank``.  Every delivery is ranked alone."""
    kept = drop_blacklisted(views.select(*deliveries.RAW_COLUMNS), blacklist)
    w = Window.partitionBy("hour_ts", "landed_at", "domain_code").orderBy(*page_order())
    cut = (kept.withColumn("place", F.dense_rank().over(w))
           .where(F.col("place") <= F.lit(n)).drop("place"))
    return cut.distinct().withColumn("rank", F.row_number().over(w))


def stamp_hour(df: DataFrame) -> DataFrame:
    """Add the store's calendar columns (year, month, day, hour, view_date)."""
    return df.withColumns(cal.calendar_columns("hour_ts"))


def hourly_page_ranks(views: DataFrame, blacklist: DataFrame, n: int = 100) -> DataFrame:
    """Rank every non-excluded page of each hour's latest delivery within its
    domain, keeping ranks up to ``n``."""
    ranked = rank_deliveries(deliveries.latest_rows(views), blacklist, n)
    return ranked.select("hour_ts", "domain_code", F.col("rank").cast("int").alias("rank"),
                         "page_title", "count_views", "total_response_size")


def top_pages_per_hour(views: DataFrame, blacklist: DataFrame, n: int = STORE_DEPTH,
                       latest: DataFrame | None = None) -> DataFrame:
    """Store rows: each hour's latest delivery, identical rows once, exclusions
    removed, top ``n`` per (hour_ts, domain_code), stamped with calendar columns.
    ``latest`` holds the latest deliveries of ``views`` if they are known."""
    ranked = rank_deliveries(deliveries.latest_rows(views, latest), blacklist, n)
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    return stamp_hour(ranked).select(*STORE_COLUMNS)


def redelivery_store_impact(views: DataFrame, blacklist: DataFrame,
                            n: int = STORE_DEPTH) -> DataFrame:
    """How a later delivery changed an hour's stored top ``n``.

    Both of an hour's last two deliveries are ranked alone (as the store
    ranks them) and compared page by page: ``entered`` (stored only after the
    correction), ``left`` (stored only before) and ``moved`` (stored in both
    at different ranks).  Unchanged pages are omitted.
    """
    is_new = F.col("landed_at") == F.col("new_at")
    ranked = (rank_deliveries(deliveries.last_two_rows(views), blacklist, n)
              .join(F.broadcast(deliveries.last_two_deliveries(views)), "hour_ts"))
    out = ranked.groupBy("hour_ts", "domain_code", "page_title").agg(
        F.min(F.when(~is_new, F.col("rank"))).cast("int").alias("old_rank"),
        F.min(F.when(is_new, F.col("rank"))).cast("int").alias("new_rank"))
    change = (F.when(F.col("old_rank").isNull(), F.lit("entered"))
              .when(F.col("new_rank").isNull(), F.lit("left"))
              .when(F.col("old_rank") != F.col("new_rank"), F.lit("moved")))
    return out.withColumn("change", change).where(F.col("change").isNotNull())
