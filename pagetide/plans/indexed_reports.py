"""Reports that read derived tables instead of all store rows.

Each takes the path of its table, which ``build_title_store`` or
``build_extremes`` writes, and builds a new one where none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import tables
from pagetide.functions import calendar as cal
from pagetide.operators import trends
from pagetide.operators.trends import PAGE
from pagetide.plans import inputs
from pagetide.sources import extremes, title_store


def build_title_store(spark: SparkSession, folder: str, path: str | None = None,
                      store_path: str | None = None) -> str:
    """Arrange the store rows by title; returns the path."""
    path = path or tables.fresh_path(spark, "titles")
    title_store.write_title_store(inputs.store_rows(spark, folder, store_path), path)
    return path


def build_extremes(spark: SparkSession, folder: str, path: str | None = None,
                   store_path: str | None = None) -> str:
    """Write the extremes of every page's daily stored views; returns the path."""
    path = path or tables.fresh_path(spark, "extremes")
    extremes.write_extremes(trends.daily_page_views(inputs.store_rows(spark, folder, store_path)),
                            path)
    return path


def subject_pages(spark: SparkSession, folder: str, domain: str = "fr",
                  subject: str = "lunarregatta", titles_path: str | None = None) -> DataFrame:
    """The distinct pages about a subject, found through the index of titles."""
    path = titles_path or build_title_store(spark, folder)
    rows = trends.filter_domain(title_store.scan_subject(spark, path, subject), domain)
    return (rows.groupBy(*PAGE, "title_key")
            .agg(F.sum(trends.views_or_zero()).cast("bigint").alias("views"),
                 F.count_distinct("hour_ts").cast("bigint").alias("hours")))


def page_view_series(spark: SparkSession, folder: str, domain: str = "fr",
                     title: str = "lunarregatta", titles_path: str | None = None) -> DataFrame:
    """One page's daily stored views, read from the blocks that hold its title."""
    path = titles_path or build_title_store(spark, folder)
    rows = trends.filter_domain(title_store.scan_title(spark, path, title), domain)
    return (trends.totals(rows, [cal.day_start("hour_ts").alias("bucket_ts")])
            .orderBy("bucket_ts").select("bucket_ts", "views"))


def swings_in_period(spark: SparkSession, folder: str, domain: str = "fr",
                     first_day: str = "2031-03-12", last_day: str = "2031-03-15", n: int = 10,
                     extremes_path: str | None = None) -> DataFrame:
    """Largest swings between two days, from two rows per page."""
    path = extremes_path or build_extremes(spark, folder)
    spread = trends.filter_domain(
        extremes.page_extremes(spark, path, first_day, last_day), domain)
    return trends.top_n(spread, [F.desc("spread"), F.asc("domain_code"), F.asc("page_title")],
                        n).select(*PAGE, "min_views", "max_views", "spread")
