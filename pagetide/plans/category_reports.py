"""Category jobs: rankings and totals of categories and of pages within them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import categories, trends
from pagetide.plans import inputs


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return categories.memberships(inputs.page_categories(spark, folder))


def daily_category_views(spark: SparkSession, folder: str,
                         store_path: str | None = None) -> DataFrame:
    """Daily stored views and contributing pages per category."""
    return categories.daily_category_views(inputs.store_rows(spark, folder, store_path),
                                           _members(spark, folder))


def top_categories_per_day(spark: SparkSession, folder: str, n: int = 25,
                           store_path: str | None = None) -> DataFrame:
    """Each day's most viewed categories, ties sharing a rank."""
    return categories.top_categories_per_day(inputs.store_rows(spark, folder, store_path),
                                             _members(spark, folder), n)


def top_pages_per_category(spark: SparkSession, folder: str, n: int = 25,
                           store_path: str | None = None) -> DataFrame:
    """Each day's most viewed pages within each category."""
    return categories.top_pages_per_category(inputs.store_rows(spark, folder, store_path),
                                             _members(spark, folder), n)


def top_categories_overall(spark: SparkSession, folder: str, n: int = 25,
                           store_path: str | None = None) -> DataFrame:
    """The most viewed categories over the whole stored range."""
    return categories.top_categories_overall(inputs.store_rows(spark, folder, store_path),
                                             _members(spark, folder), n)


def top_pages_per_category_overall(spark: SparkSession, folder: str, n: int = 25,
                                   store_path: str | None = None) -> DataFrame:
    """The most viewed pages in each category over the whole range."""
    return categories.top_pages_per_category_overall(inputs.store_rows(spark, folder, store_path),
                                                     _members(spark, folder), n)


def categorised_store_rows(spark: SparkSession, folder: str,
                           store_path: str | None = None) -> DataFrame:
    """Store rows with their categories; uncategorised rows keep a null."""
    store = inputs.store_rows(spark, folder, store_path).select(
        "hour_ts", "domain_code", "page_title", "count_views", "rank")
    return categories.attach_categories(store, _members(spark, folder)).select(
        "hour_ts", "domain_code", "page_title", "count_views", "rank", "category")


def category_trend(spark: SparkSession, folder: str, min_views: int = 0,
                   store_path: str | None = None) -> DataFrame:
    """Day-over-day change of each category's stored views."""
    daily = daily_category_views(spark, folder, store_path).select("category", "view_date", "views")
    trend = trends.with_variation(daily, ["category"], "view_date", "prev_date", min_views)
    return trend.select("category", "view_date", "views", "prev_date", "prev_views",
                        "variation", "abs_variation")


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category names equal up to case and surrounding white space."""
    return categories.category_name_variants(inputs.page_categories(spark, folder))


def category_share_of_domain(spark: SparkSession, folder: str,
                             store_path: str | None = None) -> DataFrame:
    """Share of each domain's daily stored views held by each category."""
    return categories.category_shares(inputs.store_rows(spark, folder, store_path),
                                      _members(spark, folder))
