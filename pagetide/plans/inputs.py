"""Inputs shared by the jobs: dump rows, exclusion list and store rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import tables
from pagetide.operators import ranking
from pagetide.schemas import DELIVERY
from pagetide.sources import store


def views(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly dump rows with the dump's positional schema and their arrival."""
    return tables.read_table(spark, folder, tables.HOURLY_VIEWS, DELIVERY)


def blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """The exclusion list as delivered (header row, repeats and nulls included)."""
    return tables.read_table(spark, folder, tables.BLACKLIST)


def page_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Optional page-to-category memberships."""
    return tables.read_table(spark, folder, tables.PAGE_CATEGORIES)


def store_rows(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Store rows: read from a written store where a path is given, otherwise
    built from the dump rows."""
    if store_path is not None:
        return store.scan_store(spark, store_path)
    return ranking.top_pages_per_hour(views(spark, folder), blacklist(spark, folder))


def covered_hours(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """``hour_ts`` of every hour behind the store rows, those without pages included."""
    if store_path is not None:
        return store.stored_hours(spark, store_path)
    return views(spark, folder).select("hour_ts").distinct()
