"""Jobs over all current dump rows: delivery audits, validation, domain traffic,
approximate summaries and exclusion-list checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import deliveries, domains, ranking, sketches
from pagetide.plans import inputs


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: deliveries, arrivals, lateness and rows used."""
    return deliveries.delivery_audit(inputs.views(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours inside the covered range without any delivery."""
    return deliveries.missing_hours(inputs.views(spark, folder))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Pages whose counts changed between an hour's last two deliveries."""
    return deliveries.redelivery_changes(inputs.views(spark, folder))


def dump_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validation counts per hour of its current delivery."""
    return deliveries.dump_quality_report(inputs.views(spark, folder))


def duplicate_dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeated identically, with their number of copies."""
    return deliveries.duplicate_dump_rows(inputs.views(spark, folder))


def domain_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views, bytes and rows per domain and hour over all current rows."""
    return domains.domain_hourly_totals(inputs.views(spark, folder))


def domain_daily_bytes_per_view(spark: SparkSession, folder: str) -> DataFrame:
    """Daily traffic per domain with average bytes per view."""
    return domains.domain_daily_bytes_per_view(inputs.views(spark, folder))


def domain_hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Average and peak views per domain and hour of the day."""
    return domains.domain_hour_of_day_profile(inputs.views(spark, folder))


def page_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """First and last hour, hours and views of every page in current dumps."""
    return domains.page_first_last_seen(inputs.views(spark, folder))


def store_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each domain-hour's views kept by the top-25 store."""
    v = inputs.views(spark, folder)
    store = ranking.top_pages_per_hour(v, inputs.blacklist(spark, folder))
    return domains.store_coverage(v, store)


def approx_distinct_pages_per_domain_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct pages per domain and day (exact below 16,384)."""
    return sketches.approx_distinct_pages_per_domain_day(inputs.views(spark, folder))


def approx_view_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and estimated median, p90 and p99 of hourly counts per domain."""
    return sketches.approx_view_percentiles(inputs.views(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Pages holding at least ``share`` of their domain's views."""
    return sketches.heavy_hitters(inputs.views(spark, folder), share)


def scan_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct usable exclusion pairs."""
    return ranking.usable_pairs(inputs.blacklist(spark, folder))


def blacklist_match_report(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows, hours and views each exclusion pair removes."""
    pairs = ranking.usable_pairs(inputs.blacklist(spark, folder))
    return domains.blacklist_match_report(inputs.views(spark, folder), pairs).select(
        "domain_code", "page_title", "matched_rows", "matched_hours", "matched_views")


def redelivery_store_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that entered, left or moved in an hour's stored top 25 when a
    later delivery corrected it."""
    return ranking.redelivery_store_impact(inputs.views(spark, folder),
                                           inputs.blacklist(spark, folder))
