"""The page store: Parquet, one folder per hour, ``view_date=.../hour=...``.

Writes use dynamic partition overwrite, so writing an hour replaces that
hour and nothing else.  Each hour is written as one file sorted by domain
and rank: the store keeps at most 25 rows per domain and hour, so an hour is
small and one file per hour avoids a flood of tiny files.

An hour that was processed but has no page left is stored as one row without a
rank.  It replaces what the hour held before, marks the hour as loaded, and is
left out when the store is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pagetide.functions import calendar as cal
from pagetide.schemas import STORE, STORE_COLUMNS, STORE_PARTITIONS

HOUR_ORDER = ["view_date", "hour", "domain_code", "rank"]


def _scan_with_empty_hours(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(STORE).option("basePath", path)
            .parquet(path).select(*STORE_COLUMNS))


def scan_store(spark: SparkSession, path: str) -> DataFrame:
    """Read stored hours with the store's explicit schema.

    The schema keeps the partition values as written (``hour`` stays a
    zero-padded string, ``view_date`` a date).
    """
    return _scan_with_empty_hours(spark, path).where(F.col("rank").isNotNull())


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return any(m in str(error) for m in ("PATH_NOT_FOUND", "Path does not exist",
                                         "UNABLE_TO_INFER_SCHEMA"))


def stored_hours(spark: SparkSession, path: str) -> DataFrame:
    """``hour_ts`` of each hour in the store, empty ones included; no rows when
    there is no store yet.  Any other read error surfaces."""
    try:
        days = _scan_with_empty_hours(spark, path).select(*STORE_PARTITIONS).distinct()
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], "hour_ts timestamp_ntz")
        raise
    day = F.col("view_date")
    return days.select(F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.col("hour").cast("int"), F.lit(0),
        F.lit(0)).alias("hour_ts"))


def order_by_domain_rank(rows: DataFrame) -> DataFrame:
    """Gather each hour into one task and sort it by domain, then rank."""
    return rows.repartition(*STORE_PARTITIONS).sortWithinPartitions(*HOUR_ORDER)


def write_store(rows: DataFrame, path: str, hours: DataFrame | None = None) -> None:
    """Write store rows, replacing the hours they belong to and no others.

    ``hours`` lists every hour that was processed (``hour_ts``), so that one
    without rows is emptied.  ``rows`` is then read twice: pass rows that are
    already written or checkpointed.
    """
    rows = rows.select(*STORE_COLUMNS)
    if hours is not None:
        emptied = (hours.select("hour_ts").distinct()
                   .join(rows.select("hour_ts").distinct(), "hour_ts", "left_anti")
                   .withColumns(cal.calendar_columns("hour_ts")))
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (order_by_domain_rank(rows).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*STORE_PARTITIONS).parquet(path))


# CSV export: RFC 4180 quoting, values written exactly (no trimming).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_store_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the store back with the store's schema."""
    return (spark.read.schema(STORE).options(**CSV_OPTIONS).option("basePath", path)
            .csv(path).select(*STORE_COLUMNS))


def exported_hours(spark: SparkSession, path: str) -> DataFrame:
    """``view_date`` and ``hour`` of the folders already in a CSV export.

    Only partition columns are selected, so the text itself is not parsed.
    """
    try:
        return (spark.read.schema(STORE).option("basePath", path).format("csv").load(path)
                .select(*STORE_PARTITIONS).distinct())
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], "view_date date, hour string")
        raise


def write_store_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Export store rows as comma-separated text with a header, one folder per
    hour; hours already exported are left alone.  Returns the export."""
    new = rows.join(exported_hours(spark, path), STORE_PARTITIONS, "left_anti")
    (order_by_domain_rank(new.select(*STORE_COLUMNS)).write.mode("append")
     .options(**CSV_OPTIONS).partitionBy(*STORE_PARTITIONS).csv(path))
    return scan_store_csv(spark, path)
