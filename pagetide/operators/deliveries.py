"""Which rows of the hourly dumps count, and how each hour was delivered.

A dump file covers one hour.  A file may land late or twice; the later
delivery (larger ``landed_at``) corrects the earlier one.  A delivery is the
set of rows sharing ``hour_ts`` and ``landed_at``.

Jobs first pick the deliveries they need by joining the raw rows with a
broadcast table of one row per hour, inside the scan's own tasks.  Nothing is
shuffled for it, and rows of replaced deliveries go no further.  A century has
under a million hours, so the broadcast side stays small at any data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.schemas import VIEW_COLUMNS

DELIVERY_KEYS = ["hour_ts", "landed_at"]
RAW_COLUMNS = VIEW_COLUMNS + ["landed_at"]


def latest_deliveries(views: DataFrame) -> DataFrame:
    """One row per hour: ``hour_ts`` and the ``landed_at`` of its latest delivery.

    A partial (map-side) aggregate, so only one row per hour and task is
    shuffled.
    """
    return views.groupBy("hour_ts").agg(F.max("landed_at").alias("landed_at"))


def latest_rows(views: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Raw rows of each hour's latest delivery, repeats kept.

    ``latest`` is the result of :func:`latest_deliveries` if the caller has it
    already, which saves a pass over ``views``.
    """
    latest = latest_deliveries(views) if latest is None else latest
    return views.join(F.broadcast(latest), DELIVERY_KEYS, "left_semi")


def distinct_rows(views: DataFrame) -> DataFrame:
    """Identical rows once.  The aggregate combines copies map-side before
    the shuffle, so a row repeated many times costs one row per task."""
    return views.select(*RAW_COLUMNS).distinct()


def current_rows(views: DataFrame) -> DataFrame:
    """Rows of each hour's latest delivery, identical rows once."""
    return distinct_rows(latest_rows(views))


def delivery_audit(views: DataFrame) -> DataFrame:
    """Per hour: deliveries, first and last arrival, lateness, rows used."""
    per_delivery = (distinct_rows(views)
                    .groupBy(*DELIVERY_KEYS)
                    .agg(F.count(F.lit(1)).alias("rows")))
    return audit_from_deliveries(per_delivery)


def audit_from_deliveries(per_delivery: DataFrame) -> DataFrame:
    """Hour audit from one row per delivery (hour_ts, landed_at, rows)."""
    latest_rows = F.max_by("rows", "landed_at")
    out = (per_delivery.groupBy("hour_ts")
           .agg(F.count(F.lit(1)).alias("deliveries"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
                latest_rows.alias("current_rows")))
    # A minute number drops the seconds, which rounds an early arrival down too.
    delay = cal.minute_number("first_landed_at") - cal.minute_number("hour_ts") - 60
    return out.select(
        "hour_ts",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_landed_at", "last_landed_at",
        delay.alias("delay_minutes"),
        (delay > 1440).alias("late"),
        F.col("current_rows").cast("bigint").alias("current_rows"),
    )


def missing_hours(views: DataFrame) -> DataFrame:
    """Whole hours between the first and last delivered hour with no delivery.

    The spine is generated from the two bounds (one row) and exploded, so
    its size is the span in hours, never a driver-side list.
    """
    hours = views.select("hour_ts").distinct()
    bounds = views.agg(F.min("hour_ts").alias("lo"), F.max("hour_ts").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR")))
                          .alias("hour_ts"))
    return (spine.join(hours, "hour_ts", "left_anti")
            .select("hour_ts", cal.view_date("hour_ts").alias("view_date")))


def last_two_rows(views: DataFrame) -> DataFrame:
    """Raw rows of the last two deliveries of every hour delivered at least
    twice, with ``is_new`` true for the latest."""
    pairs = last_two_deliveries(views)
    wanted = pairs.select("hour_ts", F.explode(F.array(
        F.struct(F.col("new_at").alias("landed_at"), F.lit(True).alias("is_new")),
        F.struct(F.col("old_at").alias("landed_at"), F.lit(False).alias("is_new")))).alias("d"))
    return views.join(F.broadcast(wanted.select("hour_ts", "d.*")), DELIVERY_KEYS)


def redelivery_changes(views: DataFrame) -> DataFrame:
    """Pages whose counts differ between the last two deliveries of an hour."""
    rows = last_two_rows(views).select(*RAW_COLUMNS, "is_new").distinct()
    counted = F.coalesce("count_views", F.lit(0))
    return (rows.groupBy("hour_ts", "domain_code", "page_title")
            .agg(F.sum(F.when(~F.col("is_new"), counted)).alias("old_views"),
                 F.sum(F.when(F.col("is_new"), counted)).alias("new_views"))
            .where(~F.col("old_views").eqNullSafe(F.col("new_views"))))


def dump_quality_report(views: DataFrame) -> DataFrame:
    """Validation counts per hour of its latest delivery, repeats kept.

    Copies of each distinct row are counted once; every figure follows from
    these counts.
    """
    copies = latest_rows(views).groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    return copies.groupBy("hour_ts").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"),
        total(F.col("page_title").isNull()).alias("null_titles"),
        total(F.col("count_views").isNull()).alias("null_counts"),
        total(F.col("total_response_size").isNull()).alias("null_sizes"),
        total(F.col("count_views") > F.lit(2147483647)).alias("over_int32"),
        F.count_distinct("domain_code").alias("domains"))


def duplicate_dump_rows(views: DataFrame) -> DataFrame:
    """Rows that occur more than once identically (nulls equal), with how often."""
    return (views.groupBy(*RAW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def last_two_deliveries(views: DataFrame) -> DataFrame:
    """Per hour delivered at least twice: ``new_at`` (latest arrival) and
    ``old_at`` (the one before).  Built from distinct arrivals, one row each."""
    arrivals = (views.select(*DELIVERY_KEYS).distinct()
                .withColumn("pos", F.row_number().over(
                    Window.partitionBy("hour_ts").orderBy(F.desc("landed_at"))))
                .where(F.col("pos") <= 2))
    return (arrivals.groupBy("hour_ts")
            .agg(F.max(F.when(F.col("pos") == 1, F.col("landed_at"))).alias("new_at"),
                 F.max(F.when(F.col("pos") == 2, F.col("landed_at"))).alias("old_at"))
            .where(F.col("old_at").isNotNull()))
