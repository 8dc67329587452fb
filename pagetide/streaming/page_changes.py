"""Daily views and their change from day to day, kept by differences.

``stream_page_changes`` compares each landed hour with what was known of it and
writes the signed difference per page and day.  A day's total is the sum of its
differences, so a corrected hour costs as much as its own rows, whatever else the
day holds.

``stream_daily_variation`` reads these differences as a stream of its own.  It keeps
the days of each page as state, and reports the days whose change over the day
before is affected: those with a difference, and the next day of the same page.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.utils import AnalysisException

from pagetide import tables
from pagetide.functions.numbers import abs_variation, pct_variation
from pagetide.operators import deliveries, ranking, trends
from pagetide.operators.trends import PAGE
from pagetide.sources.store import is_missing
from pagetide.streaming.streams import delivery_stream, on_days

# State is updated in Python processes that need not have this package installed:
# ship this module's classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: ``places`` counts stored rows: a page-day without any is gone, even if its
#: views are 0.  A row without a place only says that the batch had the hour.
VERSIONS = ("hour_ts timestamp_ntz, domain_code string, page_title string, views long, "
            "places long, view_date date, batch long")
CHANGES = ("view_date date, domain_code string, page_title string, views long, places long, "
           "batch long")
#: A missing title among the keys of the state.
NO_TITLE = "\0"
STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _hour_rows(batch: DataFrame, latest: DataFrame, blacklist: DataFrame,
               epoch: int) -> DataFrame:
    """Stored views per page of each hour in a batch, and one row per hour.
    ``latest`` has the latest delivery of each hour."""
    views = trends.views_or_zero()
    pages = (ranking.top_pages_per_hour(batch, blacklist, latest=latest)
             .groupBy("hour_ts", *PAGE)
             .agg(F.sum(views).alias("views"), F.count("*").alias("places")))
    hours = latest.select("hour_ts").withColumns(
        {"views": F.lit(0).cast("long"), "places": F.lit(0).cast("long")})
    return (pages.unionByName(hours, allowMissingColumns=True)
            .withColumns({"view_date": F.to_date("hour_ts"), "batch": F.lit(epoch).cast("long")}))


def _known_rows(spark: SparkSession, path: str, hours: DataFrame, epoch: int) -> DataFrame:
    """Rows of the latest version of ``hours`` before a batch.

    A batch that runs again must see what it saw first, so later versions and its
    own don't count.
    """
    try:
        known = spark.read.schema(VERSIONS).parquet(path).where(F.col("batch") < epoch)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], VERSIONS)
        raise
    known = (known.where(on_days(hours))
             .join(F.broadcast(hours), ["view_date", "hour_ts"], "left_semi"))
    last = F.max("batch").over(Window.partitionBy("hour_ts"))
    return known.withColumn("last", last).where(F.col("batch") == F.col("last")).drop("last")


def record_changes(batch: DataFrame, blacklist: DataFrame, versions_path: str,
                   changes_path: str, epoch: int) -> None:
    """Write what one batch of deliveries holds and changes, each in its own place,
    so that the batch may run again.  An empty batch writes nothing."""
    spark, at = batch.sparkSession, F.lit(epoch).cast("long")
    # Each use of a batch reads its files again, so its hours are kept.
    latest = deliveries.latest_deliveries(batch).checkpoint(eager=True)
    if latest.isEmpty():
        return
    new = _hour_rows(batch, latest, blacklist, epoch).checkpoint(eager=True)
    (new.repartition("view_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("view_date", "batch")
     .parquet(versions_path))
    hours = latest.select(F.to_date("hour_ts").alias("view_date"), "hour_ts")
    old = _known_rows(spark, versions_path, hours, epoch)
    minus = old.withColumns({c: -F.col(c) for c in ("views", "places")})
    changes = (new.unionByName(minus).where(F.col("places") != 0).groupBy("view_date", *PAGE)
               .agg(F.sum("views").alias("views"), F.sum("places").alias("places"))
               .where("views != 0 or places != 0"))
    (changes.withColumn("batch", at).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(changes_path))


def stream_page_changes(spark: SparkSession, landing: str, blacklist: DataFrame,
                        versions_path: str, changes_path: str, checkpoint: str) -> DataFrame:
    """Write the differences that delivery files make to the daily views of pages.

    A batch that runs again after a failure replaces its own versions and
    differences.  Returns the daily totals.
    """
    tables.shared_dir(spark)
    pairs = ranking.usable_pairs(blacklist).checkpoint(eager=True)

    def compare(batch: DataFrame, epoch: int) -> None:
        record_changes(batch, pairs, versions_path, changes_path, epoch)

    (delivery_stream(spark, landing).writeStream.foreachBatch(compare)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())
    return daily_totals(spark, changes_path)


def daily_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """Daily stored views per page as the sum of all differences."""
    return (spark.read.schema(CHANGES).parquet(changes_path).groupBy("view_date", *PAGE)
            .agg(F.sum("views").alias("views"), F.sum("places").alias("places"))
            .where("places > 0").drop("places"))


class PageDays(StatefulProcessor):
    """Days of one page: reports those whose day before or views have changed."""

    def __init__(self, min_views: int):
        self.min_views = min_views

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day int", "views long, places long")
        self.batch = handle.getValueState("batch", "batch long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        changes = pd.concat(list(rows)).sort_values("batch")
        applied = self.batch.get()[0] if self.batch.exists() else -1
        # A batch that was written again is known already.
        changes = changes[changes["batch"] > applied]
        if changes.empty:
            return
        days = {day: tuple(total) for (day,), total in self.days.iterator()}
        for day, views, places in zip(changes["day"], changes["views"], changes["places"]):
            old = days.get(day, (0, 0))
            days[day] = (old[0] + int(views), old[1] + int(places))
        changed = {int(d) for d in changes["day"]}
        for day in changed:
            if days[day][1] > 0:
                self.days.updateValue((day,), days[day])
            elif self.days.containsKey((day,)):
                self.days.removeKey((day,))
        self.batch.update((int(changes["batch"].max()),))

        found, before, after_change = [], (None, None), False
        for day in sorted(days):
            views, places = days[day]
            kept = places > 0 and views >= self.min_views
            if day in changed or kept and after_change:
                reported = (views, *before) if kept else (None, None, None)
                found.append((*key, day, *reported))
            after_change = day in changed or after_change and not kept
            before = (day, views) if kept else before
        yield pd.DataFrame(found, columns=REPORTED_COLUMNS).astype(
            {c: "Int64" for c in REPORTED_COLUMNS[2:]})

    def close(self) -> None:
        pass


REPORTED = ("domain_code string, page_title string, day int, views long, prev_day int, "
            "prev_views long")
REPORTED_COLUMNS = [c.split()[0] for c in REPORTED.split(", ")]


def stream_daily_variation(spark: SparkSession, changes_path: str, reports_path: str,
                           checkpoint: str, domain: str = "fr", min_views: int = 11) -> DataFrame:
    """Each page-day's change over the page's day before, from a stream of differences.

    Days with fewer than ``min_views`` are passed over.  Returns the table as it
    stands: the last report of every page-day, without those withdrawn.  The state
    of pages lies in RocksDB, which Spark needs for state with several parts.
    """
    changes = (trends.filter_domain(spark.readStream.schema(CHANGES).parquet(changes_path), domain)
               .select("domain_code", F.coalesce("page_title", F.lit(NO_TITLE)).alias("page_title"),
                       F.unix_date("view_date").alias("day"), "views", "places", "batch"))
    reports = changes.groupBy(*PAGE).transformWithStateInPandas(
        PageDays(min_views), REPORTED, outputMode="Update", timeMode="None")

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("batch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(reports_path))

    provider = spark.conf.get(STORE_PROVIDER)
    spark.conf.set(STORE_PROVIDER, ROCKSDB)
    try:
        query = (reports.writeStream.foreachBatch(write).outputMode("update")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STORE_PROVIDER, provider)
    query.awaitTermination()

    last = (spark.read.schema(f"{REPORTED}, batch long").parquet(reports_path)
            .groupBy(*PAGE, "day").agg(F.max_by(
                F.struct("views", "prev_day", "prev_views"), "batch").alias("last"))
            .select(*PAGE, "day", "last.*").where("views is not null"))
    return (last.withColumn("variation", pct_variation("views", "prev_views"))
            .select("domain_code", F.nullif("page_title", F.lit(NO_TITLE)).alias("page_title"),
                    F.date_from_unix_date("day").alias("view_date"), "views",
                    F.date_from_unix_date("prev_day").alias("prev_date"), "prev_views",
                    "variation", abs_variation("variation").alias("abs_variation")))
