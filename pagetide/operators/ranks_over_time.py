"""How pages move through the stored top ranks from hour to hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal
from pagetide.operators.trends import PAGE, views_or_zero


def next_to_hour_before(store: DataFrame) -> DataFrame:
    """Each page's rank next to its rank one hour earlier.

    One row per page and hour in which it is stored or was an hour before:
    ``hour_ts, domain_code, page_title, rank, before, is_stored, was_stored``.
    Every stored row counts for its own hour and for the next, so no join is
    needed.  Rows are dealt by hour and domain, whose pages are few, and later
    steps per hour and domain need no further shuffle.  A page that holds two
    ranks in an hour has the better one.
    """
    rank, unknown = F.col("rank").cast("int"), F.lit(None).cast("int")
    own = F.struct(F.col("hour_ts"), rank.alias("rank"), unknown.alias("before"),
                   F.lit(True).alias("is_stored"))
    later = F.struct((F.col("hour_ts") + F.expr("INTERVAL 1 HOUR")).alias("hour_ts"),
                     unknown.alias("rank"), rank.alias("before"), F.lit(False).alias("is_stored"))
    return (store.where("hour_ts IS NOT NULL AND domain_code IS NOT NULL")
            .select(*PAGE, F.explode(F.array(own, later)).alias("at")).select(*PAGE, "at.*")
            .repartition("hour_ts", "domain_code").groupBy("hour_ts", *PAGE)
            .agg(F.min("rank").alias("rank"), F.min("before").alias("before"),
                 F.bool_or("is_stored").alias("is_stored"),
                 F.bool_or(~F.col("is_stored")).alias("was_stored")))


def hourly_rank_changes(store: DataFrame) -> DataFrame:
    """Each page-hour's rank next to its rank one hour earlier in the same domain.

    Hours in which a domain stored nothing are left out.
    """
    hour = Window.partitionBy("hour_ts", "domain_code")
    return (next_to_hour_before(store)
            .withColumn("active", F.bool_or("is_stored").over(hour)).where("active")
            .select("hour_ts", *PAGE, "rank", F.col("before").alias("prev_rank"),
                    (F.col("before") - F.col("rank")).alias("change")))


def top_rank_streaks(store: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours a page stays in the store.

    Gaps and islands: within a run, hour number minus row number is constant.
    """
    per_hour = store.groupBy("hour_ts", *PAGE).agg(
        F.sum(views_or_zero()).alias("views"), F.min("rank").alias("best_rank"))
    w = Window.partitionBy(*PAGE).orderBy("hour_ts")
    islands = per_hour.withColumn("run", cal.hour_number("hour_ts") - F.row_number().over(w))
    return (islands.groupBy(*PAGE, "run")
            .agg(F.min("hour_ts").alias("start_hour"), F.max("hour_ts").alias("end_hour"),
                 F.count(F.lit(1)).cast("bigint").alias("hours"),
                 F.sum("views").cast("bigint").alias("views"),
                 F.min("best_rank").cast("int").alias("best_rank"))
            .drop("run"))


def first_seen_in_store(store: DataFrame) -> DataFrame:
    """Each page's first stored hour, its best rank then, and that row's count."""
    first = F.min(F.struct("hour_ts", "rank", "count_views"))
    return (store.groupBy(*PAGE).agg(first.alias("f"))
            .select(*PAGE, F.col("f.hour_ts").alias("first_hour"),
                    F.col("f.rank").cast("int").alias("first_rank"),
                    F.col("f.count_views").alias("first_views")))


def rank_volatility(store: DataFrame) -> DataFrame:
    """Per domain and day: hours that can be compared with the one before, and the
    mean number of pages that entered and moved in them.

    Midnight is compared with 23:00 of the day before.
    """
    hours = (next_to_hour_before(store).groupBy("hour_ts", "domain_code")
             .agg(F.bool_or("is_stored").alias("active"), F.bool_or("was_stored").alias("compared"),
                  F.count_if(F.col("is_stored") & ~F.col("was_stored")).alias("entered"),
                  F.count_if(F.col("before") != F.col("rank")).alias("moved"))
             .where("active"))
    return hours.groupBy(cal.view_date("hour_ts").alias("view_date"), "domain_code").agg(
        F.count_if("compared").alias("compared_hours"),
        F.avg(F.when(F.col("compared"), F.col("entered"))).alias("avg_entered"),
        F.avg(F.when(F.col("compared"), F.col("moved"))).alias("avg_moved"))
