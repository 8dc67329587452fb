"""Smallest and largest daily views over spans of 1, 2, 4, 8 ... days.

Two spans that overlap cover any period as long as the longest span, and a longer
one takes a few more.  So the swing of every page within any period comes from two
rows per page, and its days are not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.trends import PAGE

#: A page seen on a single day has a row for every span that covers it.
LONGEST_SPAN = 64


def write_extremes(daily: DataFrame, path: str, longest: int = LONGEST_SPAN) -> None:
    """Write the extremes of daily totals (``view_date``, page, ``views``), one
    folder per span, replacing what is there.

    A span is made of two halves, which are read back from the folder before.
    """
    spark = daily.sparkSession
    level = (daily.groupBy(*PAGE, F.unix_date("view_date").alias("first_day"))
             .agg(F.min("views").alias("min_views"), F.max("views").alias("max_views")))
    span = 1
    while True:
        (level.withColumn("span", F.lit(span)).repartitionByRange("first_day", *PAGE)
         .sortWithinPartitions("first_day", *PAGE)
         .write.mode("overwrite" if span == 1 else "append").partitionBy("span").parquet(path))
        if span >= longest:
            return
        half = spark.read.schema(level.schema).parquet(f"{path}/span={span}")
        starts = F.explode(F.array("first_day", F.col("first_day") - span))
        level = (half.withColumn("first_day", starts).groupBy(*PAGE, "first_day")
                 .agg(F.min("min_views").alias("min_views"), F.max("max_views").alias("max_views")))
        span *= 2


def covering_spans(first: int, last: int, longest: int) -> tuple[int, list[int]]:
    """A span and the first days at which it covers the days ``first`` to ``last``."""
    n = last - first + 1
    span = min(1 << (n.bit_length() - 1), longest)
    return span, sorted({*range(first, last - span + 2, span), last - span + 1})


def page_extremes(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """``min_views, max_views, spread`` of each page with views from the first to
    the last day, both included."""
    rows = spark.read.parquet(path)
    longest = rows.agg(F.max("span")).first()[0] or 1
    first, last = ((dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days
                   for d in (first_day, last_day))
    span, starts = covering_spans(first, last, longest) if first <= last else (1, [])
    return (rows.where((F.col("span") == span) & F.col("first_day").isin(starts))
            .groupBy(*PAGE).agg(F.min("min_views").alias("min_views"),
                                F.max("max_views").alias("max_views"))
            .withColumn("spread", F.col("max_views") - F.col("min_views")))
