"""Load requests: from typed start and end text to the hours to load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions import calendar as cal

#: Hours of about a year, the largest stretch that one task merges.
PIECE_HOURS = 8784


def _hour() -> F.Column:
    return F.expr("INTERVAL 1 HOUR")


def _bounds(requests: DataFrame) -> DataFrame:
    """``request_id, s, stop`` of each readable request: the sequence from ``s``
    to ``stop`` by the hour meets every hour to load."""
    s = cal.parse_exact_timestamp("start_text")
    e = cal.parse_exact_timestamp("end_text")
    stop = F.greatest(F.col("s"), F.col("e") + _hour() - F.expr("INTERVAL 1 MICROSECOND"))
    return (requests.select("request_id", s.alias("s"), e.alias("e"))
            .where(F.col("s").isNotNull() & F.col("e").isNotNull())
            .select("request_id", "s", stop.alias("stop")))


def hour_range(requests: DataFrame) -> DataFrame:
    """Hourly spine per request: ``1 + max(0, ceil((end - start) / 1 h))`` hours
    from the start, each floored to the hour.

    The start is always included and the end is reached or passed, so a
    reversed or empty range gives the start's hour alone.  A bound that is
    null or not exactly 'yyyy-MM-dd HH:mm:ss' yields nothing.  The stop of
    the sequence is ``max(start, end + 1 h - 1 us)``: the last step that
    still starts before the end plus one hour.
    """
    hours = _bounds(requests).select("request_id",
                                     F.explode(F.sequence(F.col("s"), "stop", _hour())).alias("t"))
    return hours.select("request_id", cal.hour_floor("t").alias("hour_ts"))


def _merged_runs(spans: DataFrame) -> DataFrame:
    """``first, last`` hour number of each run of hours that any span covers.

    Spans are cut at fixed bounds about a year apart and merged piece by piece:
    in order of their start, one begins a new run unless an earlier one reaches it.
    """
    piece = F.explode(F.sequence(F.floor(F.col("first") / PIECE_HOURS),
                                 F.floor(F.col("last") / PIECE_HOURS)))
    cut = (spans.distinct().withColumn("piece", piece).select(
        "piece", F.greatest("first", F.col("piece") * PIECE_HOURS).alias("first"),
        F.least("last", (F.col("piece") + 1) * PIECE_HOURS - 1).alias("last")))
    in_order = Window.partitionBy("piece").orderBy("first", "last")
    reach = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1))
    return (cut.withColumn("begins", begins)
            .withColumn("run", F.sum("begins").over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("piece", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("first", "last"))


def requested_hours(requests: DataFrame) -> DataFrame:
    """Every requested ``hour_ts`` once.

    Ranges are merged before they become hours, so equal and overlapping
    requests cost no more than one.
    """
    def into_hour(t: str) -> Column:
        return F.col(t) - cal.hour_floor(t)

    # The last step of the sequence falls into the last hour or the one before.
    last = cal.hour_number("stop") - (into_hour("stop") < into_hour("s")).cast("int")
    runs = _merged_runs(_bounds(requests).select(cal.hour_number("s").alias("first"),
                                                 last.alias("last")))
    return (runs.select(F.explode(F.sequence("first", "last")).alias("number"))
            .select(cal.hour_from_number("number").alias("hour_ts")))


def hour_runs(hours: DataFrame) -> list[tuple[dt.datetime, int]]:
    """Runs of consecutive hours as their first hour and length."""
    number = cal.hour_number("hour_ts")
    runs = _merged_runs(hours.select(number.alias("first"), number.alias("last")))
    return [(r["start"], r["n"]) for r in runs.orderBy("first").select(
        cal.hour_from_number("first").alias("start"),
        (F.col("last") - F.col("first") + 1).alias("n")).collect()]


def dump_file_name(hour_ts: F.Column) -> F.Column:
    """``pageviews-yyyyMMdd-HH0000.gz`` for an hour."""
    return F.concat(F.lit("pageviews-"), cal.compact_date(hour_ts), F.lit("-"),
                    cal.hour_text(hour_ts), F.lit("0000.gz"))


def dump_manifest(hours: DataFrame, base: str = "file:///landing") -> DataFrame:
    """File name and source URI of each requested hour:
    ``<base>/yyyy/yyyy-MM/pageviews-yyyyMMdd-HH0000.gz``."""
    name = dump_file_name(F.col("hour_ts"))
    uri = F.concat(F.lit(base.rstrip("/") + "/"), cal.year_text("hour_ts"), F.lit("/"),
                   cal.year_text("hour_ts"), F.lit("-"), cal.month_text("hour_ts"), F.lit("/"),
                   name)
    return hours.withColumns({"file_name": name, "uri": uri})


def pending_hours(hours: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct requested hours whose (year, month, day, hour) strings match no
    row of ``loaded``, with their calendar columns."""
    stamped = (hours.select("hour_ts").distinct()
               .withColumns(cal.calendar_columns("hour_ts")))
    done = loaded.select("year", "month", "day", "hour").distinct()
    return (stamped.join(done, ["year", "month", "day", "hour"], "left_anti")
            .select("hour_ts", "year", "month", "day", "hour", "view_date"))
