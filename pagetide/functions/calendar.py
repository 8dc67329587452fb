"""Calendar expressions over naive UTC timestamps (``timestamp_ntz``).

All functions here avoid the session time zone: ``date_trunc`` and friends
return zoned timestamps, which shift hours on daylight-saving days when the
session zone is not UTC.  Building values from their parts keeps the jobs
independent of that setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a timestamp in load requests: 'yyyy-MM-dd HH:mm:ss', exactly.
# Second 60 is left out, as it would be read as the next minute.
EXACT_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_exact_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' into timestamp_ntz; null when it does not fit."""
    t = _c(text)
    parts = [F.regexp_extract(t, EXACT_TIMESTAMP_PATTERN, i).cast("int") for i in range(1, 7)]
    return F.when(t.rlike(EXACT_TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*parts))


def utc_now() -> Column:
    """The current time as a naive UTC timestamp."""
    seconds = (F.unix_micros(F.current_timestamp()) / F.lit(10 ** 6).cast("decimal(7,0)")
               ).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def hour_floor(ts: Column | str) -> Column:
    """The timestamp with minutes, seconds and fractions dropped."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def view_date(ts: Column | str) -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(_c(ts))


def hour_number(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00, whatever the session time zone."""
    t = _c(ts)
    return F.unix_date(view_date(t)).cast("bigint") * 24 + F.hour(t)


def hour_from_number(number: Column | str) -> Column:
    """The hour that :func:`hour_number` gives this number."""
    day = F.date_from_unix_date(F.floor(_c(number) / 24).cast("int"))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.pmod(_c(number), F.lit(24)).cast("int"), F.lit(0), F.lit(0))


def minute_number(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00, whatever the session time zone."""
    return hour_number(ts) * 60 + F.minute(_c(ts))


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's day, as timestamp_ntz."""
    return view_date(ts).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _c(day)
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday is 2.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def epoch_bucket_start(day: Column | str, days: int) -> Column:
    """Start of the ``days``-long bucket holding a date, buckets aligned to 1970-01-01."""
    if days < 1:
        raise ValueError("bucket length must be at least one day")
    d = _c(day)
    offset = F.datediff(d, F.lit("1970-01-01").cast("date"))
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      (F.floor(offset / days) * days).cast("int"))


def _padded(part: Column, width: int) -> Column:
    return F.lpad(part.cast("string"), width, "0")


def year_text(ts: Column | str) -> Column:
    """'yyyy' of a naive timestamp."""
    return _padded(F.year(_c(ts)), 4)


def month_text(ts: Column | str) -> Column:
    """Zero-padded 'MM'."""
    return _padded(F.month(_c(ts)), 2)


def day_text(ts: Column | str) -> Column:
    """Zero-padded 'dd'."""
    return _padded(F.dayofmonth(_c(ts)), 2)


def hour_text(ts: Column | str) -> Column:
    """Zero-padded 'HH'."""
    return _padded(F.hour(_c(ts)), 2)


def compact_date(ts: Column | str) -> Column:
    """'yyyyMMdd'."""
    return F.concat(year_text(ts), month_text(ts), day_text(ts))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """The store's calendar stamp: 'yyyy', zero-padded 'MM', 'dd', 'HH', and the date.

    Built from the timestamp's fields, which for ``timestamp_ntz`` do not
    depend on the session time zone (``date_format`` would pass through it).
    """
    t = _c(ts)
    return {
        "year": year_text(t),
        "month": month_text(t),
        "day": day_text(t),
        "hour": hour_text(t),
        "view_date": view_date(t),
    }
