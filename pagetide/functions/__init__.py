"""Column expressions shared by the jobs (titles, calendar, numbers)."""

from pagetide.functions.calendar import (
    calendar_columns,
    day_start,
    epoch_bucket_start,
    hour_floor,
    parse_exact_timestamp,
    view_date,
    week_start,
)
from pagetide.functions.numbers import abs_variation, pct_variation, strict_long
from pagetide.functions.titles import normalize_text, row_key, title_key

__all__ = [
    "abs_variation",
    "calendar_columns",
    "day_start",
    "epoch_bucket_start",
    "hour_floor",
    "normalize_text",
    "parse_exact_timestamp",
    "pct_variation",
    "row_key",
    "strict_long",
    "title_key",
    "view_date",
    "week_start",
]
