"""Hourly dump text: parsing lines, quarantining bad lines.

A dump line is ``domain_code page_title count_views total_response_size``,
separated by single spaces.  Parsing is positional and tolerant: quotes are
ordinary characters, a number that is not a sign plus digits (or does not
fit 64 bits) becomes null, extra fields are ignored, and the first line of a
file is data (a header line simply parses to text with null numbers).  The
hour comes only from the file name, ``pageviews-yyyyMMdd-HH0000.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import INTEGER_PATTERN, strict_long
from pagetide.schemas import DUMP_LINE_FIELDS

# File name of an hourly dump; groups are year, month, day and hour.
# A match has them at fixed places.
DUMP_FILE_PATTERN = r"^pageviews-(\d{4})(\d{2})(\d{2})-(\d{2})0000\.gz$"

# Four fields, the last two of them numbers that fit 64 bits by their length.
PLAINLY_GOOD = r"\A[^ ]* [^ ]* [0-9]{1,18} [0-9]{1,18}\z"

LINE_KEYS = ["file_name", "line_no"]


def hour_from_file_name(name: Column | str) -> Column:
    """The hour a dump file covers, from its name; null when the name does not match."""
    n = F.col(name) if isinstance(name, str) else name
    places = [(11, 4), (15, 2), (17, 2), (20, 2)]
    parts = [F.substring(n, start, length).cast("int") for start, length in places]
    return F.when(n.rlike(DUMP_FILE_PATTERN),
                  F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0)))


def _fields(line: Column) -> Column:
    return F.split(line, " ")


def _field(fields: Column, i: int) -> Column:
    return F.nullif(F.try_element_at(fields, F.lit(i)), F.lit(""))


def is_blank(line: Column) -> Column:
    """True when the line has no character other than a space."""
    return ~line.rlike("[^ ]")


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Typed page-view rows from raw lines (file_name, line_no, line).

    Blank lines give no row.  Columns: file_name, line_no, hour_ts and the
    four dump fields, numbers as 64-bit integers.
    """
    fields = _fields(F.col("line"))
    names = [f.name for f in DUMP_LINE_FIELDS.fields]
    values = [_field(F.col("_f"), i + 1) for i in range(len(names))]
    parsed = (lines.where(~is_blank(F.col("line")))
              .withColumn("_f", fields)
              .select(*LINE_KEYS, hour_from_file_name("file_name").alias("hour_ts"),
                      values[0].alias(names[0]), values[1].alias(names[1]),
                      strict_long(values[2]).alias(names[2]),
                      strict_long(values[3]).alias(names[3])))
    return parsed


def bad_line_reason(line: Column) -> Column:
    """Why a line does not parse cleanly, or null for a good line."""
    fields = _fields(line)
    n = F.size(fields)

    def not_number(i: int) -> Column:
        v = F.try_element_at(fields, F.lit(i))
        return ~F.coalesce(v.rlike(INTEGER_PATTERN), F.lit(False)) | strict_long(v).isNull()

    return (F.when(is_blank(line), F.lit("blank"))
            .when(n < 4, F.lit("too_few_fields"))
            .when(n > 4, F.lit("too_many_fields"))
            .when(not_number(3), F.lit("bad_count"))
            .when(not_number(4), F.lit("bad_size")))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not parse into four fields with integer numbers,
    with the first reason that applies.

    Nearly all lines are plainly good, which one look tells; only the rest are
    taken apart."""
    good = F.coalesce(F.col("line").rlike(PLAINLY_GOOD), F.lit(False))
    reason = bad_line_reason(F.col("line"))
    return (lines.where(~good).select(*LINE_KEYS, "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Write bad lines in one folder per file, replacing those of the same files."""
    (bad.repartition("file_name").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path))


def distinct_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed rows with a known hour, identical rows (hour and four fields) once."""
    cols = ["hour_ts", *[f.name for f in DUMP_LINE_FIELDS.fields]]
    return parsed.where(F.col("hour_ts").isNotNull()).select(*cols).distinct()
