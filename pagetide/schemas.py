"""Schemas of the text inputs and of the page store."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Positional schema of one hourly dump line (space-separated, four fields).
DUMP_LINE_FIELDS = StructType([
    StructField("domain_code", StringType(), True),
    StructField("page_title", StringType(), True),
    StructField("count_views", StringType(), True),
    StructField("total_response_size", StringType(), True),
])

# Typed page-view rows of one hour.
VIEWS = StructType([
    StructField("hour_ts", TimestampNTZType(), True),
    StructField("domain_code", StringType(), True),
    StructField("page_title", StringType(), True),
    StructField("count_views", LongType(), True),
    StructField("total_response_size", LongType(), True),
])

# Typed page-view rows with the arrival of the delivery they came in.
DELIVERY = StructType(VIEWS.fields + [StructField("landed_at", TimestampNTZType(), True)])

# Positional schema of the exclusion list.
BLACKLIST = StructType([
    StructField("domain_code", StringType(), True),
    StructField("page_title", StringType(), True),
])

# Columns of the page store, in order; partitioned by (view_date, hour).
STORE = StructType(VIEWS.fields + [
    StructField("rank", IntegerType(), True),
    StructField("year", StringType(), True),
    StructField("month", StringType(), True),
    StructField("day", StringType(), True),
    StructField("hour", StringType(), True),
    StructField("view_date", DateType(), True),
])

STORE_COLUMNS = [f.name for f in STORE.fields]
VIEW_COLUMNS = [f.name for f in VIEWS.fields]
STORE_PARTITIONS = ["view_date", "hour"]
