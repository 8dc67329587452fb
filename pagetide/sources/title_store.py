"""Store rows arranged by title, with an index for searching within titles.

The page store is arranged by hour, so the series of one page reads all of it.
Here the rows lie in the order of their title key, one folder per month, with a
Bloom filter for each block: a search for a key reads the few blocks that hold it.

The index lists every piece of three characters with the keys it occurs in.  A
search intersects the lists of the subject's pieces and looks at those keys only.
Keys are padded with two spaces, which no title has, so that each character begins
a piece and shorter subjects are found as beginnings of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.titles import normalize_text, title_key
from pagetide.schemas import STORE_COLUMNS

PIECE = 3
#: Keys that are looked up one by one; a search that finds more reads all blocks.
FEW_KEYS = 1000


def _key_id() -> Column:
    """Short stand-in for a key in the index.  Found keys are compared as text."""
    return F.xxhash64("title_key")


def write_title_store(rows: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write store rows and the index of their titles, replacing what is there.

    Rows without a title are left out.  ``tasks`` sets the number of key ranges.
    """
    keyed = (rows.select(*STORE_COLUMNS, title_key("page_title").alias("title_key"))
             .where(F.col("page_title").isNotNull()))
    ranges = [tasks] if tasks else []
    (keyed.withColumn("view_month", F.date_format("view_date", "yyyy-MM"))
     .repartitionByRange(*ranges, "view_month", "title_key")
     .sortWithinPartitions("view_month", "title_key", "hour_ts")
     .write.mode("overwrite").partitionBy("view_month")
     .option("parquet.bloom.filter.enabled#title_key", "true").parquet(f"{path}/rows"))

    keys = (keyed.select("title_key").distinct().select(_key_id().alias("key_id"), "title_key"))
    (keys.repartitionByRange(*ranges, "key_id").sortWithinPartitions("key_id")
     .write.mode("overwrite").parquet(f"{path}/keys"))
    padded = F.concat("title_key", F.lit(" " * (PIECE - 1)))
    pieces = F.transform(F.sequence(F.lit(1), F.length("title_key")),
                         lambda at: F.substr(padded, at, F.lit(PIECE)))
    (keys.where("title_key != ''")
     .select(F.explode(F.array_distinct(pieces)).alias("piece"), "key_id")
     .repartitionByRange(*ranges, "piece", "key_id").sortWithinPartitions("piece", "key_id")
     .write.mode("overwrite").parquet(f"{path}/pieces"))


def find_title_keys(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Every ``title_key`` that contains the subject, normalised alike."""
    wanted = normalize_text(subject)
    keys = spark.read.parquet(f"{path}/keys")
    if not wanted:
        return keys.select("title_key")
    pieces = spark.read.parquet(f"{path}/pieces")
    if len(wanted) < PIECE:
        found = pieces.where(F.col("piece").startswith(wanted)).select("key_id").distinct()
    else:
        parts = sorted({wanted[i:i + PIECE] for i in range(len(wanted) - PIECE + 1)})
        found = (pieces.where(F.col("piece").isin(parts)).groupBy("key_id")
                 .agg(F.count("*").alias("n")).where(F.col("n") >= len(parts)))
    return (keys.join(found, "key_id", "left_semi").where(F.col("title_key").contains(wanted))
            .select("title_key"))


def scan_title(spark: SparkSession, path: str, title: str) -> DataFrame:
    """Store rows whose title key equals that of ``title``."""
    return spark.read.parquet(f"{path}/rows").where(F.col("title_key") == normalize_text(title))


def scan_subject(spark: SparkSession, path: str, subject: str) -> DataFrame:
    """Store rows whose title key contains the subject."""
    rows, keys = spark.read.parquet(f"{path}/rows"), find_title_keys(spark, path, subject)
    few = [r["title_key"] for r in keys.limit(FEW_KEYS + 1).collect()]
    if len(few) <= FEW_KEYS:
        return rows.where(F.col("title_key").isin(few))
    return rows.join(keys, "title_key", "left_semi")
