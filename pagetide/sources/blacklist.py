"""The exclusion list: a two-column, space-separated text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators.ranking import usable_pairs
from pagetide.schemas import BLACKLIST


def scan_blacklist_file(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read the exclusion list with its positional schema; quoting off.

    The first line is data unless ``header`` is set: a stray header costs a
    pair that matches nothing, while the opposite mistake would drop a real
    entry.
    """
    return (spark.read.schema(BLACKLIST)
            .option("sep", " ").option("quote", "").option("header", header)
            .option("mode", "PERMISSIVE")
            .csv(path))


def scan_blacklist(blacklist: DataFrame) -> DataFrame:
    """Distinct usable pairs, values kept byte for byte."""
    return usable_pairs(blacklist)
