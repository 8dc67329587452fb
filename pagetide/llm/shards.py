"""Shards of near-equal size, with equal texts kept together.

Groups of equal texts are packed whole.  Only groups that matter for the
balance are packed one by one; the many small ones are first put together by
hash.  The number of parcels to pack is therefore bounded, whatever the size
of the corpus, and best-fit decreasing over them takes moments.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.working import stored

#: Parcels of small groups.  A group with more than a parcel's fair share of
#: the bytes is its own parcel, or several where it exceeds a shard; together
#: there are at most a few times as many.
PARCELS = 4096
#: Parts of a shard that are numbered side by side.
NUMBERED_PARTS = 512


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The bin of each parcel, packed by decreasing size into the fullest bin
    with room, or a new one.

    Bins are kept in order of the room they have left, so the tightest fit is
    found by bisection.
    """
    bins = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i], -1))
        left, chosen = room.pop(at) if at < len(room) else (capacity, len(room))
        bins[i] = chosen
        insort(room, (left - sizes[i], chosen))
    return bins


def pack(sizes: Sequence[int], shards: int) -> list[int]:
    """Bins for the smallest capacity at which the parcels fit into ``shards``."""
    low = max([-(-sum(sizes) // shards), *sizes])
    high = low + max([0, *sizes])
    while low < high:
        middle = (low + high) // 2
        if max(best_fit(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit(sizes, low)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of each document.

    ``size`` is the text's UTF-8 bytes plus one, and shards hold nearly equal
    sums of it.  Equal texts share a shard unless their sizes add up to more
    than a whole shard, in which case they are divided by ``doc_id``.  ``slot``
    numbers a shard's documents from 0 without gaps.  A null text counts as
    empty; one row per input row.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    # Texts that share a hash by chance are merely kept together.
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
        F.xxhash64("doc_id").alias("spread")), "shards")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]

    fair = max(1, total // PARCELS)
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
             .select("group", F.when(F.col("bytes") * shards > total, F.ceil(F.col("bytes") / fair))
                     .otherwise(1).alias("parts")))
    parcel = F.when(F.col("parts").isNull(), F.struct(
        F.lit(None).cast("long").alias("group"),
        F.pmod(F.col("group"), F.lit(PARCELS)).alias("part"))).otherwise(F.struct(
            F.col("group").alias("group"), F.pmod("spread", F.col("parts")).alias("part")))
    parcelled = rows.join(F.broadcast(large), "group", "left").withColumn("parcel", parcel)
    parcels = parcelled.groupBy("parcel").agg(F.sum("size").alias("bytes")).collect()
    bins = pack([p["bytes"] for p in parcels], shards)
    chosen = spark.createDataFrame([(p["parcel"], b) for p, b in zip(parcels, bins)],
                                   "parcel struct<group:bigint,part:bigint>, shard int")
    placed = stored(
        parcelled.join(F.broadcast(chosen), parcelled["parcel"].eqNullSafe(chosen["parcel"]))
        .select("doc_id", "size", "text_crc32", "shard",
                F.pmod("spread", F.lit(NUMBERED_PARTS)).alias("part"),
                F.monotonically_increasing_id().alias("row")), "shards")
    return number_slots(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def number_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: numbers within each shard, from 0 without gaps.

    Each part of a shard is numbered on its own, after the rows of the parts
    before it; there are ``NUMBERED_PARTS`` counts per shard to add up.
    """
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.selectExpr(
        "shard", "part", "sum(n) over (partition by shard order by part) - n as before")
    return (placed.join(F.broadcast(before), ["shard", "part"])
            .withColumn("slot", F.col("before") - 1 + F.expr(
                "row_number() over (partition by shard, part order by doc_id, row)")))


def write_shards(docs: DataFrame, shard: str, path: str) -> None:
    """Write documents as Parquet, one folder per value of the column ``shard``."""
    docs.write.partitionBy(shard).parquet(path)
