"""Allow and block rules for URLs, held in cascades of Bloom filters.

A rule is a host with an optional start of the path.  All keys that the
corpus's URLs could match are known, so a cascade can be exact for them: the
first filter holds the listed keys, the second the other keys that the first
one wrongly accepts, the third the listed keys that the second one accepts,
and so on until no key is misjudged.  The first filter is made so sharp that it
wrongly accepts no more keys than are listed; together the filters take a few
bytes per listed key, even for a huge corpus.  They travel inside the query, and
judging a URL needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.working import stored

HASHES = 6
#: Highest share of other keys that a filter wrongly accepts.
MAX_ERROR = 0.01
#: Largest filter that is put into a query; enough for millions of listed keys.
MAX_FILTER_BYTES = 16 << 20


@dataclass(frozen=True)
class Rule:
    """``host`` also covers its subdomains; ``path`` is the start of a path."""

    verdict: str
    host: str
    path: str = ""

    @property
    def key(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def candidate_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Every key under which one of the rules could cover this URL.

    These are the host and its parent domains, each with the starts of the
    path that are as long as some rule's.
    """
    labels = max((r.host.count(".") + 1 for r in rules), default=0)
    lengths = sorted({len(r.path) for r in rules})
    keys = [F.when(F.length(path) >= n,
                   F.concat(F.substring_index(host, ".", -k), F.substring(path, 1, n)))
            for k in range(1, labels + 1) for n in lengths]
    return F.array_distinct(F.array_compact(F.array(*keys))) if keys else F.array(F.lit(""))


def _positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(n_bits).cast("long"))
            for i in range(HASHES)]


def _accepts(bits: bytes, level: int, key: Column) -> Column:
    """Whether the Bloom filter of a level has all bits of a key set."""
    accepted = F.lit(True)
    for p in _positions(key, level, len(bits) * 8):
        byte = F.substr(F.lit(bits), (F.floor(p / 8) + 1).cast("int"), F.lit(1))
        value = F.conv(F.hex(byte), 16, 10).cast("int")
        accepted = accepted & (F.getbit(value, (p % 8).cast("int")) == 1)
    return accepted


@dataclass(frozen=True)
class Cascade:
    """Bloom filters by level; even levels hold listed keys, odd ones others."""

    levels: tuple[bytes, ...]

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed.

        The first level that rejects a key decides: it is not in that level's
        set, so it belongs to the other side.
        """
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            listed = (F.when(_accepts(self.levels[level], level, key), listed)
                      .otherwise(F.lit(level % 2 == 1)))
        return listed


def bits_per_key(error: float) -> float:
    """Filter bits per key at which a share ``error`` of other keys is accepted."""
    return -HASHES / math.log(1 - error ** (1 / HASHES))


def _bloom(keys: DataFrame, level: int, n_keys: int, error: float) -> bytes:
    """The bits of a Bloom filter over ``keys``, gathered as 64-bit words."""
    words = math.ceil(n_keys * bits_per_key(error) / 64) + 1
    if words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"{n_keys} listed keys need a filter of {words * 8} bytes; split the list")
    position = F.explode(F.array(*_positions(F.col("key"), level, words * 64)))
    found = (keys.select(position.alias("p"))
             .groupBy(F.floor(F.col("p") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p % 64 as int))")).alias("bits"))
             .toPandas())
    bits = np.zeros(words, dtype="<i8")
    bits[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bits.tobytes()


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade:
    """A cascade that tells listed keys from all others in ``universe``.

    Both have a column ``key`` of distinct values; listed keys outside the
    universe are harmless.  Every level leaves at most about one key in a
    hundred of one side to the next, so a few levels settle them all.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    levels: list[bytes] = []
    while (n := inside.count()) > 0:
        level = len(levels)
        error = min(MAX_ERROR, n / max(1, outside.count()))
        levels.append(_bloom(inside, level, n, error))
        inside, outside = outside.where(_accepts(levels[level], level, F.col("key"))), inside
    return Cascade(tuple(levels))


def judge_urls(pages: DataFrame, rules: Sequence[Rule],
               blocked_hosts: Sequence[str] = ()) -> DataFrame:
    """Verdict on each page's URL: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides.  A URL that no rule fits is blocked when
    its host or a parent domain is in ``blocked_hosts``, otherwise allowed, and
    has a null ``rule``.  A null URL, or one without ``://``, has an empty host
    and path and is allowed.  One row per input row, repeated rows included.
    """
    spark = pages.sparkSession
    hosts = [Rule("block", h) for h in blocked_hosts]
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("rule_keys", candidate_keys(F.col("host"), F.col("path"), rules))
              .withColumn("host_keys", candidate_keys(F.col("host"), F.col("path"), hosts)))
    universe = stored(judged.select(F.explode(F.concat("rule_keys", "host_keys")).alias("key"))
                      .distinct(), "url-keys")

    def cascade(keys: set[str]) -> Cascade:
        listed = spark.createDataFrame([(k,) for k in sorted(keys)], "key string")
        return build_cascade(universe, listed)

    allowed = cascade({r.key for r in rules if r.verdict == "allow"})
    blocked = cascade({r.key for r in rules if r.verdict == "block"})
    bad_hosts = cascade({r.key for r in hosts})

    fitting = F.filter("rule_keys", lambda k: allowed.contains(k) | blocked.contains(k))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"),
                                                                  k.alias("key"))))["key"]
    by_rule = F.when(blocked.contains(F.col("rule")), "block").otherwise("allow")
    by_host = F.when(F.exists("host_keys", bad_hosts.contains), "block").otherwise("allow")
    return (judged.withColumn("rule", longest)
            .select("page_id", "host", "path", "rule",
                    F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_host)
                    .alias("verdict")))
