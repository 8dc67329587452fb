"""Quality rules whose cut-offs follow each language and source.

Per document a few ratios are measured.  Mergeable quantile sketches give the
spread of each ratio per language and source, and a document is rejected when
it lies far outside the middle half of its peers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.arrays import with_value
from pagetide.llm.working import stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Ratio:
    """A measured ratio.  ``slack`` is the least distance from the middle half
    that counts as unusual, so a group of near-identical documents rejects
    nothing for a trifle."""

    name: str
    value: Column
    slack: float


def ratios() -> list[Ratio]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        Ratio("word_length", F.col("word_chars") / n, 4.0),
        Ratio("symbols", F.col("n_symbols") / n, 0.25),
        Ratio("repeated_lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.4),
        Ratio("repeated_words", F.col("n_repeat_words") / n, 0.3),
    ]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Windows are compared by a 64-bit hash.  Sorted by hash, equal windows are
    neighbours; their starts, sorted again, give the words they cover.
    """
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                           lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    def covered(starts: Column) -> Column:
        return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                           lambda s, i: F.struct(
                               i.alias("last"),
                               (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
                           lambda s: s["n"])

    def repeated(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = with_value(by_hash, lambda a: F.transform(a, lambda x, k: F.when(
            (x["h"] == F.get(a, k - 1)["h"]) | (x["h"] == F.get(a, k + 1)["h"]), x["i"])))
        return covered(F.sort_array(F.array_compact(starts)))

    def count(hashes: Column) -> Column:
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
                .otherwise(repeated(hashes)))

    return (F.when(F.size(words) < 4, F.lit(0))
            .otherwise(with_value(words, lambda w: with_value(windows(w), count))))


def measure(docs: DataFrame) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeats.

    Words are runs without white space.  A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.select("doc_id", "lang", "source", text.alias("text"), words.alias("words"),
                        lines.alias("lines"))
            .select("doc_id", "lang", "source",
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long")
                    .alias("n_symbols"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                    .alias("n_dup_lines"),
                    F.size("lines").cast("long").alias("n_lines"),
                    _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))


def thresholds(measured: DataFrame, reach: float, min_docs: int) -> DataFrame:
    """Bounds per language and source: ``lang, source, low_*, high_*``.

    A group of fewer than ``min_docs`` documents takes the bounds of its
    language, and a small language those of the whole corpus.  One rollup
    merges the same sketches upwards.
    """
    checks = ratios()
    levels = (measured.select(
        F.struct("lang").alias("lang"), F.struct("source").alias("source"),
        *[r.value.cast("double").alias(r.name) for r in checks])
        .rollup("lang", "source")
        .agg(F.count("*").alias("n"),
             *[F.kll_sketch_agg_double(r.name).alias(r.name) for r in checks]))
    bounds = []
    for r in checks:
        q1, q3 = (F.kll_sketch_get_quantile_double(r.name, F.lit(q)) for q in (0.25, 0.75))
        margin = F.greatest((q3 - q1) * reach, F.lit(r.slack))
        bounds += [(q1 - margin).alias(f"low_{r.name}"), (q3 + margin).alias(f"high_{r.name}")]
    levels = levels.select("lang", "source", "n", F.struct(*bounds).alias("b"))
    own = levels.where("lang is not null and source is not null")
    by_lang = levels.where("lang is not null and source is null")
    overall = levels.where("lang is null").select(F.col("b").alias("b_all"))
    return (own.join(by_lang.select("lang", F.col("n").alias("n_lang"), F.col("b").alias("b_lang")),
                     "lang")
            .join(F.broadcast(overall))
            .select("lang.lang", "source.source",
                    F.when(F.col("n") >= min_docs, F.col("b"))
                    .when(F.col("n_lang") >= min_docs, F.col("b_lang"))
                    .otherwise(F.col("b_all")).alias("b"))
            .select("lang", "source", "b.*"))


def judge_quality(docs: DataFrame, reach: float = 6.0, min_docs: int = 100) -> DataFrame:
    """Counts and verdict per document.

    ``base_failed`` marks texts of fewer than 50 words, or with more than half
    of their words in repeated windows.  ``kept`` is false for those, and for
    documents with a ratio more than ``reach`` times the middle half's width
    outside it, for their language and source.  A null language or source is a
    group like any other.  One row per input row, repeated rows included.
    """
    measured = stored(measure(docs), "quality")
    bounds = thresholds(measured, reach, min_docs)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for r in ratios():
        usual = usual & r.value.between(F.col(f"low_{r.name}"), F.col(f"high_{r.name}"))
    m, b = measured.alias("m"), bounds.alias("b")
    return (m.join(b, F.col("m.lang").eqNullSafe(F.col("b.lang"))
                   & F.col("m.source").eqNullSafe(F.col("b.source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & usual).alias("kept")))
