"""Personal data in texts: fixed patterns, then identifiers learned from context.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
They then serve as seeds: the two words in front of a seed form a context
pattern, a context that mostly introduces known identifiers is trusted, and
other values in trusted contexts are reported too, unless they are ordinary
words.  Scores pass between contexts and values over a few rounds.  Every word
that follows a context counts, but only contexts that can still be trusted are
looked up in the texts, so the pairs of all others are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.arrays import with_value
from pagetide.llm import spans as sp
from pagetide.llm.near_duplicates import sent_or_shuffled
from pagetide.llm.working import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the look-behinds keep the scan linear on long runs
# of letters or digits; they match what the plain patterns match.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: A number of at most 255, with any leading zeros.
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
VALID_IP = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"

#: Stands for each character of a known span, so that positions stay.
HIDDEN = "\ue000"
#: Words end at blanks and after signs that introduce a value.
BREAK = r"""\s+|(?<=[:=,;(<"])(?=\S)"""
#: What surrounds the value in a word.
EDGES = r"^[^\p{L}\p{N}\ue000]+|[^\p{L}\p{N}\ue000]+$"
#: Around a value that is not part of a longer one.
NOT_IN_WORD = r"(?<![\p{L}\p{N}\ue000]|[\p{L}\p{N}][._/@-])"
WORD_ENDS = r"(?![\p{L}\p{N}\ue000]|[._/@-][\p{L}\p{N}])"
#: Only letters, or a number of up to four digits with or without letters behind it.
WORD_LIKE = r"^(?:[\p{L}\p{M}'’-]++|[0-9]{1,4}+\p{L}*+)$"
#: Such a value is an ordinary word if less of its contexts are trusted.
WORD_SHARE = 0.2
#: One in so many texts is read first, to settle the contexts of ordinary words.
FIRST_PART = 8
#: Characters in front of a seed that are searched for its context.
CONTEXT_CHARS = 200


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn check: from the right, every second digit counts double."""
    from_right = F.reverse(digits)

    def weight(i: Column) -> Column:
        digit = F.substr(from_right, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda sum_, i: sum_ + weight(i))
    return total % 10 == 0


def pattern_spans(text: Column) -> Column:
    """Emails, IPs, cards and phones in this order, each kind by position."""
    def card_ok(s: Column) -> Column:
        digits = _digits(s["value"])
        return F.length(digits).between(16, 19) & passes_luhn(digits)

    return F.concat(
        sp.match_spans(text, EMAIL, "email"),
        F.filter(sp.match_spans(text, IP, "ip"), lambda s: s["value"].rlike(VALID_IP)),
        F.filter(sp.match_spans(text, CARD, "card"), card_ok),
        F.filter(sp.match_spans(text, PHONE, "phone"),
                 lambda s: F.length(_digits(s["value"])).between(8, 15)))


def hide(text: Column, found: Column) -> Column:
    """The text with every character of the spans replaced."""
    places = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"),
                                                                s["end"].alias("end"))))
    return with_value(places, lambda p: sp.replace_spans(
        text, p, lambda n, begins: F.repeat(F.lit(HIDDEN), n)))


def _context_id(first: Column, second: Column) -> Column:
    """Identifies two words; known spans in them are all alike.  Null if one is missing."""
    def alike(word: Column) -> Column:
        return F.when(word.contains(HIDDEN), F.regexp_replace(word, f"{HIDDEN}+", HIDDEN)
                      ).otherwise(word)

    return F.when((first != "") & (second != ""), F.xxhash64(alike(first), alike(second)))


def seeds_in_context(rows: DataFrame) -> DataFrame:
    """Distinct ``context, value, kind`` of the known spans."""
    seeds = rows.select("hidden", F.explode("base").alias("s"))
    start = F.greatest(F.col("s.start") - CONTEXT_CHARS, F.lit(0))
    before = F.substr(F.col("hidden"), start + 1, F.col("s.start") - start)
    # The last word is the one that the span is in.
    words = F.split(F.lower(F.concat(F.lit("  "), before, F.lit(HIDDEN))), BREAK)
    return (seeds.select("s.value", "s.kind", words.alias("w"))
            .select(_context_id(F.get("w", F.size("w") - 3), F.get("w", F.size("w") - 2))
                    .alias("context"), "value", "kind")
            .where("context is not null").groupBy("context", "value")
            .agg(F.min("kind").alias("kind")))


def words_in_context(rows: DataFrame) -> DataFrame:
    """``row, context, word`` of every word."""
    n = F.size("words")
    return (rows.select("row", F.split("hidden", BREAK).alias("words"),
                        F.concat(F.array(F.lit(""), F.lit("")), F.split(F.lower("hidden"), BREAK))
                        .alias("lower"))
            .select("row", F.inline(F.arrays_zip(F.slice("lower", 1, n).alias("first"),
                                                 F.slice("lower", 2, n).alias("second"),
                                                 F.col("words").alias("word"))))
            .select("row", _context_id(F.col("first"), F.col("second")).alias("context"), "word"))


def following(rows: DataFrame, contexts: DataFrame) -> DataFrame:
    """Distinct ``context, value`` of the words after the contexts, known spans left out."""
    value = F.regexp_replace("word", EDGES, "").alias("value")
    return stored(words_in_context(rows)
                  .join(sent_or_shuffled(contexts.select("context")), "context", "left_semi")
                  .select("context", value).where(~F.col("value").contains(HIDDEN)).distinct(),
                  "followers")


def trusted_contexts(rows: DataFrame, seeds: DataFrame, known: DataFrame, min_seeds: int,
                     min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """``context, kind, mass, confidence`` of the trusted contexts, and the distinct
    ``context, value`` that follow them and a few other contexts.

    More values can only lower a context's confidence.  Those that too many
    values follow in a part of the texts are therefore settled, and only the
    others are looked up in all texts.
    """
    of_kind = [F.sum(F.when(F.col("kind") == k, F.col("score"))) for k in KINDS]
    best = F.array_max(F.array(*[F.struct(F.coalesce(s, F.lit(0.0)).alias("mass"),
                                          F.lit(k).alias("kind")) for s, k in zip(of_kind, KINDS)]))
    likely = stored(known.groupBy("context").agg(best.alias("best")).select("context", "best.*")
                    .where(F.col("mass") >= min_seeds), "contexts")

    def confident(contexts: DataFrame, followers: DataFrame) -> DataFrame:
        n = (followers.select("context").union(seeds.select("context"))
             .groupBy("context").agg(F.count("*").alias("n")))
        share = F.coalesce(F.col("mass") / F.col("n"), F.lit(1.0)).alias("confidence")
        return stored(contexts.join(n, "context", "left").select("context", "kind", "mass", share)
                      .where(F.col("confidence") >= min_confidence), "contexts")

    part = rows.where(F.col("row") % FIRST_PART == 0)
    open_ = confident(likely, following(part, likely))
    followers = following(rows, open_)
    return confident(open_, followers), followers


def ordinary_words(places: DataFrame, values: DataFrame, followers: DataFrame,
                   trusted: DataFrame) -> DataFrame:
    """``value`` of the words that stand in all sorts of contexts.

    Only the share of trusted contexts counts, so it doesn't matter how large the
    corpus is.  Contexts are counted by sketches, so frequent words are not
    written out.
    """
    words = sent_or_shuffled(values.select("value").where(F.col("value").rlike(WORD_LIKE)))
    total = places.join(words, "value").groupBy("value").agg(
        F.approx_count_distinct("context", 0.02).alias("contexts"))
    introduced = (followers.join(trusted.select("context"), "context").groupBy("value")
                  .agg(F.count("*").alias("trusted")))
    return (total.join(introduced, "value")
            .where(F.col("trusted") < WORD_SHARE * F.col("contexts")).select("value"))


def discover_identifiers(rows: DataFrame, rounds: int, min_seeds: int,
                         min_confidence: float) -> DataFrame | None:
    """``row, context, value, kind, score`` wherever a value stands that trusted
    contexts introduce; None if there is none.

    A context is trusted for the kind it introduces most often, with the share
    of its distinct values known to be of that kind, once it has introduced
    ``min_seeds`` of them.
    """
    seeds = stored(seeds_in_context(rows), "seeds")
    first = seeds.withColumn("score", F.lit(1.0))
    known, found = first, None
    for _ in range(rounds):
        trusted, followers = trusted_contexts(rows, seeds, known, min_seeds, min_confidence)
        values = stored(followers.where("value <> ''").join(trusted, "context").groupBy("value")
                        .agg(F.max_by("kind", "confidence").alias("kind"),
                             F.max("confidence").alias("score")), "values")
        if values.isEmpty():
            return None
        places = words_in_context(rows).select(
            "row", "context", F.regexp_replace("word", EDGES, "").alias("value"))
        ordinary = ordinary_words(places, values, followers, trusted)
        named = values.join(ordinary, "value", "left_anti")
        found = stored(places.join(sent_or_shuffled(named), "value"), "places")
        known = first.unionByName(found.where("context is not null")
                                  .select("context", "value", "kind", "score").distinct())
    return found


def find_personal_data(docs: DataFrame, rounds: int = 3, min_seeds: int = 3,
                       min_confidence: float = 0.6) -> DataFrame:
    """Personal data of each document: ``doc_id, base, learned``.

    ``base`` holds the spans of the fixed patterns, ``learned`` those found by
    context, which never overlap them.  One row per input row, repeated rows
    included; a null or empty text has no spans; a null ``doc_id`` is kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The row number is written with the rows, so it stays the same from here on.
    rows = stored(docs.select("doc_id", text.alias("text"), pattern_spans(text).alias("base"))
                  .select(F.monotonically_increasing_id().alias("row"), "doc_id", "base",
                          hide(F.col("text"), F.col("base")).alias("hidden")), "personal-data")
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    found = discover_identifiers(rows, rounds, min_seeds, min_confidence)
    if found is None:
        return rows.select("doc_id", "base", none.alias("learned"))

    quoted = F.concat(F.lit(r"\Q"), F.replace("value", F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                      F.lit(r"\E"))
    pattern = F.concat(F.lit(NOT_IN_WORD), quoted, F.lit(WORD_ENDS))
    learned = (found.select("row", "value", "kind").distinct()
               .join(rows.select("row", "hidden"), "row")
               .select("row", "kind",
                       F.explode(sp.match_spans(F.col("hidden"), pattern, "")).alias("s"))
               .select("row", F.struct("s.start", "s.end", "kind", "s.value").alias("s"))
               .groupBy("row").agg(F.array_sort(F.collect_list("s")).alias("learned")))
    return (rows.join(learned, "row", "left")
            .select("doc_id", "base", F.coalesce("learned", none).alias("learned")))
