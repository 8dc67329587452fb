"""Credentials left in texts, and how widely each one is copied.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Other long random-looking tokens are judged by ownership over the whole
corpus: one that several owners publish, or one owner in many repositories, is
a copied example.  One that a single owner has in a few repositories looks like
a live credential and is reported too.  Identifiers, slugs and paths made of
words, numbers and dates are not random.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.arrays import with_value
from pagetide.llm import spans as sp
from pagetide.llm.near_duplicates import sent_or_shuffled
from pagetide.llm.working import stored

KINDS = ("assign", "access", "hex")

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
          r"""[A-Za-z0-9+/_.=-]+""")
#: The assigned value: what follows the first separator and quote.
ASSIGNED = r"""^[A-Za-z_]+["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
#: A long token of the alphabet of encoded keys, with digits and letters.
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
MIN_RANDOM_CHARS = 20
MIN_RANDOM_DIGITS = 4

#: Web addresses, with or without their scheme, from ``://`` or the top domain on.
ADDRESS = r"""(?:://|\.[a-z]{2,12}+/)[^\s"'<>(){}\[\],;|\\`]*+"""
_UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
#: A word, a number, or a short mix such as ``v2``, ``3rd`` or a time stamp.
_PLAIN = (rf"(?:{_UUID}|[A-Z]++|[A-Za-z][a-z]*+(?:[A-Z][a-z]{{2,}}+)*+[0-9]{{0,4}}+"
          r"|[0-9]++[a-z]{0,2}+|[0-9]{8}T[0-9]{4,6}+Z?+)(?![A-Za-z0-9])")
#: UUIDs, and plain parts in a row with a UUID, longer word or date among them.
#: Keys in short groups have neither.
READABLE = (rf"^[/_=-]*+(?:[A-Za-z_]++=)?+(?:{_UUID}"
            rf"|(?=.*(?:{_UUID}|[A-Za-z]{{5}}|(?:19|20)[0-9]{{2}}[/_-]?[01][0-9]))"
            rf"{_PLAIN}(?:[/_-]++{_PLAIN})++)[/_=-]*+$")

#: Assigned values of letters alone, or digits alone, are words and numbers.
MIXED = r"(?=.*[A-Za-z])(?=.*[0-9])"

#: An owner uses a live credential in a few repositories; examples spread further.
MAX_LIVE_REPOSITORIES = 10

PLACEHOLDER = "[credential removed]"


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns by start, then by kind as listed."""
    assigned = F.filter(sp.match_spans(text, ASSIGN, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 8)
    found = F.concat(assigned, sp.match_spans(text, ACCESS, "access"),
                     sp.match_spans(text, HEX, "hex"))
    order = F.array(*[F.lit(k) for k in KINDS])

    def compare(a: Column, b: Column) -> Column:
        by_kind = F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])
        return (a["start"] - b["start"]).cast("int") * 4 + by_kind.cast("int")

    return F.array_sort(found, compare)


def looks_random(value: Column) -> Column:
    """Whether a token is long, mixes letters and digits, and is not readable."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return ((F.length(value) >= MIN_RANDOM_CHARS) & (digits >= MIN_RANDOM_DIGITS)
            & value.rlike("[A-Za-z]") & ~value.rlike(READABLE))


def random_spans(text: Column, base: Column) -> Column:
    """Random-looking tokens that no fixed pattern covers.

    In a web address one part of the path or query must look random by itself.
    """
    def found(addresses: Column) -> Column:
        def counts(s: Column) -> Column:
            part = F.exists(F.split(s["value"], "[/=+]"), looks_random)
            return (looks_random(s["value"]) & ~sp.overlaps(s, base)
                    & (~sp.overlaps(s, addresses) | part))

        return F.filter(sp.match_spans(text, RANDOM, "random"), counts)

    return with_value(sp.match_spans(text, ADDRESS, "address"), found)


def ownership(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate: ``key, repositories, owners``.

    ``found`` has ``key, repository, owner``.  Repeats collapse before the
    shuffle, so a credential in a third of all rows stays cheap.
    """
    return found.groupBy("key").agg(F.count_distinct("repository").alias("repositories"),
                                    F.count_distinct("owner").alias("owners"))


def find_candidates(docs: DataFrame, repository: str, owner: str,
                    keep: Sequence[str]) -> DataFrame:
    """Number the documents and add what they hold: ``row, doc, repository,
    owner, base, random``.  ``doc`` has the columns to keep."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return stored(
        docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs["text"].alias("text"),
                    docs[repository].alias("repository"), docs[owner].alias("owner"))
        .withColumn("base", pattern_spans(text))
        .withColumn("random", random_spans(text, F.col("base")))
        .withColumn("row", F.monotonically_increasing_id()).drop("text"), "credentials")


def judge_candidates(rows: DataFrame, max_live_owners: int,
                     max_live_repositories: int) -> DataFrame:
    """``row, live, exposed, n_copied`` of the rows with any candidate.

    ``exposed`` holds all candidates that give access to something: those of
    one owner, and of assigned values only those that aren't plain words.
    """
    seen = (rows.select("row", "repository", "owner",
                        F.explode(F.concat("base", "random")).alias("s"))
            .withColumn("assigned", F.regexp_extract("s.value", ASSIGNED, 1))
            .withColumn("key", F.sha2(F.coalesce(F.nullif("assigned", F.lit("")),
                                                 F.col("s.value")), 256)))
    copied = sent_or_shuffled(ownership(seen).where(
        (F.col("owners") > max_live_owners) | (F.col("repositories") > max_live_repositories))
        .select("key", F.lit(True).alias("copied")))
    own = F.col("copied").isNull()
    secret = ((F.col("s.kind") != "assign")
              | F.col("assigned").rlike(MIXED) & ~F.col("assigned").rlike(READABLE))
    span = F.struct("s.start", "s.end", "s.kind", "s.value")
    return (seen.join(copied, "key", "left").groupBy("row")
            .agg(F.array_sort(F.collect_list(F.when(own & (F.col("s.kind") == "random"), span)))
                 .alias("live"),
                 F.array_sort(F.collect_list(F.when(own & secret, span))).alias("exposed"),
                 F.count_if(~own).alias("n_copied")))


NO_LIVE = "array<struct<start:int,end:int,kind:string,value:string>>"


def scan_credentials(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                     max_live_owners: int = 1,
                     max_live_repositories: int = MAX_LIVE_REPOSITORIES) -> DataFrame:
    """Credentials of each document: ``doc_id, base, live, n_copied``.

    ``base`` holds the spans of the fixed patterns and ``live`` the further
    tokens that at most ``max_live_owners`` owners have, in at most
    ``max_live_repositories`` repositories; ``n_copied`` counts the document's
    candidates of either sort that are spread further.  One row per input row,
    repeated rows included; a null or empty text has no spans; a null owner or
    repository counts as none.
    """
    rows = find_candidates(docs, repository, owner, ["doc_id"])
    return (rows.join(judge_candidates(rows, max_live_owners, max_live_repositories), "row", "left")
            .select("doc.doc_id", "base", F.coalesce("live", F.array().cast(NO_LIVE)).alias("live"),
                    F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def mask(text: Column, found: Column, placeholder: str = PLACEHOLDER) -> Column:
    """The text with each span, and each run of overlapping spans, replaced.

    Spans begin with ``start, end`` and are in order of their start.
    """
    return sp.replace_spans(text, found, lambda n, begins: F.when(begins, F.lit(placeholder))
                            .otherwise(F.lit("")))


def mask_credentials(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                     max_live_owners: int = 1,
                     max_live_repositories: int = MAX_LIVE_REPOSITORIES) -> DataFrame:
    """The documents with every credential in their text replaced.

    Widely copied examples stay, and so do words and numbers that only follow a
    word such as "secret".  All columns and rows stay; a column ``n_chars`` follows
    the new text.  Only documents with candidates wait for the corpus-wide verdict,
    so the texts of the others are not shuffled.
    """
    rows = find_candidates(docs, repository, owner, docs.columns)
    undecided = F.size("base") + F.size("random") > 0
    clean = rows.where(~undecided).select("doc", F.array().cast(NO_LIVE).alias("found"))
    verdicts = judge_candidates(rows, max_live_owners, max_live_repositories)
    judged = (rows.where(undecided).join(verdicts, "row")
              .select("doc", F.col("exposed").alias("found")))
    both = clean.union(judged)
    changed = {"text": mask(F.col("doc.text"), F.col("found"))}
    changed["n_chars"] = F.length(changed["text"]).cast("long")
    return both.select(*[
        F.when(F.size("found") > 0, changed[c]).otherwise(F.col("doc")[c]).alias(c)
        if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])
