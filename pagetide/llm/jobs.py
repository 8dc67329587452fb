"""Corpus jobs over a table folder: ``(spark, folder) -> DataFrame``.

They read ``documents``, ``pages``, ``benchmark`` and ``embeddings`` whole and reduce what the
operators find to one comparable row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import tables
from pagetide.llm import (
    credentials,
    decontamination,
    language,
    near_copies,
    near_duplicates,
    personal_data,
    piece_codec,
    quality,
    shards,
    spans,
    token_counts,
    url_rules,
    vector_codes,
    whitening,
)

DOCUMENTS = "documents"
PAGES = "pages"
BENCHMARK = "benchmark"
EMBEDDINGS = "embeddings"

URL_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)

#: Hosts known for gambling, adult pages, pills, trackers and link farms.
BLOCKED_HOSTS = tuple(f"{name}.example.{top}" for name in (
    "ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org"))


def _joined(base: str, more: str, first: str, then: str, kinds: tuple[str, ...]) -> Column:
    """All spans of two columns as ``kind:start:end``, sorted by two of ``rank``
    (of the kind), ``start`` and ``end``."""
    names = F.array(*[F.lit(k) for k in kinds])

    def sortable(s: Column) -> Column:
        rank = F.coalesce(F.nullif(F.array_position(names, s["kind"]), F.lit(0)), F.lit(99))
        parts = {"rank": rank.cast("int"), "start": s["start"]}
        return F.struct(parts[first].alias("first"), parts[then].alias("then"),
                        s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start"))

    return spans.digest(F.array_sort(F.concat(F.transform(base, sortable),
                                              F.transform(more, sortable))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all positions."""
    found = personal_data.find_personal_data(tables.read_table(spark, folder, DOCUMENTS))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("base"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(spans.digest(F.col("base")), 256).alias("base_sha256"),
        _joined("base", "learned", "rank", "start", personal_data.KINDS).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decided."""
    return url_rules.judge_urls(tables.read_table(spark, folder, PAGES), URL_RULES, BLOCKED_HOSTS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge_quality(tables.read_table(spark, folder, DOCUMENTS))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, edited copies included."""
    return decontamination.find_benchmark_passages(
        tables.read_table(spark, folder, DOCUMENTS), tables.read_table(spark, folder, BENCHMARK))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and all positions."""
    found = credentials.scan_credentials(tables.read_table(spark, folder, DOCUMENTS))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("base"), k).alias(f"n_{k}") for k in credentials.KINDS],
        F.sha2(spans.digest(F.col("base")), 256).alias("base_sha256"),
        _joined("base", "live", "start", "rank", credentials.KINDS).alias("spans"),
        F.size("live").cast("long").alias("n_live"), "n_copied")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context window."""
    return token_counts.count_tokens(tables.read_table(spark, folder, DOCUMENTS))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.join_similar(tables.read_table(spark, folder, DOCUMENTS))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies, and whether it is the one to keep."""
    return near_copies.find_near_copies(tables.read_table(spark, folder, DOCUMENTS))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = tables.read_table(spark, folder, DOCUMENTS)
    held_out = language.in_holdout(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~held_out))
    return (language.identify_languages(docs, profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near-equal bytes, with every document's place in them."""
    return (shards.assign_shards(tables.read_table(spark, folder, DOCUMENTS), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = piece_codec.encode_documents(tables.read_table(spark, folder, DOCUMENTS))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of 16 bytes, and what the compression loses."""
    return vector_codes.compress_vectors(tables.read_table(spark, folder, EMBEDDINGS))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's values on the eight strongest components, whitened.

    A deviation too large for 64 bits is null.
    """
    found = whitening.whiten(tables.read_table(spark, folder, EMBEDDINGS))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
