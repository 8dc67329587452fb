"""From raw documents to token ids for training.

``STAGES`` are applied in order.  Each takes ``(spark, docs, folder)`` with
what the stage before it kept, and all but the last return the columns of
``docs``.  ``run`` writes every stage's result as Parquet to the shared working
folder and reads it back, so a failed stage can start from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import tables
from pagetide.llm import (
    credentials,
    decontamination,
    jobs,
    language,
    near_duplicates,
    piece_codec,
)
from pagetide.llm.working import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those unlike any language labelled in ``docs``.

    A text may score a tenth lower than the labelled documents.
    """
    labelled = ~language.in_holdout(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(labelled))
    return language.keep_like_labelled(docs, labelled, profiles)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, tables.read_table(spark, folder, jobs.BENCHMARK))


def mask_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return credentials.mask_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the same text."""
    return piece_codec.encode_documents(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.col("exact").alias("decodes_to_text"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("credentials", mask_credentials),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = tables.read_table(spark, folder, jobs.DOCUMENTS)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
