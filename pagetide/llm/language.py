"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order.  A text's own
list is compared with each profile by how far every n-gram is out of place,
and the nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.near_duplicates import sent_or_shuffled
from pagetide.llm.working import keep_texts, share_package, stored

PROFILE_SIZE = 400
MAX_GRAM = 3
UNDETERMINED = "und"
#: Stands for a word border; below every letter, and not zero, so that no n-gram
#: has the number of a shorter one.
BORDER = 1
#: Texts whose n-grams a task holds at once.
PARCEL = 500


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point, whether the character is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_codes(text: str) -> np.ndarray:
    """The n-grams of one to three letters or word borders, as numbers.

    A run of other characters is one border.  A border alone is no n-gram.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(_letters()[points], points, BORDER).astype(np.int64)
    points = np.concatenate([[BORDER], points, [BORDER]])
    points = points[(points != BORDER) | np.concatenate([[True], points[:-1] != BORDER])]
    codes, found = points, [points[points != BORDER]]
    for n in range(2, MAX_GRAM + 1):
        codes = codes[:-1] << 21 | points[n - 1:]
        found.append(codes)
    return np.concatenate(found) if len(points) > 1 else points[:0]


def _top(codes: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go by code."""
    grams, counts = np.unique(codes, return_counts=True)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Profiles from ``text, lang``: each language's n-grams, most frequent first.

    Tasks add up their own counts before the shuffle.  The result has at most
    ``PROFILE_SIZE`` numbers per language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            parcels = batch.groupby(["lang", np.arange(len(batch)) // PARCEL])["text"]
            for (lang, _), texts in parcels:
                old, n = sums.get(lang, (np.empty(0, np.int64), np.empty(0, np.int64)))
                parts = [np.unique(gram_codes(t), return_counts=True) for t in texts]
                grams, at = np.unique(np.concatenate([old, *[p[0] for p in parts]]),
                                      return_inverse=True)
                counts = np.concatenate([n, *[p[1] for p in parts]])
                sums[lang] = grams, np.bincount(at, counts, len(grams)).astype(np.int64)
        for lang, (grams, counts) in sums.items():
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    share_package(labelled.sparkSession.sparkContext)
    rank = F.expr("row_number() over (partition by lang order by n desc, gram)")
    top = (labelled.where("text is not null and lang is not null").select("lang", "text")
           .mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE)
           .orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Identifier:
    def __init__(self, profiles: Mapping[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for top in profiles.values() for g in top], np.int64))
        #: Rank of each known n-gram by language; those not in a profile come last.
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), PROFILE_SIZE)
        for row, lang in enumerate(self.languages):
            at = np.searchsorted(self.grams, profiles[lang])
            self.ranks[row, at] = range(len(at))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and how near it is: 1 for the same order of
        n-grams, 0 for none in common."""
        top = _top(gram_codes(text or ""))
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, top)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == top
        ranks = self.ranks[:, np.where(known, at, len(self.grams))]
        distance = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(top))),
                            PROFILE_SIZE).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - distance[best] / (PROFILE_SIZE * len(top))


def in_holdout(doc_id: Column) -> Column:
    """A fixed quarter of the documents that profiles never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, profiles: Mapping[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of each document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        identifier = Identifier(profiles)
        for batch in texts:
            yield pd.DataFrame([identifier.identify(t) for t in batch], columns=["lang", "score"])

    share_package(docs.sparkSession.sparkContext)
    return (docs.select("doc_id", predict("text").alias("p"))
            .select("doc_id", F.col("p.lang").alias("lang_pred"), "p.score"))


def _lowest(told: DataFrame) -> float:
    """The lowest score in ``lang, lang_pred, score`` where both languages agree."""
    return told.where(F.col("lang") == F.col("lang_pred")).agg(F.min("score")).first()[0] or 0.0


def lowest_score(labelled: DataFrame, profiles: Mapping[str, list[int]]) -> float:
    """The lowest score of all documents that are told to have their own label, ``lang``."""
    told = identify_languages(labelled.select(F.col("lang").alias("doc_id"), "text"), profiles)
    return _lowest(told.withColumnRenamed("doc_id", "lang"))


def keep_identified(docs: DataFrame, profiles: Mapping[str, list[int]],
                    min_score: float = 0.1) -> DataFrame:
    """The documents, with all their columns, that resemble a known language.

    Texts without letters, and those whose score with every profile is below
    ``min_score``, go.  With no profile at all, nothing can be told and all stay.
    """
    def start():
        identifier = Identifier(profiles)

        def passes(text: str | None) -> bool:
            lang, score = identifier.identify(text)
            return lang != UNDETERMINED and score >= min_score

        return passes

    return keep_texts(docs, start) if profiles else docs


def keep_like_labelled(docs: DataFrame, labelled: Column, profiles: Mapping[str, list[int]],
                       share: float = 0.9) -> DataFrame:
    """The documents, with all their columns, that score at least ``share`` of the
    lowest score of all ``labelled`` ones (see ``lowest_score``).

    Every text is scored once.  Its score is written beside its checksum, by which
    those that score too low are left out when the texts are read again.
    """
    if not profiles:
        return docs
    docs_with_text = docs.where("text is not null")
    row = F.struct(F.sha2("text", 256).alias("key"), F.when(labelled, F.col("lang")).alias("lang"))
    told = stored(identify_languages(docs_with_text.select(row.alias("doc_id"), "text"), profiles)
                  .select("doc_id.*", "lang_pred", "score"), "languages")
    strange = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < share * _lowest(told))
    dropped = sent_or_shuffled(told.where(strange).select("key").distinct())
    return docs_with_text.join(dropped, F.sha2("text", 256) == dropped["key"], "left_anti")
