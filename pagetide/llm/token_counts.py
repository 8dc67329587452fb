"""Token counts with a shortcut for words that are one token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.pieces import model_bytes, split_units, vocabulary
from pagetide.llm.working import Memo, share_package

MAX_TOKENS = 4096


class Counter:
    """Counts a text's tokens unit by unit.

    Words known to be a single token count as one; only the others are merged,
    by the tokenizer's own library.
    """

    def __init__(self, model: bytes):
        known = vocabulary(model)
        library = known.library
        # A lone space at the end of a text is a token of its own.
        self.sizes = Memo(lambda unit: len(library.encode(unit)) if unit else 1)
        self.whole = dict.fromkeys(known.whole_words, 1)

    def count(self, text: str) -> int:
        units = split_units(text)
        rest = [u for u in units if u not in self.whole]
        return len(units) - len(rest) + sum(map(self.sizes.__getitem__, rest))


@lru_cache(maxsize=2)
def counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(docs: DataFrame, model_path: str | None = None,
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each document.

    Tokens are those of the SentencePiece library without begin or end marks.
    A null or empty text has none.  One row per input row.
    """
    context = docs.sparkSession.sparkContext
    share_package(context)
    model = context.broadcast(model_bytes(model_path))

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(model.value).count
        for batch in texts:
            yield pd.Series([count(t) for t in batch], dtype="int64")

    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        n_tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
