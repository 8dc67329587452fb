"""Near copies of documents, with candidates judged step by step.

Bands of MinHash values propose pairs of documents.  A proposed pair compares
further values in batches: after each batch the posterior distribution of its
similarity, given the matches so far, tells how probable the wanted similarity
still is, and hopeless pairs end there.  What survives is compared exactly, on
the full shingle sets.

A third of a corpus may be copies of one text, so the pairs of a group are never
listed.  Documents with equal shingles count as one.  The others are first
compared with one document per shared band, which joins most of every group.
Only documents that are still apart go on: where few share a band their pairs are
listed, and crowds meet in blocks of bounded size that return at most one link
for every two parts they join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.near_duplicates import components, listed_pairs, sent_or_shuffled
from pagetide.llm.working import share_package, stored

SHINGLE_WORDS = 5
#: Shared shingles of all shingles of two documents, in percent.
THRESHOLD = 85
#: At this threshold, one pair in 100,000 shares no band.
BANDS, BAND_VALUES = 20, 5
#: Values kept for judging candidates, besides those of the bands.
VALUES, BATCH = 64, 16
#: A candidate ends once the wanted similarity is less probable than this.
MISS = 1e-6
#: Pairs are listed for bands that at most so many documents share.
CROWD = 40
#: Shingles of the documents that meet in one block, some 16 MB.
BLOCK_SHINGLES = 2_000_000
BLOCK_DOCUMENTS = 2000


def least_matches(values: int, threshold: int = THRESHOLD, miss: float = MISS) -> int:
    """Matches among so many values below which a pair is given up.

    With every similarity equally likely beforehand, the chance that it reaches
    the threshold after ``m`` matches of ``n`` is that of at most ``m`` successes
    in ``n + 1`` draws at the threshold.
    """
    t, chance = threshold / 100, 0.0
    for m in range(values + 1):
        chance += comb(values + 1, m) * t ** m * (1 - t) ** (values + 1 - m)
        if chance >= miss:
            return m
    return values


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class Sketcher:
    """Shingle sets, bands and signature values of texts."""

    def __init__(self, threshold: int = THRESHOLD):
        n = BANDS * BAND_VALUES + VALUES
        numbers = _mixed(np.arange(1, SHINGLE_WORDS + 2 * n + 1, dtype=np.uint64)) | np.uint64(1)
        self.places = numbers[:SHINGLE_WORDS]
        self.factors = numbers[SHINGLE_WORDS:SHINGLE_WORDS + n, None].astype(np.uint32)
        self.shifts = numbers[SHINGLE_WORDS + n:, None].astype(np.uint32)
        self.threshold = threshold
        self.least = [least_matches(k, threshold) for k in range(BATCH, VALUES + 1, BATCH)]

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Distinct shingles as sorted 64-bit hashes.  A text of fewer words than
        a shingle is a single one; a text without words has none."""
        words = (text or b"").lower().split()
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        if 0 < len(h) < SHINGLE_WORDS:
            h = np.concatenate([h, np.zeros(SHINGLE_WORDS - len(h), np.uint64)])
        n = len(h) - SHINGLE_WORDS + 1
        if n < 1:
            return h[:0]
        h = np.sort(_mixed(sum(h[i:n + i] * self.places[i] for i in range(SHINGLE_WORDS))))
        return h[np.concatenate([[True], h[1:] != h[:-1]])]

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """A key per band, and the values kept for judging candidates."""
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        upper = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(upper), 4096):
            part = upper[None, at:at + 4096] * self.factors + self.shifts
            np.minimum(least, part.min(axis=1), out=least)
        bands = least[VALUES:].astype(np.uint64).reshape(BANDS, BAND_VALUES)
        keys = np.arange(1, BANDS + 1, dtype=np.uint64)
        for i in range(BAND_VALUES):
            keys = _mixed(keys ^ bands[:, i])
        return keys.view(np.int64), _mixed(least[:VALUES].astype(np.uint64)).astype("<u2").tobytes()

    def promising(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positions of the rows of values that may still reach the threshold."""
        left = np.arange(len(b))
        matches = np.zeros(len(b), np.int64)
        for i, least in enumerate(self.least):
            batch = slice(i * BATCH, (i + 1) * BATCH)
            own = a[left, batch] if len(a) == len(b) else a[:, batch]
            matches[left] += (own == b[left, batch]).sum(axis=1)
            left = left[matches[left] >= least]
        return left

    def similar(self, common: int, a: int, b: int) -> bool:
        """Whether sets of these sizes share enough."""
        return 100 * common >= self.threshold * (a + b - common)


@lru_cache(maxsize=2)
def sketcher(threshold: int = THRESHOLD) -> Sketcher:
    return Sketcher(threshold)


def _values(signatures: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.tolist()), "<u2").reshape(-1, VALUES)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text, n_shingles, content, bands, signature`` of each document.

    ``content`` is a 128-bit hash of the shingle set, null for a text without words.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sketcher()
        for batch in batches:
            sizes, contents, bands, signatures = [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                shingles = own.shingles(text.as_py())
                keys, values = own.sketch(shingles) if len(shingles) else (None, None)
                sizes.append(len(shingles))
                contents.append(xxhash.xxh3_128_digest(shingles.tobytes())
                                if len(shingles) else None)
                bands.append(keys)
                signatures.append(values)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["row", "doc_id", "text", "n_shingles", "content", "bands", "signature"])

    share_package(docs.sparkSession.sparkContext)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"], docs["text"])
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return stored(rows.mapInArrow(
        add, f"row long, doc_id {doc_id}, text string, n_shingles long, content binary, "
             "bands array<long>, signature binary"), "sketches")


def promising_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose signatures leave the threshold possible."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sketcher()
        for batch in batches:
            left = own.promising(_values(batch["of_a"]), _values(batch["of_b"]))
            yield batch.select(["a", "b"]).take(pa.array(left))

    of_a = nodes.select(F.col("node").alias("a"), F.col("signature").alias("of_a"))
    of_b = nodes.select(F.col("node").alias("b"), F.col("signature").alias("of_b"))
    return (of_a.join(sent_or_shuffled(pairs), "a").join(of_b, "b")
            .mapInArrow(judge, "a long, b long"))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that reach the threshold on their full shingle sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sketcher()
        for batch in batches:
            kept = []
            for x, y in zip(batch["of_a"].cast(pa.binary()), batch["of_b"].cast(pa.binary())):
                x, y = own.shingles(x.as_py()), own.shingles(y.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(own.similar(common, len(x), len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of_a = texts.select(F.col("node").alias("a"), F.col("text").alias("of_a"))
    of_b = texts.select(F.col("node").alias("b"), F.col("text").alias("of_b"))
    return stored(of_a.join(sent_or_shuffled(pairs), "a").join(of_b, "b")
                  .mapInArrow(compare, "a long, b long"), "links")


def join_parts(members: pd.DataFrame) -> list[tuple[int, int]]:
    """Links between members of two blocks that join all parts with similar members.

    ``members`` has ``node, class, main, own, i, j, signature, text``.  Any two
    similar members of different classes end in one part, so members of the
    ``main`` class need not look for others.
    """
    own = sketcher()
    node, part = members["node"].to_numpy(), members["class"].to_numpy(copy=True)
    block, values = members["own"].to_numpy(), _values(members["signature"])
    one_block = members["i"].iat[0] == members["j"].iat[0]
    sets = [own.shingles(t.encode()) for t in members["text"]]
    links = []
    for n in np.flatnonzero(part != members["main"].iat[0]):
        others = np.flatnonzero((part != part[n]) & (one_block | (block != block[n])))
        for m in others[own.promising(values[n:n + 1], values[others])]:
            if part[m] == part[n]:
                continue
            common = len(np.intersect1d(sets[n], sets[m], assume_unique=True))
            if own.similar(common, len(sets[n]), len(sets[m])):
                links.append((node[n], node[m]))
                part[part == part[m]] = part[n]
    return links


def link_crowds(entries: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the documents of crowded bands.

    A band's documents are dealt into blocks by their number of shingles, and
    any two of them meet in exactly one pair of blocks.
    """
    members = entries.join(nodes.select("node", "n_shingles", "signature"), "node")
    blocks = sent_or_shuffled(members.groupBy("band").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
        F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")))
    dealt = (members.join(blocks, "band").drop("n_shingles")
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .join(texts, "node")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .drop("blocks", "other"))

    def link(met: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(join_parts(met), columns=["a", "b"], dtype="int64")

    return stored(dealt.groupBy("band", "i", "j").applyInPandas(link, "a long, b long"), "links")


def find_links(nodes: DataFrame, signed: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all similar nodes, directly or through others."""
    entries = nodes.select(F.explode("bands").alias("band"), "node")
    shared = (entries.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("band", "first"))
    entries = stored(entries.join(sent_or_shuffled(shared), "band"), "bands")
    to_first = (entries.where("first < node").select(F.col("first").alias("a"),
                                                     F.col("node").alias("b")).distinct())
    texts = stored(signed.select(F.col("row").alias("node"), "text")
                   .join(sent_or_shuffled(entries.select("node").distinct()), "node", "left_semi"),
                   "texts")
    links = similar_pairs(promising_pairs(to_first, nodes), texts)

    classes = components(links)
    placed = (entries.select("band", "node").join(sent_or_shuffled(classes), "node", "left")
              .withColumn("class", F.coalesce("class", "node")))
    apart = (placed.groupBy("band").agg(F.min("class").alias("main"), F.max("class").alias("last"),
                                        F.count("*").alias("nodes")).where("main < last"))
    placed = stored(placed.join(sent_or_shuffled(apart.drop("last")), "band"), "bands")
    few = placed.where(F.col("nodes") <= CROWD).withColumnRenamed("band", "prefix")
    crowds = placed.where(F.col("nodes") > CROWD).drop("nodes")
    return (links.union(similar_pairs(promising_pairs(listed_pairs(few), nodes), texts))
            .union(link_crowds(crowds, nodes, texts)))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document.

    Words are separated by ASCII white space and compared without regard to the
    case of A to Z.  Documents that share at least 85 % of all their distinct
    five-word shingles are linked, and linked documents form a component, named
    after its smallest ``doc_id``; that document is kept.  A shorter text is one
    shingle.  A null text and one without words have none, are linked with
    nothing and stay.  One row per input row: repeated rows are copies of each
    other and share their component.
    """
    signed = sketch_documents(docs)
    firsts = (signed.where("content is not null").groupBy("content")
              .agg(F.min(F.struct("row", "n_shingles", "bands", "signature")).alias("first"),
                   F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")))
    nodes = stored(firsts.select(F.col("first.row").alias("node"), "content", "doc_id", "copies",
                                 "first.n_shingles", "first.bands", "first.signature"), "nodes")
    classes = components(find_links(nodes, signed))
    placed = stored(nodes.drop("bands", "signature").join(sent_or_shuffled(classes), "node", "left")
                    .withColumn("class", F.coalesce("class", "node")), "classes")
    names = (placed.groupBy("class").agg(F.min("doc_id").alias("component_id"),
                                         F.sum("copies").alias("documents"))
             .where("documents > 1").drop("documents"))
    found = placed.join(sent_or_shuffled(names), "class").select("content", "component_id")
    return (signed.select("doc_id", "n_shingles", "content")
            .join(sent_or_shuffled(found), "content", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
