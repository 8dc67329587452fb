"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The MinHash signatures form a forest: each tree reads them from another place on,
and documents below one of its branches share a prefix.  The search starts at long
prefixes, which join the bulk of every group of copies, and shortens them step by
step for what is still apart, until pairs at the threshold are found with the
wanted recall.  Every link is verified on the texts.

Groups of copies may hold a large part of the corpus, so their pairs are never
listed.  Documents with the same shingles count as one from the start.  At every
length, a document is compared with one other class below its branches.  Only at
the last length do all classes that are left meet: where few documents share a
prefix their pairs are listed, and in a crowd the texts meet in blocks of bounded
size, which return links or counts, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.working import share_package, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
#: Each tree starts so many values after the one before it.
TREE_STEP = 5
LONGEST_PREFIX = 10
RECALL = 0.999
#: Rows of ids that are broadcast, some 50 MB; beyond, Spark shuffles the texts.
BROADCAST_ROWS = 2_000_000
#: Pairs are listed for prefixes that at most so many nodes share.
CROWD = 40
#: Larger crowds are compared in blocks of about so many texts, or fewer long ones.
BLOCK = 1000
BLOCK_SHINGLES = 1_000_000


def prefix_lengths(threshold: float = THRESHOLD, recall: float = RECALL) -> list[int]:
    """Lengths of prefixes to search, from long to short.

    Of the pairs at the threshold, each length misses at most a tenth of what the
    one before it missed, and the last one reaches the recall.
    """
    def missed(length: int) -> float:
        return (1 - threshold ** length) ** TREES

    lengths = [LONGEST_PREFIX]
    while missed(lengths[-1]) > 1 - recall and lengths[-1] > 1:
        lengths.append(next((n for n in range(lengths[-1] - 1, 1, -1)
                             if missed(n) <= missed(lengths[-1]) / 10), 1))
    return lengths


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Shingle sets and MinHash signatures of texts, as 64-bit hashes."""

    def __init__(self):
        n = TREES * TREE_STEP
        # Odd multipliers, the same in every process.
        numbers = _mixed(np.arange(SHINGLE_WORDS + 2 * n, dtype=np.uint64)) | np.uint64(1)
        self.place, rest = numbers[:SHINGLE_WORDS], numbers[SHINGLE_WORDS:]
        self.factor = rest[:n, None].astype(np.uint32)
        self.shift = rest[n:2 * n, None].astype(np.uint32)

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a text of fewer words than one has a single one."""
        words = (text or "").split()
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        if 0 < len(h) < SHINGLE_WORDS:
            h = np.concatenate([h, np.zeros(SHINGLE_WORDS - len(h), np.uint64)])
        n = len(h) - SHINGLE_WORDS + 1
        if n < 1:
            return h[:0]
        h = np.sort(_mixed(sum(h[i:n + i] * self.place[i] for i in range(SHINGLE_WORDS))))
        return h[np.concatenate([[True], h[1:] != h[:-1]])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Two bytes of each MinHash value.  The first values follow again at the
        end, for the last trees."""
        least = np.full(len(self.factor), np.iinfo(np.uint32).max, np.uint32)
        upper = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(upper), 4096):
            part = upper[None, at:at + 4096] * self.factor + self.shift
            np.minimum(least, part.min(axis=1), out=least)
        values = _mixed(least.astype(np.uint64)).astype("<u2")
        return np.concatenate([values, values[:LONGEST_PREFIX - TREE_STEP]]).tobytes()


@lru_cache(maxsize=1)
def shingler() -> Shingler:
    return Shingler()


def sign(docs: DataFrame) -> DataFrame:
    """Number the documents and sign them: ``row, doc, content, n_shingles, signature``.

    ``doc`` holds all columns of the input.  ``content`` is a 128-bit hash of
    the shingle set, null for a text without words.
    """
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shingler()
        for batch in batches:
            content, sizes, signatures = [], [], []
            for text in batch["doc"].field("text"):
                shingles = own.shingles(text.as_py())
                content.append(xxhash.xxh3_128_hexdigest(shingles.tobytes())
                               if len(shingles) else None)
                sizes.append(len(shingles))
                signatures.append(own.signature(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc"], pa.array(content, pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["row", "doc", "content", "n_shingles", "signature"])

    share_package(docs.sparkSession.sparkContext)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"),
                           F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    doc_type = numbered.schema["doc"].dataType.simpleString()
    return stored(numbered.mapInArrow(
        add_signatures,
        f"row long, doc {doc_type}, content string, n_shingles long, signature binary"),
        "signatures")


def branches(length: int):
    """The branch of every tree that a signature lies on, at a length of prefix."""
    return F.expr(f"transform(sequence(0, {TREES - 1}), tree -> xxhash64(tree, "
                  f"substring(signature, {2 * TREE_STEP} * tree + 1, {2 * length})))")


def shared_prefixes(nodes: DataFrame, length: int) -> DataFrame:
    """``prefix, node``: prefixes that several nodes share."""
    entries = nodes.select(F.explode(branches(length)).alias("prefix"), "node")
    shared = (entries.groupBy("prefix")
              .agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .where("first < last").select("prefix"))
    return entries.join(sent_or_shuffled(shared), "prefix")


def other_classes(placed: DataFrame, length: int) -> DataFrame:
    """Pairs ``a, b`` of each node with one of another class that shares a prefix.

    ``placed`` has ``node, signature, class``.  Every prefix proposes the first
    node of its smallest class.
    """
    entries = placed.select(F.explode(branches(length)).alias("prefix"), "node", "class")
    firsts = (entries.groupBy("prefix")
              .agg(F.min(F.struct("class", "node")).alias("first"), F.max("class").alias("last"))
              .where("first.class < last").select("prefix", "first"))
    return (entries.join(sent_or_shuffled(firsts), "prefix").where("class != first.class")
            .groupBy(F.col("node").alias("b")).agg(F.min("first.node").alias("a"))
            .select("a", "b"))


def sent_or_shuffled(ids: DataFrame) -> DataFrame:
    """Write a table of ids, and broadcast it in joins if it is small enough.

    Texts are hundreds of times larger than the ids that select them, so it
    pays to leave them in place for longer than Spark's own limit does.
    """
    ids = stored(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def verify(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``a, b`` whose texts are at least as similar as the threshold."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shingler()
        for batch in batches:
            kept = []
            for x, y in zip(batch["text_a"], batch["text_b"]):
                x, y = own.shingles(x.as_py()), own.shingles(y.as_py())
                common = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(common / (len(x) + len(y) - common) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    of_a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    of_b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    with_texts = of_a.join(sent_or_shuffled(pairs), "a").join(of_b, "b")
    return stored(with_texts.mapInArrow(similar, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """``node, class``: the smallest node reachable over the links ``a, b``.

    Every round each node takes the smallest class among its neighbours and
    its class's own class, so long chains halve.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    classes = stored(edges.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("a"), F.min("b")).alias("class"))
                     .withColumn("moved", F.lit(True)),
                     "classes")
    while not classes.where("moved").isEmpty():
        near = (edges.join(classes.select(F.col("node").alias("b"), "class"), "b")
                .select(F.col("a").alias("node"), "class"))
        beyond = (classes.select("node", F.col("class").alias("via"))
                  .join(classes.select(F.col("node").alias("via"), "class"), "via")
                  .select("node", "class"))
        least = near.union(beyond).groupBy("node").agg(F.min("class").alias("least"))
        classes = stored(classes.join(least, "node").select(
            "node", F.least("class", "least").alias("class"),
            (F.col("least") < F.col("class")).alias("moved")), "classes")
    return classes.select("node", "class")


def with_classes(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's ``class`` under the links found so far."""
    return (entries.join(components(links), "node", "left")
            .withColumn("class", F.coalesce("class", "node")))


def listed_pairs(entries: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of nodes from different classes that share a prefix."""
    x, y = entries.alias("x"), entries.alias("y")
    return (x.join(y, (F.col("x.prefix") == F.col("y.prefix"))
                   & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.class") != F.col("y.class")))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def in_blocks(members: DataFrame, group: str, texts: DataFrame) -> DataFrame:
    """Deal the members of each group out to pairs of blocks ``i, j``.

    Any two members meet in exactly one pair of blocks; ``own`` is a member's
    block.  A group of one block is dealt out once.
    """
    blocks = members.groupBy(group).agg(F.greatest(
        F.ceil(F.count("*") / F.lit(BLOCK)),
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (members.join(blocks, group).withColumn("own", own).join(texts, "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "other", "n_shingles"))


def similar_members(members: pd.DataFrame, wanted: np.ndarray,
                    threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each wanted member of a pair of blocks, a mask of the members that it
    meets there and is similar to."""
    sets = [shingler().shingles(t) for t in members["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    block = members["own"].to_numpy()
    one_block = members["i"].iat[0] == members["j"].iat[0]
    marked = np.zeros(len(values), np.int32)
    for n in np.flatnonzero(wanted):
        mine = codes[starts[n]:starts[n] + sizes[n]]
        marked[mine] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[mine] = 0
        similar = common / (sizes + sizes[n] - common) >= threshold
        similar[n] = False
        yield n, similar & (one_block | (block != block[n]))


def link_crowds(entries: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that join all similar nodes of crowded prefixes: in each
    pair of blocks, one link for every two groups that grow together."""
    def link(members: pd.DataFrame) -> pd.DataFrame:
        node, group = members["node"].to_numpy(), members["class"].to_numpy(copy=True)
        links = []
        for n, similar in similar_members(members, group != members["main"].iat[0], threshold):
            near = np.flatnonzero(similar & (group != group[n]))
            joined, firsts = np.unique(group[near], return_index=True)
            links += [(node[n], node[m]) for m in near[firsts]]
            group[np.isin(group, joined)] = group[n]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return stored(in_blocks(entries, "prefix", texts).groupBy("prefix", "i", "j")
                  .applyInPandas(link, "a long, b long"), "links")


def link_between_classes(entries: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` that join classes sharing a prefix."""
    shared = (entries.groupBy("prefix")
              .agg(F.min("class").alias("main"), F.max("class").alias("last"),
                   F.count("*").alias("nodes")).where("main < last"))
    entries = stored(entries.join(sent_or_shuffled(shared.drop("last")), "prefix"), "prefixes")
    few, crowds = entries.where(F.col("nodes") <= CROWD), entries.where(F.col("nodes") > CROWD)
    return (verify(listed_pairs(few), texts, threshold)
            .union(link_crowds(crowds.drop("nodes"), texts, threshold)))


def find_classes(signed: DataFrame, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """Classes of near duplicates: ``node, content, copies, doc_id, n_shingles, class``
    and the texts ``node, text`` of the nodes that had a candidate.

    A node stands for all documents with the same shingles.
    """
    firsts = (signed.where("content is not null").groupBy("content")
              .agg(F.min(F.struct("row", "n_shingles", "signature")).alias("first"),
                   F.count("*").alias("copies"), F.min("doc.doc_id").alias("doc_id")))
    nodes = stored(firsts.select(F.col("first.row").alias("node"), "content", "copies", "doc_id",
                                 "first.n_shingles", "first.signature"), "nodes")
    lengths = prefix_lengths(threshold)
    entries = stored(shared_prefixes(nodes, lengths[-1]), "prefixes")
    # Who shares a long prefix also shares its beginning.
    candidates = sent_or_shuffled(entries.select("node").distinct())
    texts = stored(signed.select(F.col("row").alias("node"), F.col("doc.text").alias("text"))
                   .join(candidates, "node", "left_semi"), "texts")
    near = stored(nodes.select("node", "n_shingles", "signature")
                  .join(candidates, "node", "left_semi"), "candidates")

    placed, links = near.withColumn("class", F.col("node")), None
    for length in lengths:
        found = verify(other_classes(placed, length), texts, threshold)
        links = found if links is None else links.union(found)
        placed = stored(with_classes(near, links), "classes")
    entries = entries.join(placed.select("node", "n_shingles", "class"), "node")
    links = links.union(link_between_classes(entries, texts, threshold))
    return with_classes(nodes.drop("signature"), links), texts


def count_links(classes: DataFrame, texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``node, links``: documents of other nodes that are similar enough.

    The texts of a class meet in blocks, which return one count per text.
    """
    large = classes.groupBy("class").agg(F.count("*").alias("n")).where("n > 1").select("class")
    members = classes.select("class", "node", "copies", "n_shingles").join(large, "class")

    def count(members: pd.DataFrame) -> pd.DataFrame:
        copies, links = members["copies"].to_numpy(), np.zeros(len(members), np.int64)
        for n, similar in similar_members(members, np.ones(len(members), bool), threshold):
            links[n] = copies[similar].sum()
        return pd.DataFrame({"node": members["node"], "links": links})

    return (in_blocks(members, "class", texts).groupBy("class", "i", "j")
            .applyInPandas(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, n_links`` of each document.

    Documents linked directly or through others share a class, named after its
    smallest ``doc_id``.  ``n_links`` counts the other documents whose shingles
    have at least the threshold's similarity.  A text without words has no
    links and a null class.  One row per input row; repeated rows are linked.
    """
    signed = sign(docs.select("doc_id", "text"))
    classes, texts = find_classes(signed, threshold)
    classes = stored(classes, "classes")
    names = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    found = (classes.join(names, "class")
             .join(count_links(classes, texts, threshold), "node", "left")
             .select("content", "class_id",
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("doc.doc_id", "content").join(found, "content", "left")
            .select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, with all columns; texts without words stay."""
    signed = sign(docs)
    classes, _ = find_classes(signed, threshold)
    kept = classes.where(F.col("class") == F.col("node")).select(F.col("node").alias("row"))
    wordless = signed.where("content is null").select("row")
    return signed.join(kept.union(wordless), "row", "left_semi").select("doc.*")
