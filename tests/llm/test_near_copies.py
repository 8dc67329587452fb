"""Components of near copies against a comparison of all pairs.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from pagetide.llm import near_copies


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def by_all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, bool]]:
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}

    def root(d: int) -> int:
        while component[d] != d:
            d = component[d]
        return d

    by_shingle: dict[tuple, list[int]] = {}
    for d, s in sets.items():
        for one in s:
            by_shingle.setdefault(one, []).append(d)
    pairs = {p for ds in by_shingle.values() for p in combinations(sorted(ds), 2)}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            component[y] = x
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def found(spark, rows) -> dict[int, tuple[int, int, bool]]:
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, content int, class string")
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
            for r in near_copies.find_near_copies(docs).collect()}


def edited(words: list[str], edits: int, pick: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    pick = random.Random(5)
    texts: list[str | None] = [
        None, "", " \n\t", "one", "ONE", "one two three", "One\ttwo\x0bTHREE", "one two four",
        "É a b c d", "é a b c d", "a b c d e f", "a b c d e f", "word " * 30000]
    for _ in range(60):
        base = [pick.choice("abcdefghijklmnop") * pick.randint(1, 6) for _ in range(150)]
        texts += [edited(base, pick.choice([0, 1, 2, 3, 4, 5]), pick)
                  for _ in range(pick.randint(1, 8))]
    long = [f"w{pick.randrange(10 ** 6)}" for _ in range(40000)]
    texts += [" ".join(long), edited(long, 200, pick), edited(long, 3000, pick)]
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_components_equal_those_of_all_pairs(spark, corpus):
    assert found(spark, corpus) == by_all_pairs(corpus)


def test_a_crowd_of_chained_copies_is_joined_in_blocks(spark, monkeypatch):
    """Neighbours are similar, distant members are not, and no member is similar to all."""
    monkeypatch.setattr(near_copies, "CROWD", 4)
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 30)
    pick = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(150):
        base[(i * 7) % 200] = f"new{i}"
        rows.append((i + 10, " ".join(base)))
    rows += [(1000 + i, edited([f"w{i}" for i in range(200)], 6, pick)) for i in range(100)]
    assert found(spark, rows) == by_all_pairs(rows)


def test_given_tables_equal_all_pairs(spark, sf0001, odd):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert found(spark, rows) == by_all_pairs(rows)
    repeated = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert near_copies.find_near_copies(repeated).count() == repeated.count()


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "a b"), (3, "a b"), (4, "A  b"), (5, None)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, near_copies.find_near_copies(docs).collect())) == [
        (3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (5, 0, 5, True)]
    assert near_copies.find_near_copies(docs.where("false")).count() == 0


def test_a_pair_at_the_threshold_is_hardly_ever_given_up():
    pick = np.random.default_rng(1)
    own = near_copies.sketcher()
    same = pick.random((200_000, near_copies.VALUES)) < 0.85
    left = own.promising(np.ones(same.shape), same)
    assert len(left) > 0.9999 * len(same)
    unlike = pick.random((200_000, near_copies.VALUES)) < 0.4
    assert len(own.promising(np.ones(unlike.shape), unlike)) < 0.01 * len(unlike)
