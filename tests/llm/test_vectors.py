"""Vector codes and whitening against plain Python and numpy.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from pagetide.llm import vector_codes, whitening
from pagetide.llm.jobs import vector_code_table, whitened_vectors


def usable(rows):
    return [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]


def codes_by_hand(rows, parts: int = 16, entries: int = 64, rounds: int = 2) -> Counter:
    """The definition with Python integers: ``vec_id, embedding, label``."""
    kept = [(i, [math.floor(256 * c) for c in v], label) for i, v, label in usable(rows)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda r: (kept[r][0], kept[r][1]))[:entries]
    books = [[cut[r][p] for r in first] for p in range(parts)]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(part, e)), k)
                     for k, e in enumerate(books[p])) for p, part in enumerate(row)]
                for row in cut]

    for _ in range(rounds):
        members = defaultdict(list)
        for row, found in zip(cut, assign()):
            for p, (_, k) in enumerate(found):
                members[p, k].append(row[p])
        for (p, k), own in members.items():
            books[p][k] = [sum(column) // len(own) for column in zip(*own)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode())
    results = [("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
               for found in assign()]
    by_label = Counter()
    for (_, _, label), (_, error) in zip(kept, results):
        by_label[label] += error
    return Counter((i, code, error, by_label[label], digest.hexdigest())
                   for (i, _, label), (code, error) in zip(kept, results))


def read(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    return [tuple(r) for r in rows.select("vec_id", "embedding", "label").collect()]


def test_codes_equal_the_definition(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert Counter(map(tuple, vector_code_table(spark, folder).collect())) == codes_by_hand(
            read(spark, folder))


def test_codes_of_parts_that_need_padding_and_ties(spark):
    values = [-0.01, 0.0, 0.004, 0.5]
    rows = [(i, list(v), i % 2 or None) for i, v in enumerate(product(values, repeat=6))][::9]
    rows += [(3, None, 1), (4, [None] * 6, 1), (5, [math.nan] + [0.0] * 5, 1), (6, [], 1),
             (7, [0.0] * 5 + [-math.inf], 1)] + rows[:20]
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "vec_id long, embedding array<float>, label int, code string")
    found = vector_codes.compress_vectors(table, parts=2, entries=7, rounds=3)
    assert Counter(map(tuple, found.collect())) == codes_by_hand(rows, 2, 7, 3)
    assert vector_codes.compress_vectors(table.where("false")).count() == 0


def test_nearest_equals_all_distances():
    pick = np.random.default_rng(2)
    for width in (1, 3, 4, 8, 13):
        parts, entries = pick.integers(-4, 5, (500, width)), pick.integers(-4, 5, (40, width))
        every = ((parts[:, None] - entries) ** 2).sum(axis=2)
        codes, distances = vector_codes.nearest(parts, entries)
        assert (codes == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()


def test_decoding_is_off_by_the_error(spark, sf0001):
    kept = vector_codes.finite_vectors(
        spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")), "vec_id", "label")
    books = vector_codes.learn_codebooks(kept)
    vectors = {r["vec_id"]: np.array(r["embedding"]) for r in kept.collect()}
    for r in vector_codes.encode_vectors(kept, books).collect():
        off = np.linalg.norm(vectors[r["vec_id"]] - vector_codes.decode_vector(r["code"], books))
        assert abs(off - math.sqrt(r["error"]) / 256) < 8 / 256


def spectrum(values, seed: int = 0) -> np.ndarray:
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))[0]
    return turned * np.array(values) @ turned.T


@pytest.mark.parametrize("values", [
    [5.0], [0.0] * 4, [3.0] * 7, [1e6, 1, 1, 1e-3, 0, 0], list(np.geomspace(1, 1e-12, 30)),
    list(1 + np.arange(64) * 1e-4), [0] * 20 + [1] * 20 + [2, 2, 3], list(range(100))])
def test_components_diagonalise_any_covariance(values):
    covariance = spectrum(values)
    variances, axes = whitening.principal_components(covariance)
    size = max(values) or 1
    assert np.allclose(variances, sorted(values, reverse=True), atol=1e-13 * size * len(values))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.allclose(axes * variances @ axes.T, covariance, atol=1e-13 * size * len(values))


def by_numpy(rows, components: int = 8):
    """``{vec_id: (n, deviation, [whitened])}``, shares of variance."""
    kept = usable(rows)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in kept]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    centred = np.array([[(n * a - s) / n for a, s in zip(v, sums)] for v in x])
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    shares = variances / np.trace(centred.T @ centred / n)
    white = centred @ axes / np.sqrt(variances)
    return {i: (n, sum((n * a - s) ** 2 for a, s in zip(v, sums)), w)
            for (i, _, _), v, w in zip(kept, x, white)}, shares


def test_whitening_equals_numpy(spark, sf0001, odd):
    for folder in (sf0001, odd):
        expected, shares = by_numpy(read(spark, folder))
        found = defaultdict(dict)
        for r in whitened_vectors(spark, folder).collect():
            found[r["vec_id"]][r["component"]] = r
            assert abs(r["explained"] / shares[r["component"] - 1] - 1) < 1e-9
            assert 0 <= r["identity_error"] < 1e-9
        assert found.keys() == expected.keys()
        signs = np.zeros(8)
        for i, (n, deviation, white) in expected.items():
            rows = [found[i][c] for c in range(1, 9)]
            assert {(r["n"], r["deviation"]) for r in rows} == {(n, deviation)}
            signs += np.sign(white * [r["whitened"] for r in rows])
            assert np.allclose(np.abs(white), [abs(r["whitened"]) for r in rows], atol=1e-7)
        assert (np.abs(signs) > 0.9 * len(expected)).all()


def test_whitening_without_variance_and_of_large_numbers(spark):
    schema = "vec_id long, embedding array<double>, n string"
    same = spark.createDataFrame([(1, [0.5, 2.0], "x"), (1, [0.5, 2.0], "x"), (2, None, "x")],
                                 schema)
    rows = whitening.whiten(same).collect()
    assert [(r["vec_id"], r["n"], r["deviation"], r["whitened"]) for r in rows] == [
        (1, 2, 0, None)] * 4
    assert whitening.whiten(same.where("false")).count() == 0

    far = spark.createDataFrame([(1, [1e9, 0.0], ""), (2, [-1e9, 0.0], ""), (3, [0.0, 0.5], "")],
                                schema)
    rows = whitening.whiten(far).where("component = 1").orderBy("vec_id").collect()
    x = [1024 * 10 ** 9, -1024 * 10 ** 9, 0]
    assert [int(r["deviation"]) for r in rows] == [
        (3 * a) ** 2 + (3 * b - 512) ** 2 for a, b in zip(x, [0, 0, 512])]
