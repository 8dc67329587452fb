"""Short codes for vectors, in integers throughout.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of its codebook.  Parts and entries are compared after a
Walsh-Hadamard transform, which multiplies every squared distance by the
length of the transform.  Coefficients are added from slow to fast changing ones.
After the first half, the entry that leads sets a bound, and every entry beyond it
is out before the rest is looked at.  No step rounds, so codes and errors are the
same on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.llm.near_duplicates import sent_or_shuffled
from pagetide.llm.vectors import finite_vectors, matrix, sum_in_tasks
from pagetide.llm.working import share_package, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps of the integer grid in a unit of a component.
SCALE = 256
#: Larger components could overflow a distance in parts of up to 64 places.
LARGEST = 2 ** 12


def walsh_matrix(length: int) -> np.ndarray:
    """Walsh functions of at least ``length`` places as columns, by their number
    of sign changes; places beyond ``length`` meet zeros and are left out."""
    walsh = np.ones((1, 1), np.int64)
    while len(walsh) < length:
        walsh = np.block([[walsh, walsh], [walsh, -walsh]])
    changes = (np.diff(walsh, axis=1) != 0).sum(axis=1)
    return walsh[np.argsort(changes)].T[:length]


def on_grid(values: np.ndarray) -> np.ndarray:
    """Components as integers, rounded down."""
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST} can't be compressed exactly")
    return np.floor(SCALE * values).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry, the first of equals, and its squared distance."""
    walsh = walsh_matrix(parts.shape[1])
    x, e = (parts @ walsh).T.copy(), (entries @ walsh).T.copy()
    largest = (int(np.abs(x).max()) + int(np.abs(e).max())) ** 2 * len(x)
    if largest < 2 ** 31:
        x, e = x.astype(np.int32), e.astype(np.int32)
    start = (len(x) + 1) // 2
    sums = sum((x[k][:, None] - e[k]) ** 2 for k in range(start))
    likely = sums.argmin(axis=1)
    known = sum((x[k] - e[k][likely]) ** 2 for k in range(len(x)))
    row, entry = np.divmod(np.flatnonzero(sums <= known[:, None]), e.shape[1])
    sums = sums[row, entry]
    for k in range(start, len(x)):
        sums += (x[k][row] - e[k][entry]) ** 2
        left = np.flatnonzero(sums <= known[row])
        row, entry, sums = row[left], entry[left], sums[left]
    # Rows are still in order, and the smallest pair of sum and entry wins.
    best = np.minimum.reduceat(sums.astype(np.int64) * len(entries) + entry,
                               np.flatnonzero(np.diff(row, prepend=-1)))
    return best % len(entries), best // len(entries) // len(x)


def assign(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances, one column per part.

    ``codebooks`` has the axes part, entry, position.
    """
    parts = on_grid(vectors).reshape(len(vectors), len(codebooks), -1)
    found = [nearest(parts[:, p], codebooks[p]) for p in range(len(codebooks))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks with the axes part, entry, position.

    They start as the parts of the vectors with the smallest ids.  Each round
    moves every entry to the mean of its parts, rounded down; an entry without
    parts stays.  ``vectors`` are finite, with ``vec_id`` and ``embedding``.
    """
    first = np.array([r["embedding"] for r in vectors.orderBy("vec_id", "embedding")
                      .limit(entries).collect()])
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    size = first.shape[1]
    if size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    codebooks = on_grid(first).reshape(len(first), parts, -1).swapaxes(0, 1)

    for _ in range(rounds):
        def add(batch: pa.RecordBatch, books: np.ndarray = codebooks) -> list[np.ndarray]:
            values = matrix(batch["embedding"], size)
            codes, _ = assign(values, books)
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
            at = (np.arange(parts), codes)
            np.add.at(counts, at, 1)
            np.add.at(sums, at, on_grid(values).reshape(len(values), parts, -1))
            return [counts, sums]

        counts, sums = sum_in_tasks(vectors, add, "long")
        used = counts[:, :, None]
        codebooks = np.where(used > 0, sums // np.maximum(used, 1), codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of finite vectors.

    ``code`` has two hexadecimal digits per part, and ``error`` is the squared
    distance between the vector and its entries on the integer grid.
    """
    size = codebooks.shape[0] * codebooks.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes, errors = assign(matrix(batch["embedding"], size), codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"],
                 pa.array([c.tobytes().hex() for c in codes.astype(np.uint8)], pa.string()),
                 pa.array(errors.sum(axis=1))], names=["vec_id", "label", "code", "error"])

    share_package(vectors.sparkSession.sparkContext)
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def decode_vector(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in the middle of its grid cells."""
    entries = codebooks[np.arange(len(codebooks)), list(bytes.fromhex(code))]
    return (entries.ravel() + 0.5) / SCALE


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of each vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; further columns are
    ignored.  Rows whose embedding is null or empty, or holds a null or a value
    that is not finite, are left out.  ``label_error`` adds up the errors of all
    vectors with the same label, those without one together.  One row per
    remaining row, repeated rows included; an empty table gives none.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = finite_vectors(vectors, "vec_id", "label")
    codebooks = learn_codebooks(kept, parts, entries, rounds)
    encoded = stored(encode_vectors(kept, codebooks), "codes")
    totals = sent_or_shuffled(encoded.groupBy(F.col("label").alias("of_label"))
                              .agg(F.sum("error").alias("label_error")))
    return (encoded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
