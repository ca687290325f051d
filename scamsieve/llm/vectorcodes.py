"""Vectors as short codes: one entry number for each part of a vector, from codebooks learnt by k-means.

Components become integers, so that sums and distances are exact and do not depend on the order
in which tasks finish. All parts of a batch at one position form a trie over their components.
Parts that begin alike share a node, and a node's distances to all entries are those of the node
above it plus one term. The trie is walked depth first, a range of sorted parts at a time, so that
a branch is finished before the next begins. At a leaf, the nearest entry takes the part's sum as
often as the part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scamsieve.llm import tables
from scamsieve.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26  # of a component as an integer; squares of such differences add up exactly
RANGE = 4096  # leaves of a trie that are walked together


def whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """One row of integers, ``floor(SCALE * x)``, for each vector."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), length)


def cuts(length: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if the length allows, else the first ones longer by one."""
    size, longer = divmod(length, parts)
    ends = [0, *np.cumsum([size + (k < longer) for k in range(parts)]).tolist()]
    return [slice(*ends[k : k + 2]) for k in range(parts)]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted, distinct ``points``: its nearest entry, the first of equals, and the squared distance."""
    best, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for start in range(0, len(points), RANGE):
        leaves = points[start : start + RANGE]
        new = np.zeros(len(leaves), bool)
        new[0] = True
        node, distance = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for values, targets in zip(leaves.T, entries.T):
            new[1:] |= values[1:] != values[:-1]
            first = np.flatnonzero(new)  # where each node of this depth has its first leaf
            distance = distance[node[first]] + (values[first, None] - targets) ** 2
            node = np.cumsum(new) - 1
        best[start : start + RANGE] = distance.argmin(axis=1)[node]
        error[start : start + RANGE] = distance.min(axis=1)[node]
    return best, error


@dataclass(frozen=True)
class Codebooks:
    """Entries of each part position, as an array of (entry, place within the part)."""

    length: int
    entries: list[np.ndarray]

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each position: itself, the distinct parts, which of them each vector has, how often
        each occurs, its entry, and its squared distance from that."""
        for position, (cut, entries) in enumerate(zip(cuts(self.length, len(self.entries)), self.entries)):
            points, which, times = np.unique(vectors[:, cut], axis=0, return_inverse=True, return_counts=True)
            yield position, points, which, times, *nearest(points, entries)

    def digest(self) -> str:
        return hashlib.sha256(",".join(str(x) for own in self.entries for x in own.ravel().tolist()).encode()).hexdigest()


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and has finite numbers alone."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col("embedding").isNotNull() & finite)


def learn_codebooks(rows: DataFrame, parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``rows`` (vec_id, embedding), all vectors of one length; None without rows.

    They start as the vectors of the ``size`` smallest ids. Each round gives every part of every
    vector to its nearest entry, and moves the entry to the mean of its parts, rounded down. Tasks
    return sums for each entry, never parts.
    """
    first = [row["embedding"] for row in rows.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(size).collect()]
    if not first:
        return None
    length = len(first[0])
    start = whole_numbers(pa.array(first, pa.list_(pa.float64())), length)
    books = Codebooks(length, [start[:, cut].copy() for cut in cuts(length, parts)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(own), own.shape[1] + 1), np.int64) for own in books.entries]
        for batch in batches:
            for position, points, _, times, best, _ in books.assign(whole_numbers(batch["embedding"], length)):
                np.add.at(totals[position], best, np.column_stack([times, points * times[:, None]]))
        found = [(p, e, sums[0], sums[1:]) for p, own in enumerate(totals) for e, sums in enumerate(own.tolist()) if sums[0]]
        position, entry, times, sums = zip(*found) if found else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(times, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
            ["position", "entry", "times", "sums"],
        )

    for _ in range(rounds):
        found = rows.select("embedding").mapInArrow(add_up, "position int, entry int, times long, sums array<long>")
        widest = max(own.shape[1] for own in books.entries)
        sums = [F.sum(F.get("sums", k)).alias(f"sum{k}") for k in range(widest)]
        moved = [own.copy() for own in books.entries]
        for row in found.groupBy("position", "entry").agg(F.sum("times").alias("times"), *sums).collect():
            own = moved[row["position"]]
            own[row["entry"]] = [row[f"sum{k}"] // row["times"] for k in range(own.shape[1])]
        books = Codebooks(length, moved)
    return books


def with_codes(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` (vec_id, label, embedding) as vec_id, label, code and error.

    The code has one byte for each part; the error is the squared distance, over all parts, between
    the vector and what its code stands for, in integers.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = whole_numbers(batch["embedding"], books.length)
            codes, errors = np.zeros((len(vectors), len(books.entries)), np.uint8), np.zeros(len(vectors), np.int64)
            for position, _, which, _, best, error in books.assign(vectors):
                codes[:, position] = best[which]
                errors += error[which]
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], packed, pa.array(errors)], schema.names)

    schema = T.StructType([rows.schema["vec_id"], rows.schema["label"]]).add("code", "binary").add("error", "long")
    return rows.select("vec_id", "label", "embedding").mapInArrow(code, schema)


def compress(rows: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of each whole vector in ``rows`` (vec_id, embedding, label).

    Vectors that are null or hold a null, NaN or infinity are left out, and so are those of another
    length than the one with the smallest id. Components beyond 2 ** 18 count as that. Repeated rows
    stay, as do empty vectors if all are empty; other columns are left out, whatever their names.
    ``label_error`` adds up the errors of all vectors with the same label, null being one.
    """
    rows = whole_vectors(rows).select("vec_id", "label", "embedding")
    first = rows.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    rows = rows.where(F.size("embedding") == (first[0] if first else 0))
    books = learn_codebooks(rows)
    coded = stored(with_codes(rows, books or Codebooks(0, [])), "codes")
    # A prefix tells a null label from all others.
    coded = coded.withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    totals = coded.groupBy("key").agg(F.sum("error").alias("label_error"))
    return coded.join(totals, "key").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256")
    )


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress(tables.read(spark, folder, "embeddings"))
