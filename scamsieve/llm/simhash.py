"""SimHash near-duplicates, joined by covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's
shingles. Two fingerprints that differ in at most ``radius`` bits are sure to agree on all
bits of at least one mask: bit i has a random non-zero code of radius + 1 binary digits, there
is one mask for each non-zero combination of digits, and the mask holds the bits whose code has
an odd share in the combination. For any ``radius`` bits some combination is even for all of
them, so that its mask leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.components import smallest_reachable, whole_groups
from scamsieve.llm.tables import stored

SHINGLE = 3
RADIUS = 3
SEED = 42


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())],
        np.uint64,
    )
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[k : k + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The 64 bits of each whole text as a signed bigint; 0 for null, empty or blank texts."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(text.as_py() or b"", shingle) for text in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return of(text.cast("binary"))


def covering_masks(radius: int, seed: int = SEED) -> list[int]:
    """2 ** (radius + 1) - 1 masks of which any ``radius`` bits miss at least one."""
    codes = np.random.default_rng(seed).permutation(np.arange(64) % (2 ** (radius + 1) - 1) + 1).tolist()
    return [
        sum(((code & choice).bit_count() & 1) << bit for bit, code in enumerate(codes))
        for choice in range(1, 2 ** (radius + 1))
    ]


def near_in_group(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect just the unsigned values that chains of near ones connect.

    A breadth-first walk: each value is compared with those not yet reached, so that a group
    in which all are near takes one pass and gives one pair for each value but the first.
    """
    left = np.arange(len(values))
    while len(left):
        front, left = [int(left[0])], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= radius
            for k in left[near].tolist():
                yield at, k
                front.append(k)
            left = left[~near]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between rows of ``prints`` (id, bits) with distinct bits.

    The links connect all fingerprints that chains of steps of at most ``radius`` bits
    connect, and no others; near pairs that are connected anyway need not be among them.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keyed = prints.select(
        F.posexplode(F.array(*[F.lit(m).bitwiseAND(F.col("bits")) for m in masks])).alias("mask", "masked"), "id", "bits"
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, ids, bits), bounds in whole_groups(batches, 2):
            sizes = np.diff(bounds)
            links = [
                (ids[start + i], ids[start + j])
                for start, size in zip(bounds[:-1][sizes > 1].tolist(), sizes[sizes > 1].tolist())
                for i, j in near_in_group(bits[start : start + size].view(np.uint64), radius)
            ]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(n, "mask", "masked").sortWithinPartitions("mask", "masked").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, bits, component_id) of each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that chains of fingerprints at most ``radius``
    bits apart reach. Null, empty and blank texts have the fingerprint 0 and link like any
    other; a text of fewer words than ``shingle`` is one shingle. Repeated rows stay as they
    are, and other columns are left out, whatever their names.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("bits")), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    groups = smallest_reachable(near_links(distinct, radius))
    # Written, so that Spark can split a fingerprint that a large share of all rows has.
    groups = stored(distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id")), "groups")
    return prints.join(groups, "bits").select("doc_id", "bits", "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(tables.read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
