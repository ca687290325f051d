"""Removal of passages that stand in an earlier document, word by word.

A passage is :data:`WINDOW` words in a row. To find those that documents share without
hashing every one of them across the cluster, shorter anchors are hashed only at positions
whose remainder by :data:`PERIOD` is in a difference cover: the differences of {0, 1, 3} make
up all remainders by 7, so that two equal passages, wherever they begin, have an equal anchor
at the same offset below 7. Only passages around an anchor that two documents share are then
extended to their full length and compared by hash.

Documents are dealt out once by a hash of their id. Each part sends every distinct hash one
time, however many of its documents hold it, so that a passage in a third of all documents
costs no more than one for each part. The hashes that one part sends to another are packed into
one row, and no hashes make no row: there are never more rows than hashes, however many the parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
KEY_BYTES = 5  # of an anchor's hash, beside the number of the part that compares it
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes | None) -> tuple[list[bytes], np.ndarray]:
    """The words between ASCII white space, and a hash of each."""
    words = (text or b"").split()
    return words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` words in a row."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * FACTOR + words[k : k + n]
    return out ^ (out >> np.uint64(29))


def anchors(words: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at the cover, and the keys of their anchors.

    A key is KEY_BYTES of the hash below the number of the part that compares it. A rare
    equal key of unequal anchors costs a comparison of passages and changes no result.
    """
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = run_hashes(words, ANCHOR)
    at = np.flatnonzero(np.isin(np.arange(len(hashes)) % PERIOD, COVER))
    low = np.uint64(8 * KEY_BYTES)
    return at, ((hashes[at] >> low) % np.uint64(n_parts) << low) | hashes[at] & np.uint64((1 << 8 * KEY_BYTES) - 1)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted ``known``; costs nothing for each of the known."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _pack_keys(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]).tobytes()


def _unpack_keys(packed: bytes, part: int) -> np.ndarray:
    keys = np.zeros((len(packed) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view("<u8").ravel() | np.uint64(part << 8 * KEY_BYTES)


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)


ASKED = pa.schema([("at", pa.int32()), ("part", pa.int32()), ("keys", pa.binary())])
FIRSTS = pa.schema([*ASKED, ("docs", pa.binary())])
KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the passages of documents with a smaller id.

    Returns doc_id, n_words, n_removed and ``kept``, the words left, joined by single spaces.
    Passages are judged on the texts as given, not on what is left of them. Null, empty and
    short texts lose nothing. Rows that repeat a doc_id do not count as earlier than each
    other. Other columns are left out, whatever their names.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_parts)).cast("int").alias("part"), "doc_id", F.col("text").cast("binary").alias("text")
    ).repartition(n_parts, "part")

    def ask(rows: pa.Table) -> pa.Table:
        """The distinct anchors of a part, for each part that compares them."""
        found = [anchors(word_hashes(text.as_py())[1], n_parts)[1] for text in rows["text"]]
        keys = np.unique(np.concatenate(found))
        at = (keys >> np.uint64(8 * KEY_BYTES)).astype(np.int64)
        cuts = np.flatnonzero(at[1:] != at[:-1]) + 1
        part = rows["part"][0].as_py()
        return _rows(ASKED, [(int(a[0]), part, _pack_keys(k)) for a, k in zip(np.split(at, cuts), np.split(keys, cuts)) if len(k)])

    def shared(rows: pa.Table) -> pa.Table:
        """Which anchors more than one part holds, told to those parts."""
        at = rows["at"][0].as_py()
        keys = [_unpack_keys(packed.as_py(), at) for packed in rows["keys"]]
        every = np.sort(np.concatenate(keys))
        common = np.unique(every[1:][every[1:] == every[:-1]])
        return _rows(ASKED, [
            (at, part.as_py(), _pack_keys(own)) for part, k in zip(rows["part"], keys) if len(own := k[among(k, common)])
        ])

    def extend(rows: pa.Table, told: pa.Table) -> pa.Table:
        """Each distinct passage around a shared anchor, with the first document of the part that has it."""
        if not rows.num_rows:
            return _rows(FIRSTS, [])
        texts = [word_hashes(text.as_py())[1] for text in rows["text"]]
        found = [anchors(words, n_parts) for words in texts]
        every = np.sort(np.concatenate([keys for _, keys in found]))
        common = np.unique(np.concatenate([
            every[1:][every[1:] == every[:-1]], *[_unpack_keys(k.as_py(), at.as_py()) for at, k in zip(told["at"], told["keys"])]
        ]))
        hashes, ids = [], []
        for doc_id, words, (at, keys) in zip(rows["doc_id"].to_pylist(), texts, found):
            if len(hits := at[among(keys, common)]):
                marks = np.zeros(len(words) + PERIOD, np.int64)
                marks[hits + 1] = 1  # so that a running sum counts the hits before a position
                marks = np.cumsum(marks)
                passages = np.arange(len(words) - WINDOW + 1)
                near = passages[marks[passages + PERIOD] > marks[passages]]
                hashes.append(run_hashes(words, WINDOW)[near])
                ids.append(np.full(len(near), doc_id))
        if not hashes:
            return _rows(FIRSTS, [])
        hashes, ids = first_documents(np.concatenate(hashes), np.concatenate(ids))
        at = (hashes % np.uint64(n_parts)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        cuts = np.flatnonzero(np.diff(at[order])) + 1
        part = rows["part"][0].as_py()
        return _rows(FIRSTS, [(int(at[k[0]]), part, hashes[k].tobytes(), ids[k].tobytes()) for k in np.split(order, cuts)])

    def earliest(rows: pa.Table) -> pa.Table:
        """The first document of all that has a passage, told to the parts with later ones."""
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in rows["keys"]]
        ids = [np.frombuffer(x.as_py(), np.int64) for x in rows["docs"]]
        every, first = first_documents(np.concatenate(keys), np.concatenate(ids))
        out = []
        for at, part, k, own in zip(rows["at"].to_pylist(), rows["part"].to_pylist(), keys, ids):
            best = first[np.searchsorted(every, k)]
            if len(late := np.flatnonzero(best < own)):
                out.append((at, part, k[late].tobytes(), best[late].tobytes()))
        return _rows(FIRSTS, out)

    def cut(rows: pa.Table, told: pa.Table) -> pa.Table:
        """The texts of a part without what an earlier document has."""
        ids = rows["doc_id"].to_pylist()
        texts = [word_hashes(text.as_py()) for text in rows["text"]]
        passages = [run_hashes(words, WINDOW) for _, words in texts]
        every = np.sort(np.concatenate([*passages, np.empty(0, np.uint64)]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])  # others of the part's own cannot matter
        own = [(p[hit], np.full(int(hit.sum()), i)) for p, i in zip(passages, ids) if (hit := among(p, twice)).any()]
        keys = [k for k, _ in own] + [np.frombuffer(x.as_py(), np.uint64) for x in told["keys"]]
        docs = [i for _, i in own] + [np.frombuffer(x.as_py(), np.int64) for x in told["docs"]]
        known, first = first_documents(np.concatenate([*keys, np.empty(0, np.uint64)]), np.concatenate([*docs, np.empty(0, np.int64)]))
        out = []
        for doc_id, (words, _), p in zip(ids, texts, passages):
            gone = np.zeros(len(words) + 1, np.int64)
            if len(known) and len(p):
                at = np.minimum(np.searchsorted(known, p), len(known) - 1)
                late = np.flatnonzero((known[at] == p) & (first[at] < doc_id))
                np.add.at(gone, late, 1)
                np.add.at(gone, late + WINDOW, -1)
            keep = np.cumsum(gone)[:-1] == 0
            kept = b" ".join([word for word, k in zip(words, keep.tolist()) if k])
            out.append((doc_id, len(words), int(len(words) - keep.sum()), kept.decode()))
        return _rows(KEPT, out)

    asked, firsts = "at int, part int, keys binary", "at int, part int, keys binary, docs binary"
    common = dealt.groupBy("part").applyInArrow(ask, asked).groupBy("at").applyInArrow(shared, asked)
    found = dealt.groupBy("part").cogroup(common.groupBy("part")).applyInArrow(extend, firsts)
    late = found.groupBy("at").applyInArrow(earliest, firsts)
    return dealt.groupBy("part").cogroup(late.groupBy("part")).applyInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def first_documents(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the smallest id of each."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    return hashes[new], ids[new]


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has, as counts and a digest."""
    return remove_repeats(tables.read(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
