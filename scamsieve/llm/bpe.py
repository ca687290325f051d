"""Byte-level BPE: texts to token ids by a given rank table, and ids back to bytes.

Texts are split by the tokenizer's pattern, and the distinct words of a batch are encoded
together. An inverted index holds, for each possible merge, the positions of its pair over
all those words. Merges are applied in the order of their rank, each at all its positions,
and only the neighbours of a merged pair enter the index anew. What a word became is kept
for the batches that follow: all words since the count last reached :data:`KEPT_WORDS`, and
those of the time before that, as long as they are met again.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.coding import parts, with_ids

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
KEPT_WORDS = 80_000
NO_RANK = np.iinfo(np.int64).max

BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# All but the last of several blanks in a row. SPLIT keeps them as one piece, as it does the
# blanks that end a text; between such pieces, every single space starts a new piece.
SEVERAL = re.compile(f"([{BLANKS}]+)(?=[{BLANKS}])")


def parse_ranks(table: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    pairs = (line.split() for line in table.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def words_of(text: str) -> list[str]:
    """Words whose encodings, strung together, are the text's.

    A word stands for itself with a blank before it; one that begins with a blank stands
    for what follows that blank.
    """
    body = text.rstrip(BLANKS)
    words: list[str] = []
    for k, part in enumerate(SEVERAL.split(body)):
        if k % 2:
            words.append(" " + part)
        elif part:
            words += part.split(" ")
            words[-1 - part.count(" ")] = " " + words[-1 - part.count(" ")]
    if len(body) < len(text):
        words.append(" " + text[len(body) :])
    return words


class Codec:
    """Encodes and decodes with one rank table; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes((b,))] for b in range(256)])
        pairs = sorted(
            (ranks[a] << 32 | ranks[b], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if (a := token[:i]) in ranks and (b := token[i:]) in ranks
        )
        self.pair_keys, self.pair_ranks = np.array(pairs).T.copy()
        # Tokens that can at once be part of a merge that ranks no later than their own.
        sides = np.concatenate([self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF])
        self.early = set(sides[np.tile(self.pair_ranks, 2) <= sides].tolist())

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two neighbouring tokens, or NO_RANK."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece, by replaying the merges over all pieces at once."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        n = int(ends[-1]) if len(ends) else 0
        piece = np.repeat(np.arange(len(pieces)), sizes)
        # Position n stands for "none"; its token -1 makes a pair that no merge knows.
        symbols = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - sizes], after[n], before[n] = n, n, n, n
        index: dict[int, list[np.ndarray]] = {}
        order: list[int] = []

        def enter(rank: int, places: np.ndarray) -> None:
            if rank not in index:
                index[rank] = []
                heappush(order, rank)
            index[rank].append(places)

        def enter_pairs(left: np.ndarray) -> None:
            rank = self.rank_of(symbols[left], symbols[after[left]])
            by_rank = np.argsort(rank, kind="stable")
            by_rank = by_rank[: np.searchsorted(rank, NO_RANK, sorter=by_rank)]
            left, rank = left[by_rank], rank[by_rank]
            cuts = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    enter(int(rank[start]), left[start:end])

        enter_pairs(np.arange(n))
        while order:
            rank = heappop(order)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[np.append(True, places[1:] != places[:-1])]
            places = places[self.rank_of(symbols[places], symbols[after[places]]) == rank]
            if not len(places):
                continue
            if rank in self.early:  # the first place of each piece; the others wait their turn
                first = np.append(True, piece[places[1:]] != piece[places[:-1]])
                if not first.all():
                    enter(rank, places[~first])
            else:  # of places that overlap in a row, every other one
                k = np.arange(len(places))
                free = np.append(True, after[places[:-1]] != places[1:])
                first = (k - np.maximum.accumulate(np.where(free, k, 0))) % 2 == 0
            left = places[first]
            right = after[left]
            symbols[left], symbols[right] = rank, -1
            after[left] = after[right]
            before[after[left]] = left
            before[n] = n
            near = np.concatenate([before[left], left])
            enter_pairs(near[(near < n) & (after[near] < n)])
        kept = symbols[:n] >= 0
        packed = symbols[:n][kept].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(piece[kept], minlength=len(pieces)))).tolist()]
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        split = [self.split.findall(word[1:] if word[0:1] == " " else " " + word) for word in words]
        packed: dict[str, bytes] = {}
        rest: list[str] = []
        for piece in set(chain.from_iterable(split)):
            rank = self.ranks.get(piece.encode())
            if rank is None:
                rest.append(piece)
            else:
                packed[piece] = rank.to_bytes(4, "little")
        if rest:
            packed.update(zip(rest, self.merge([piece.encode() for piece in rest])))
        self.known.update((word, b"".join([packed[piece] for piece in parts])) for word, parts in zip(words, split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian unsigned 32-bit integers."""
        split = list(map(words_of, texts))
        coded = [list(map(self.known.get, words)) for words in split]
        if missing := {word for words, ids in zip(split, coded) if None in ids for word, x in zip(words, ids) if x is None}:
            again = {word: self.older[word] for word in missing & self.older.keys()}
            if len(self.known) + len(missing) > KEPT_WORDS:
                self.known, self.older = {}, self.known
            self.known.update(again)
            self.learn(list(missing - again.keys()))
            for words, ids in zip(split, coded):
                if None in ids:
                    ids[:] = [self.known[word] if x is None else x for word, x in zip(words, ids)]
        return list(map(b"".join, coded))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(table: bytes, pattern: str) -> Codec:
    return Codec(parse_ranks(table), pattern)


def encode_texts(text: Column, table: bytes, pattern: str = SPLIT) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``table`` is the content of a rank file (about a megabyte; it travels with the tasks).
    Special tokens have no meaning: their strings are ordinary text. A null or empty text
    has no ids. Equal texts get equal ids; no other column plays a part.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(table, pattern)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        coded = (codec.encode([text or "" for text in part["text"].to_pylist()]) for part in parts(batch, "text"))
        return pa.array(chain.from_iterable(coded), pa.binary())

    return encode(text)


def decode_ids(ids: Column, table: bytes) -> Column:
    """The bytes that packed ids stand for; null for null."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        codec = _codec(table, SPLIT)
        return pa.array((None if x.as_py() is None else codec.decode(x.as_py()) for x in packed), pa.binary())

    return decode(ids)


def with_token_ids(docs: DataFrame, keep: list[str], table: bytes, decoded: bool = False) -> DataFrame:
    """Columns ``keep``, the ids of each whole text, and what they decode to: see :func:`coding.with_ids`."""
    return with_ids(docs, keep, partial(_codec, table, SPLIT), decoded)


def read_rank_table(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """A rank file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def with_token_digests(docs: DataFrame, table: bytes) -> DataFrame:
    """doc_id, number of tokens, and digests of the ids and of the bytes they decode to."""
    return with_token_ids(docs, ["doc_id"], table, decoded=True).select(
        "doc_id",
        F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both."""
    return with_token_digests(tables.read(spark, folder, "documents"), read_rank_table())
