"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, as remainders by a prime, give the hash of any span
with one subtraction. Equal spans are so recognised without comparing characters, and the
longest common extension of two places is found by binary search. A fingerprint is a text's
length and whole hash, followed by the smallest hashes of its windows of :data:`WINDOW`
characters; the share of these that two fingerprints have in common estimates how much of
the two texts is alike.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIME = np.uint64((1 << 31) - 1)
BASES = (911382323, 972663749)
WINDOW = 8
SKETCH = 64


class Powers:
    """Powers of a number by PRIME, as many as the longest text so far has needed."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def first(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), int(PRIME)))
            self.known = np.concatenate([self.known, self.known * step % PRIME])
        return self.known[:n]


UP = [Powers(base) for base in BASES]
DOWN = [Powers(pow(base, -1, int(PRIME))) for base in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text; position i holds that of the first i characters."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(points)
        self.sums = [
            np.append(np.uint64(0), np.cumsum(points * up.first(self.size) % PRIME) % PRIME) for up in UP
        ]

    def spans(self, start: int, stop: int, length: int) -> np.ndarray:
        """Hashes of the spans of ``length`` that begin in ``start`` to ``stop`` (exclusive)."""
        out = np.zeros(stop - start, np.uint64)
        for sums, down in zip(self.sums, DOWN):
            between = sums[start + length : stop + length] + PRIME - sums[start:stop]
            # Divided by the base to the power of the start, a span's hash is that of its content.
            out = out << np.uint64(31) | between % PRIME * down.first(stop)[start:] % PRIME
        return out

    def span(self, start: int, length: int) -> int:
        """The same for one span, in plain integers: for a single value these are much faster than arrays."""
        out, prime = 0, int(PRIME)
        for sums, down in zip(self.sums, DOWN):
            between = int(sums[start + length]) - int(sums[start])
            out = out << 31 | between * int(down.first(start + 1)[start]) % prime
        return out


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """Length of the longest equal spans that begin at ``i`` in one text and ``j`` in the other."""
    low, high = 0, min(a.size - i, b.size - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, middle) == b.span(j, middle):
            low = middle
        else:
            high = middle - 1
    return low


class Fingerprint(NamedTuple):
    size: int
    whole: int
    sketch: np.ndarray

    def __str__(self) -> str:
        return f"{self.size:08x}{self.whole:016x}" + self.sketch.astype(">u4").tobytes().hex()


def fingerprint(text: PrefixHashes) -> Fingerprint:
    """Equal texts have equal fingerprints.

    In a text shorter than two windows its starts of less than a window count as well, so that
    it has something in common with a copy of which only a few characters are left.
    """
    if not text.size:
        return Fingerprint(0, 0, np.empty(0, np.uint64))
    hashes = text.spans(0, text.size - WINDOW + 1, WINDOW) if text.size >= WINDOW else np.empty(0, np.uint64)
    if text.size < 2 * WINDOW:
        starts = [text.span(0, length) for length in range(1, min(WINDOW - 1, text.size) + 1)]
        hashes = np.append(hashes, np.array(starts, np.uint64))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):  # so that their order is as good as random
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(factor)
    hashes >>= np.uint64(32)
    take = 4 * SKETCH
    while True:  # more for a text whose windows repeat
        least = np.unique(np.partition(hashes, take)[:take] if take < len(hashes) else hashes)[:SKETCH]
        if len(least) == SKETCH or take >= len(hashes):
            return Fingerprint(text.size, text.span(0, text.size), least)
        take *= 8


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Estimated share of windows that two texts have in common; 1 for equal texts alone."""
    if a[:2] == b[:2]:
        return 1.0
    either = np.union1d(a.sketch, b.sketch)[:SKETCH]
    both = np.intersect1d(np.intersect1d(a.sketch, b.sketch), either)
    # Texts that repeat the same passages differ even where all their windows are the same.
    return min(len(both) / max(1, len(either)), SKETCH / (SKETCH + 1))


@lru_cache(maxsize=2)
def _read(text: str) -> tuple[PrefixHashes, Fingerprint]:
    """Kept for the next row, whose text is often one that this row was compared with."""
    hashes = PrefixHashes(text)
    return hashes, fingerprint(hashes)


def compare(text: Column, *others: Column) -> Column:
    """The ``fingerprint`` of a whole text, and for each of ``others`` its own ``fingerprint``, the
    ``likeness`` of both from 0 to 1, and the length of their ``common_prefix``.

    A null text counts as empty, and an empty one is like another empty one alone.
    """

    @F.arrow_udf("struct<fingerprint:string,others:array<struct<fingerprint:string,likeness:double,common_prefix:bigint>>>")
    def compared(texts: pa.Array, *others: pa.Array) -> pa.Array:
        rows = []
        for text, *beside in zip(texts, *others):
            hashes, own = _read(text.as_py() or "")
            found = []
            for other in beside:
                other_hashes, other_print = _read(other.as_py() or "")
                found.append((str(other_print), likeness(own, other_print), common_extension(hashes, 0, other_hashes, 0)))
            rows.append({"fingerprint": str(own), "others": [dict(zip(("fingerprint", "likeness", "common_prefix"), x)) for x in found]})
        return pa.array(rows, COMPARED)

    return compared(text, *others)


COMPARED = pa.struct([
    ("fingerprint", pa.string()),
    ("others", pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64()), ("common_prefix", pa.int64())]))),
])
