"""Repeatable order keys.

Sampling, shuffling and splitting order rows by an md5 hex digest of a seeded
string. Unlike ``rand(seed)`` the key depends only on the row's own values, so
results do not change with partitioning, file order or a retried task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def order_key(seed: int, purpose: str, *parts: Column) -> Column:
    """Lower-case md5 hex of ``'SEED:PURPOSE:PART1:PART2...'`` (UTF-8)."""
    pieces = [F.lit(f"{seed}:{purpose}")]
    for part in parts:
        pieces += [F.lit(":"), part.cast("string")]
    return F.md5(F.concat(*pieces))


def cap_key(seed: int, source: Column, row_id: Column) -> Column:
    """Order of rows within a (source, label) group for the per-class cap."""
    return order_key(seed, "cap", source, row_id)


def shuffle_key(seed: int, text: Column) -> Column:
    """Order of corpus texts for the seeded shuffle."""
    return order_key(seed, "shuffle", text)


def split_key(seed: int, text: Column) -> Column:
    """Order of corpus texts within a class for the stratified split."""
    return order_key(seed, "split", text)
