"""Exact 0-based ranks by a hex digest key, without a single-task window.

``row_number() over (order by key)`` sorts everything in one task. Because the
key is a uniformly distributed hex digest, rows can instead be bucketed by the
key's first hex digits: a (map-side) count per bucket, running totals over that
small table, a broadcast of the per-bucket offsets back to the rows, and a
``row_number`` within each bucket. Buckets are spread over all shuffle
partitions, so the work grows with the cluster.

The offsets table has at most ``16 ** digits`` rows per partition group (65,536
by default), which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DIGITS = 4


def exact_rank(
    df: DataFrame,
    key_col: str,
    tiebreak_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
    out_col: str = "position",
    digits: int = DEFAULT_DIGITS,
) -> DataFrame:
    """Append ``out_col``: the 0-based rank of each row within its partition group,
    ordered by ``key_col`` (a lower-case hex string) and then ``tiebreak_cols``."""
    parts = list(partition_cols)
    bucketed = df.withColumn("_bucket", F.substring(F.col(key_col), 1, digits))
    counts = bucketed.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    off = F.broadcast(offsets)
    cond = [bucketed["_bucket"] == off["_bucket"]] + [
        bucketed[c].eqNullSafe(off[c]) for c in parts
    ]
    joined = bucketed.join(off, reduce(lambda a, b: a & b, cond)).select(
        bucketed["*"], off["_offset"]
    )
    within = Window.partitionBy(*parts, "_bucket").orderBy(
        F.col(key_col), *[F.col(c) for c in tiebreak_cols]
    )
    return joined.withColumn(
        out_col, (F.col("_offset") + F.row_number().over(within) - F.lit(1)).cast("long")
    ).drop("_bucket", "_offset")
