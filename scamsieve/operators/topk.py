"""Exact "k smallest per group" without funnelling a group through one task.

A window ``row_number() over (partition by group order by key) <= k`` sends every
row of a group to a single task. With a per-class cap the groups are few and
huge (a source's scam rows, its legit rows), so that does not scale. Here the
order key is a uniformly distributed hex digest, which allows a cheaper plan:

1. Count rows per group and per bucket of the key's first hex digits. The
   counts are a partial (map-side) aggregate, so hot groups cost nothing extra.
2. Running totals over the small count table give, per group, the bucket where
   the k-th row lies and how many rows of that bucket belong to the result.
3. Drop the rows beyond that bucket where they are read, and rank the others
   within their own bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 65,536 buckets a group: a bucket of a class of a billion rows has about 15,000.
DEFAULT_DIGITS = 4


def smallest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    tiebreak_cols: Sequence[str],
    k: int,
    digits: int = DEFAULT_DIGITS,
) -> DataFrame:
    """Rows of ``df`` that are among the ``k`` smallest ``(key, tiebreak)`` of their group.

    ``key_col`` must hold lower-case hex strings of equal length (an md5 digest).
    Exactly ``min(k, n)`` rows survive per group of ``n`` rows. The last bucket of each
    group of at least ``k`` rows is broadcast, one row a group: this is for groups such as
    the classes of a few sources, not for groups that grow with the data.
    """
    if k <= 0:
        return df.limit(0)
    bucket = F.substring(key_col, 1, digits)
    running = Window.partitionBy(*[f"_{c}" for c in group_cols]).orderBy("_last").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last = (
        df.groupBy(*[F.col(c).alias(f"_{c}") for c in group_cols], bucket.alias("_last"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_left", F.lit(k) - F.sum("_n").over(running) + F.col("_n"))
        .where((F.col("_left") > 0) & (F.col("_left") <= F.col("_n")))
        .drop("_n")
    )
    same_group = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group_cols])
    order = Window.partitionBy(*group_cols, "_bucket").orderBy(key_col, *tiebreak_cols)
    return (
        df.join(F.broadcast(last), same_group, "left")
        .withColumn("_bucket", bucket)
        .where(F.col("_last").isNull() | (F.col("_bucket") <= F.col("_last")))
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_last").isNull() | (F.col("_bucket") < F.col("_last")) | (F.col("_rank") <= F.col("_left")))
        .select(df.columns)
    )
