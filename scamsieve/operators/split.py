"""Stratified 80/10/10 split with exact, reproducible class quotas.

For ``N`` rows, ``H = (N + 4) div 5`` are held out and ``T = (H + 1) div 2`` of
those are test. Drawing ``k`` rows from a pool of ``n`` gives class ``c``
``(n_c * k) div n`` rows, and leftover rows go to the classes with the largest
remainder ``(n_c * k) mod n`` (the lower label on a tie). Train quotas draw from
the corpus, validation quotas from the held-out rows.

Within each class, rows are ranked by the md5 of ``'SEED:split:TEXT'`` (ties by
text): the lowest ranks are train, the next validation, the rest test. Since the
assignment depends only on each text, its label and the class counts, it can be
recomputed from the stored corpus or its CSV copy and gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scamsieve.functions import hashing as H
from scamsieve.operators.ranking import exact_rank

TRAIN, VALIDATION, TEST = "train", "validation", "test"
SPLITS = (TRAIN, VALIDATION, TEST)


def draw_quotas(counts: Mapping[int, int], k: int) -> dict[int, int]:
    """Rows per class when drawing ``k`` rows from a pool with class ``counts``."""
    n = sum(counts.values())
    if n == 0 or k <= 0:
        return {c: 0 for c in counts}
    quotas = {c: (nc * k) // n for c, nc in counts.items()}
    leftover = k - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * k) % n), c))
    for c in by_remainder[:leftover]:
        quotas[c] += 1
    return quotas


def split_quotas(counts: Mapping[int, int]) -> dict[str, dict[int, int]]:
    """Train, validation and test rows per class for class ``counts``."""
    n = sum(counts.values())
    held = (n + 4) // 5
    test = (held + 1) // 2
    train_q = draw_quotas(counts, n - held)
    pool = {c: counts[c] - train_q[c] for c in counts}
    val_q = draw_quotas(pool, held - test)
    test_q = {c: pool[c] - val_q[c] for c in counts}
    return {TRAIN: train_q, VALIDATION: val_q, TEST: test_q}


def class_counts(df: DataFrame, label_col: str = "label") -> dict[int, int]:
    """Rows per label (a tiny aggregate: one row per class)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label_col).count().collect() if r[0] is not None}


def assign_splits(
    corpus: DataFrame,
    seed: int = H.DEFAULT_SEED,
    counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Append ``split`` ('train', 'validation' or 'test') to every corpus row."""
    counts = dict(counts) if counts is not None else class_counts(corpus)
    quotas = split_quotas(counts)
    keyed = corpus.withColumn("_split_key", H.split_key(seed, F.col("text")))
    ranked = exact_rank(keyed, "_split_key", ["text"], partition_cols=["label"], out_col="_rank")
    train_limit = F.lit(0)
    val_limit = F.lit(0)
    for c in sorted(counts):
        t = quotas[TRAIN][c]
        v = quotas[VALIDATION][c]
        train_limit = F.when(F.col("label") == c, F.lit(t)).otherwise(train_limit)
        val_limit = F.when(F.col("label") == c, F.lit(t + v)).otherwise(val_limit)
    split = (
        F.when(F.col("_rank") < train_limit, F.lit(TRAIN))
        .when(F.col("_rank") < val_limit, F.lit(VALIDATION))
        .otherwise(F.lit(TEST))
    )
    return ranked.withColumn("split", split).drop("_split_key", "_rank")


def split_class_counts(split_rows: DataFrame) -> DataFrame:
    """Exactly six rows (split x label 0/1) with their counts, 0 when none."""
    agg = split_rows.agg(
        *[
            F.count_if((F.col("split") == s) & (F.col("label") == c)).alias(f"{s}_{c}")
            for s in SPLITS
            for c in (0, 1)
        ]
    )
    stack_args = ", ".join(f"'{s}', {c}, `{s}_{c}`" for s in SPLITS for c in (0, 1))
    return agg.selectExpr(f"stack(6, {stack_args}) as (split, label, rows)")
