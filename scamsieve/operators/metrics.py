"""Evaluation metrics as small DataFrames.

Everything starts from one aggregate of four conditional counts (tn, fp, fn, tp)
per group, which Spark computes with map-side partial aggregation; precision,
recall, F1, the classification report and the confusion matrix are arithmetic
on that one row per group. Zero denominators give 0, never an error or NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label_col: str = "label",
    pred_col: str = "predicted",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group with ``rows, tn, fp, fn, tp`` (scam = 1 is positive)."""
    lab, pred = F.col(label_col), F.col(pred_col)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        *extra,
    ]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def binary_columns() -> dict[str, Column]:
    """Accuracy and scam-class precision, recall and F1 from confusion counts."""
    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    return {
        "accuracy": _ratio(tp + tn, rows),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Append accuracy, precision, recall and f1 to confusion counts."""
    return counts.withColumns(binary_columns())


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exactly four rows per group: (actual, predicted, rows), legit first."""
    return counts.select(
        *group_cols,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
                    for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ]
            )
        ),
    )


def classification_report(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and
    weighted averages; five rows per group, both classes always present."""
    tn, fp, fn, tp, rows = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    legit_support = tn + fp
    scam_support = fn + tp
    lp, lr, lf = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    sp, sr, sf = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * legit_support + b * scam_support, rows)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("row_name"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    null = F.lit(None).cast("double")
    return counts.select(
        *group_cols,
        F.inline(
            F.array(
                row("legit", lp, lr, lf, legit_support),
                row("scam", sp, sr, sf, scam_support),
                row("accuracy", null, null, _ratio(tp + tn, rows), rows),
                row("macro avg", (lp + sp) / 2, (lr + sr) / 2, (lf + sf) / 2, rows),
                row("weighted avg", weighted(lp, sp), weighted(lr, sr), weighted(lf, sf), rows),
            )
        ),
    )


def replay_early_stopping(
    history: DataFrame,
    round_col: str = "round",
    f1_col: str = "f1",
    patience: int = 2,
) -> DataFrame:
    """Walk rounds in order as an early-stopping trainer would.

    A round improves when its F1 is strictly above every earlier F1 (the first
    always improves); ``patience`` non-improving rounds in a row stop the walk
    after the last of them. Returns the walked rounds with ``is_best`` on the
    earliest round with the highest F1. ``history`` has one row per round, so
    the unpartitioned windows here run over a handful of rows.
    """
    order = Window.orderBy(round_col)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    h = history.withColumn(
        "_improves",
        F.coalesce(F.col(f1_col) > F.max(f1_col).over(earlier), F.lit(True)),
    )
    # A stop happens at a round closing a run of `patience` non-improving rounds.
    run = order.rowsBetween(-(patience - 1), 0)
    h = h.withColumn(
        "_stop_here",
        (F.count_if(~F.col("_improves")).over(run) == F.lit(patience)),
    )
    h = h.withColumn(
        "_stopped_before", F.coalesce(F.max(F.col("_stop_here").cast("int")).over(earlier), F.lit(0))
    )
    walked = h.where(F.col("_stopped_before") == 0)
    best = Window.orderBy(F.col(f1_col).desc(), F.col(round_col).asc())
    return (
        walked.withColumn("is_best", F.row_number().over(best) == 1)
        .drop("_improves", "_stop_here", "_stopped_before")
    )
