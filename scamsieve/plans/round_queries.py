"""Named queries over per-round validation logits (``round_logits``).

They turn logits into predictions, probabilities and verdicts, and summarise
each training round: binary metrics, classification report, confusion matrix,
mean loss, and the replay of early stopping that picks the round to keep.
Every summary is one partial aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.functions import scores as S
from scamsieve.operators import metrics as M
from scamsieve.sources.tables import read_table

ROUND_LOGITS = "round_logits"


def _logits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROUND_LOGITS)


def _with_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _logits(spark, folder).withColumn("predicted", S.predicted_class("logits"))


def predict_class(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class per example and round: scam only if its logit is larger."""
    return _with_predictions(spark, folder).select("example_id", "round", "label", "predicted")


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Legit and scam softmax probabilities, finite for extreme logits."""
    return _logits(spark, folder).select(
        "example_id",
        "round",
        S.legit_probability("logits").alias("legit_probability"),
        S.scam_probability("logits").alias("scam_probability"),
    )


def predict_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict, confidence and both probabilities rounded to four places."""
    v = S.verdict_columns("logits")
    return _logits(spark, folder).select(
        "example_id",
        "round",
        v["label"].alias("verdict"),
        v["confidence"].alias("confidence"),
        v["scam_probability"].alias("scam_probability"),
        v["legit_probability"].alias("legit_probability"),
    )


def _round_counts(spark: SparkSession, folder: str) -> DataFrame:
    loss = F.avg(S.cross_entropy("logits", "label")).alias("loss")
    return M.confusion_counts(_with_predictions(spark, folder), ["round"], extra=[loss])


def binary_metrics_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and scam precision, recall and F1 of each round."""
    return M.binary_metrics(_round_counts(spark, folder)).select(
        "round", "rows", "accuracy", "precision", "recall", "f1"
    )


def classification_report_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Five report rows per round: legit, scam, accuracy, macro and weighted averages."""
    return M.classification_report(_round_counts(spark, folder), ["round"])


def confusion_matrix_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Four (actual, predicted) cells per round, zeros included."""
    return M.confusion_matrix(_round_counts(spark, folder), ["round"])


def heldout_loss_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cross-entropy of each round's logits against the true labels."""
    return _round_counts(spark, folder).select("round", "loss")


def select_best_round(spark: SparkSession, folder: str) -> DataFrame:
    """Replay early stopping (patience 2) over the rounds' F1 and mark the kept round."""
    history = M.binary_metrics(_round_counts(spark, folder)).select("round", "f1", "accuracy", "loss")
    return M.replay_early_stopping(history).select("round", "f1", "accuracy", "loss", "is_best")


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of every round at each threshold from 0.01 to 0.99.

    Rows are first counted by the number of thresholds below their probability, so that the
    logits are read once and each round has at most 100 counts to add up.
    """
    grid = F.array(*[F.lit(k / 100) for k in range(1, 100)])
    p = S.scam_probability("logits")
    counts = _logits(spark, folder).select("round", "label", F.size(F.filter(grid, lambda t: p > t)).alias("passed")).groupBy(
        "round", "passed"
    ).agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("scams"))
    steps = counts.crossJoin(spark.range(1, 100).select(F.col("id").alias("step")))
    predicted = F.col("passed") >= F.col("step")
    swept = steps.groupBy("round", "step").agg(
        F.sum(F.when(predicted, F.col("rows")).otherwise(0)).alias("predicted_scam"),
        F.sum(F.when(predicted, F.col("scams")).otherwise(0)).alias("tp"),
        F.sum("scams").alias("actual"),
    )
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return swept.select(
        "round", F.get(grid, F.col("step").cast("int") - 1).alias("threshold"), "predicted_scam",
        ratio(F.col("tp"), F.col("predicted_scam")).alias("precision"), ratio(F.col("tp"), F.col("actual")).alias("recall"),
        ratio(2 * F.col("tp"), F.col("predicted_scam") + F.col("actual")).alias("f1"),
    )
