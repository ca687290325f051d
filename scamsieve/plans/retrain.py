"""Retrain job: the classifier learns from messages that people have reviewed as well.

The reviewed messages that the corpus lacks get splits of their own, which join those of the
corpus, so that no text that a model was fitted on is ever among the held-out ones. The new
model is kept only if it beats the current one on the joined test split.

Outputs under the output folder: ``examples`` (the new ones), ``split`` (the joined
assignment), ``comparison`` (one row per model) and, if the new model is kept, ``model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.functions import text as TX
from scamsieve.model import classifier as CL
from scamsieve.operators import split as SP
from scamsieve.plans.train import fit_best_round, measure
from scamsieve.sources.tables import write_table

COMPARISON = (
    "model string, train_rows bigint, test_rows bigint, precision double, recall double, f1 double, kept boolean"
)


def examples_from_reviews(reviewed: DataFrame, corpus: DataFrame) -> DataFrame:
    """New corpus rows (text, label, category) from reviewed messages.

    ``reviewed`` has channel, text, label, reviewed_at and review_id. Texts are cleaned as the
    corpus is; of those that come more than once, the latest review gives the label.
    """
    cleaned = reviewed.withColumn("text", TX.clean_text("text")).where(TX.long_enough("text"))
    latest = F.max(F.struct("reviewed_at", "review_id", "label", "channel")).alias("latest")
    return (
        cleaned.groupBy("text").agg(latest)
        .select("text", "latest.label", F.col("latest.channel").alias("category"))
        .join(corpus.select("text"), "text", "left_anti")
    )


def retrain(
    spark: SparkSession,
    model_path: str,
    split: DataFrame,
    reviewed: DataFrame,
    output_path: str,
    params: CL.ClassifierParams = CL.ClassifierParams(),
) -> DataFrame:
    """Fit on ``split`` (text, label, category, split) plus reviewed messages; compare, keep the better.

    The model at ``model_path``, fitted on the train rows of ``split``, stays as it is; a
    missing one is an error. Returns the comparison.
    """
    out = output_path.rstrip("/")
    current = CL.load_model(spark, model_path)
    split = split.select("text", "label", "category", "split")
    examples = write_table(examples_from_reviews(reviewed, split), f"{out}/examples")
    joined = write_table(split.unionByName(SP.assign_splits(examples)), f"{out}/split", partition_by=["split"])
    retrained, _ = fit_best_round(joined, params=params)

    test = joined.where(F.col("split") == SP.TEST)
    before, after = measure(current, test).first(), measure(retrained, test).first()
    better = after["f1"] > before["f1"]
    if better:
        retrained.save(f"{out}/model")
    rows = [
        (name, fitted_on.where(F.col("split") == SP.TRAIN).count(), m["rows"], m["precision"], m["recall"], m["f1"], kept)
        for name, fitted_on, m, kept in (("current", split, before, not better), ("retrained", joined, after, better))
    ]
    return write_table(spark.createDataFrame(rows, COMPARISON).coalesce(1), f"{out}/comparison")
