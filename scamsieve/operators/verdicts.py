"""Verdict tables: review lines, monitoring aggregates and the keyed verdict merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.functions import scores as S
from scamsieve.functions import text as TX
from scamsieve.sources.tables import write_table

QUANTILES = (0.5, 0.9, 0.99)


def review_lines(
    scored: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = (),
    scam_wording: str = S.SCAM_WORDING,
    legit_wording: str = S.LEGIT_WORDING,
    with_scores: bool = True,
) -> DataFrame:
    """Human-readable review rows: excerpt, verdict wording, percentage confidence."""
    cols = [
        *keep,
        TX.excerpt(text_col).alias("excerpt"),
        S.verdict_wording("label", scam_wording, legit_wording).alias("verdict"),
        S.percent_text("confidence").alias("confidence_text"),
    ]
    if with_scores:
        cols.append(S.scores_text("scam_probability", "legit_probability").alias("scores"))
    return scored.select(*cols)


def probability_quantiles(
    scored: DataFrame,
    group_col: str,
    prob_col: str = "scam_probability",
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of a probability per group (rank error 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so a group holding
    most rows is summarised map-side without being gathered in one task.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    # percentile_approx skips nulls; a filter on the probability here would be
    # pushed below the scoring projection and evaluate the model twice.
    agg = scored.groupBy(group_col).agg(
        F.percentile_approx(prob_col, qs, accuracy).alias("_values")
    )
    return agg.select(
        group_col,
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
    )


# --- keyed verdict table ---------------------------------------------------------

MESSAGE_FIELDS = ["channel", "sender", "text", "sent_at"]
VERDICT_TABLE_COLUMNS = [
    "msg_id", "channel", "sender", "text", "sent_at",
    "first_arrived_at", "last_arrived_at", "label", "scam_probability",
]


def latest_per_message(deliveries: DataFrame) -> DataFrame:
    """One row per ``msg_id``: fields of the latest delivery, first and last arrival.

    Accepts raw deliveries (``arrived_at``) or rows of a verdict table
    (``first_arrived_at`` / ``last_arrived_at``), whose verdicts stay with the delivery
    they were made for; the reduction is associative and idempotent, so batches can be
    merged in any order, and repeatedly.
    """
    raw = "arrived_at" in deliveries.columns
    verdict = [] if raw else ["label", "scam_probability"]
    latest = F.struct(F.col("arrived_at" if raw else "last_arrived_at").alias("at"), *MESSAGE_FIELDS, *verdict)
    return deliveries.groupBy("msg_id").agg(
        F.max(latest).alias("_latest"),
        F.min("arrived_at" if raw else "first_arrived_at").alias("first_arrived_at"),
    ).select(
        "msg_id", *[F.col(f"_latest.{c}").alias(c) for c in MESSAGE_FIELDS],
        "first_arrived_at", F.col("_latest.at").alias("last_arrived_at"),
        *[F.col(f"_latest.{c}").alias(c) for c in verdict],
    )


def _score_verdicts(merged: DataFrame, model) -> DataFrame:
    scored = model.append_logits(merged, "text", "_logits")
    p = S.scam_probability("_logits")
    return scored.select(
        *[c for c in VERDICT_TABLE_COLUMNS if c not in ("label", "scam_probability")],
        F.when(p > F.lit(S.THRESHOLD), F.lit("scam")).when(p.isNotNull(), F.lit("legit")).alias("label"),
        F.round(p, S.DIGITS).alias("scam_probability"),
    ).select(*VERDICT_TABLE_COLUMNS)


def read_verdicts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current rows of a verdict table, one per ``msg_id``."""
    return latest_per_message(spark.read.parquet(table_path))


def merge_verdicts(spark: SparkSession, table_path: str, batch: DataFrame, model) -> DataFrame:
    """Upsert a batch of deliveries into the verdict table keyed by ``msg_id``.

    Only the batch is scored and written: its latest row per message is appended, and
    readers reduce the appended rows to one per message. Merging a batch again, or after a
    failure, changes nothing that they see. :func:`compact_verdicts` drops what is outdated.
    """
    scored = _score_verdicts(latest_per_message(batch), model)
    scored.write.mode("append").parquet(table_path)
    return latest_per_message(spark.read.schema(scored.schema).parquet(table_path))


def compact_verdicts(spark: SparkSession, table_path: str, target_path: str) -> DataFrame:
    """Write a verdict table's current rows to a new table, to which later batches can be merged."""
    return write_table(read_verdicts(spark, table_path), target_path)
