"""Named streaming queries: the inbound message files read as a stream.

Each query starts a Structured Streaming run that processes the files available
and stops, writing to an append-only table (or, for running counts, snapshots of
checkpointed state) in a fresh folder under the checkpoint folder, and returns
the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scamsieve import paths
from scamsieve.functions.text import DEFAULT_MAX_TOKENS
from scamsieve.model import classifier as CL
from scamsieve.plans import score as SC
from scamsieve.session import folder_key, run_dir
from scamsieve.sources.tables import table_path
from scamsieve.streaming import scoring as ST
from scamsieve.streaming.alerts import alerts_to_table


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    """The inbound table as a stream, be it one file or a folder of part files."""
    path = table_path(folder, "inbound_messages")
    if paths.is_folder(spark, path):
        return ST.read_message_stream(spark, path)
    return ST.read_message_stream(spark, folder, file_glob="inbound_messages.parquet", max_files_per_trigger=1)


def _model(spark: SparkSession, folder: str):
    return SC.load_fixed_model(spark, table_path(folder, "token_weights"), max_tokens=DEFAULT_MAX_TOKENS)


def _dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = run_dir(spark, name, folder_key(folder))
    return f"{base}/output", f"{base}/checkpoint"


def stream_score_inbound(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per non-blank arriving message, appended to an output table."""
    model = _model(spark, folder)
    out, ckpt = _dirs(spark, "stream_score", folder)
    cols = ["msg_id", "channel", "arrived_at", "text", *SC.VERDICT_COLUMNS]
    return ST.score_to_table(
        spark, _stream(spark, folder), model, out, ckpt, cols
    )


def stream_verdict_report(spark: SparkSession, folder: str) -> DataFrame:
    """Review line (excerpt, verdict wording, percentage) per non-blank arriving message."""
    model = _model(spark, folder)
    out, ckpt = _dirs(spark, "stream_report", folder)
    return ST.review_to_table(spark, _stream(spark, folder), model, out, ckpt)


def stream_channel_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of scam and legit verdicts per channel over the stream."""
    model = _model(spark, folder)
    out, ckpt = _dirs(spark, "stream_counts", folder)
    return ST.count_verdicts_to_table(
        spark, _stream(spark, folder), model, out, ckpt
    )


def stream_hourly_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scam and legit verdicts per hour of sending and channel; what comes over three days late
    counts apart, under hour null. Whole texts are scored."""
    model = SC.load_fixed_model(spark, table_path(folder, "token_weights"))
    out, ckpt = _dirs(spark, "stream_hours", folder)
    return ST.count_hours_to_table(spark, _stream(spark, folder), model, out, ckpt)


def stream_sender_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert as soon as a sender has sent three scam messages within a day, at most one a day.
    Whole texts are scored."""
    model = SC.load_fixed_model(spark, table_path(folder, "token_weights"))
    out, ckpt = _dirs(spark, "stream_alerts", folder)
    return alerts_to_table(spark, _stream(spark, folder), model, out, ckpt)


def stream_score_inbound_trained(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the saved trained model for every non-blank arriving message."""
    from scamsieve.plans.model_queries import trained_model_path

    model = CL.load_model(spark, trained_model_path(spark, folder))
    out, ckpt = _dirs(spark, "stream_score_trained", folder)
    cols = ["msg_id", "arrived_at", "text", *SC.VERDICT_COLUMNS]
    return ST.score_to_table(
        spark, _stream(spark, folder), model, out, ckpt, cols
    )
