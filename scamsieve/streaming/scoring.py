"""Continuous scoring of arriving messages with Structured Streaming.

Each arriving text is stripped of outer whitespace; null or empty results are
skipped (words such as ``quit`` are ordinary text). The model is loaded once per
run and applied as a stateless map, so scoring adds no shuffle and no state.
Output sinks are append-only file tables with a checkpoint: a stopped query
restarts where it left off, with no lost or repeated rows, and the final result
does not depend on how input was cut into micro-batches.

Counts are the stateful jobs: their small state (a row per channel and label, or also per
hour for as long as it can grow) lives in the checkpointed state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve import paths
from scamsieve.functions import scores as S
from scamsieve.functions import text as TX
from scamsieve.operators import verdicts as V
from scamsieve.sources import schemas

STRIPPED = "_stripped_text"


def read_message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream of message files landing in ``folder`` with the declared schema."""
    reader = spark.readStream.schema(schemas.INBOUND_MESSAGES).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def non_blank(stream: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose stripped text is non-empty, with the stripped text in ``text``."""
    stripped = stream.withColumn(STRIPPED, TX.strip_outer(text_col))
    kept = stripped.where(F.col(STRIPPED).isNotNull() & (F.length(STRIPPED) > 0))
    return kept.withColumn(text_col, F.col(STRIPPED)).drop(STRIPPED)


def scored_stream(
    stream: DataFrame, model, text_col: str = "text"
) -> DataFrame:
    """Non-blank rows with label, confidence and both rounded probabilities."""
    rows = non_blank(stream, text_col)
    scored = model.append_logits(rows, text_col, "_logits")
    return S.with_verdict(scored, "_logits").drop("_logits")


def run_to_table(
    frame: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    timeout_s: float | None = None,
):
    """Append a streaming frame to a file table; by default process what is
    available and stop. Returns the finished (or still running) query."""
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
        return query
    return writer.start()


def score_to_table(
    spark: SparkSession,
    stream: DataFrame,
    model,
    output_path: str,
    checkpoint_path: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Score a message stream into an append-only table and return the table."""
    frame = scored_stream(stream, model)
    if columns:
        frame = frame.select(*columns)
    run_to_table(frame, output_path, checkpoint_path)
    return spark.read.schema(frame.schema).parquet(output_path)


def review_to_table(
    spark: SparkSession,
    stream: DataFrame,
    model,
    output_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Append one review line per non-blank arriving message."""
    frame = V.review_lines(
        scored_stream(stream, model),
        keep=("msg_id", "arrived_at"),
        with_scores=False,
    )
    run_to_table(frame, output_path, checkpoint_path)
    return spark.read.schema(frame.schema).parquet(output_path)


def _write_snapshot(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes a fresh attempt folder with the same rows; nothing
        # already written is overwritten.
        attempt = uuid.uuid4().hex[:12]
        batch.write.parquet(f"{output_path}/batch={batch_id:012d}/attempt={attempt}")

    return write


def latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest complete snapshot written by :func:`count_verdicts_to_table`."""
    for batch in sorted((c for c in paths.children(spark, output_path) if c.startswith("batch=")), reverse=True):
        folder = f"{output_path}/{batch}"
        for attempt in paths.children(spark, folder):
            if paths.exists(spark, f"{folder}/{attempt}/_SUCCESS"):
                return spark.read.parquet(f"{folder}/{attempt}")
    raise FileNotFoundError(f"no snapshot written yet under {output_path}")


def count_verdicts_to_table(
    spark: SparkSession,
    stream: DataFrame,
    model,
    output_path: str,
    checkpoint_path: str,
    group_cols: tuple[str, ...] = ("channel", "label"),
    state_partitions: int = 8,
) -> DataFrame:
    """Running counts of scored deliveries per group, kept in checkpointed state.

    Each micro-batch writes the complete, current counts as a snapshot; the
    result is the newest snapshot. The groups are few (channels x labels) and
    counted map-side first, so the state needs only ``state_partitions``
    partitions at any input size; a restart keeps the number recorded in the
    checkpoint.
    """
    counts = scored_stream(stream, model).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"))
    _count_available(counts, "complete", _write_snapshot(output_path), checkpoint_path, state_partitions)
    return latest_snapshot(spark, output_path)


def _count_available(
    counts: DataFrame, output_mode: str, write: Callable[[DataFrame, int], None], checkpoint_path: str, state_partitions: int
) -> None:
    """Run a grouped count over the input available, with its state in so many partitions."""
    spark = counts.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = (
            counts.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(write)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


HOURLY_COUNTS = "arrival timestamp, hour timestamp, channel string, label string, rows bigint"


def _append(output_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(output_path)

    return write


def count_hours_to_table(
    spark: SparkSession,
    stream: DataFrame,
    model,
    output_path: str,
    checkpoint_path: str,
    late_after: str = "72 hours",
    state_partitions: int = 8,
) -> DataFrame:
    """Scored deliveries per UTC hour of sending, channel and label.

    Deliveries that arrive more than ``late_after`` after they were sent, or have no sending
    time, count under hour null. State is kept by hour of arrival, and the watermark closes
    such an hour, with all hours of sending in it, once later deliveries arrive; a sending
    time in the future closes nothing. Each micro-batch appends the counts that it changed.
    Counts only grow, so the largest of a group is its current one, also after a replay.
    """
    seconds = F.unix_seconds("sent_at")
    in_time = F.col("arrived_at") <= F.col("sent_at") + F.expr(f"interval {late_after}")
    counts = (
        scored_stream(stream, model)
        .withColumn("hour", F.when(in_time, F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))))
        .withWatermark("arrived_at", "0 seconds")
        .groupBy(F.window("arrived_at", "1 hour"), "hour", "channel", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("window.start").alias("arrival"), "hour", "channel", "label", "rows")
    )
    spark.createDataFrame([], HOURLY_COUNTS).write.mode("append").parquet(output_path)
    _count_available(counts, "update", _append(output_path), checkpoint_path, state_partitions)
    current = spark.read.schema(HOURLY_COUNTS).parquet(output_path).groupBy("arrival", "hour", "channel", "label").agg(
        F.max("rows").alias("rows")
    )
    return current.groupBy("hour", "channel", "label").agg(F.sum("rows").alias("rows"))


def merge_stream_into_verdicts(
    spark: SparkSession,
    stream: DataFrame,
    model,
    table_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Upsert every micro-batch of deliveries into the keyed verdict table.

    Each batch is merged with :func:`scamsieve.operators.verdicts.merge_verdicts`,
    which is idempotent: a batch replayed after a failure changes nothing that readers see.
    Returns the table's current rows once the available input is done.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            V.merge_verdicts(batch.sparkSession, table_path, batch, model)

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return V.read_verdicts(spark, table_path)


def main(argv=None) -> None:
    """Score message files as they land in a folder, until stopped (or once with --once)."""
    import argparse

    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("--input", required=True, help="folder where message files land")
    parser.add_argument("--glob", default=None, help="file-name pattern, e.g. '*.parquet'")
    parser.add_argument("--model", required=True, help="saved pipeline folder or token-weight table")
    parser.add_argument("--out", required=True, help="append-only output table")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder (shared storage)")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--every", default="10 seconds", help="trigger interval when running continuously")
    args = parser.parse_args(argv)
    from scamsieve.plans.score import load_any_model
    from scamsieve.session import build_session

    spark = build_session()
    model = load_any_model(spark, args.model)
    frame = scored_stream(read_message_stream(spark, args.input, file_glob=args.glob), model)
    writer = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", args.out)
        .option("checkpointLocation", args.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if args.once else writer.trigger(processingTime=args.every)
    writer.start().awaitTermination()


if __name__ == "__main__":
    main()
