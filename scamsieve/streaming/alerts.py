"""Alerts for senders of several scam messages within a day, raised as the messages arrive."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from scamsieve.session import send_package
from scamsieve.streaming.scoring import run_to_table

DAY = 24 * 3600 * 1_000_000  # microseconds
ALERTS = "sender string, alerted_at timestamp, first_scam_at timestamp"


def find_alerts(
    times: list[int], messages: list[int], waiting: deque[tuple[int, int]], quiet_until: int | None, scams: int
) -> tuple[list[tuple[int, int]], int | None]:
    """Alerts of one sender as (time, time of the first scam counted), and when its quiet day ends.

    ``times`` and ``messages`` are its scam deliveries in order of time. ``waiting`` holds those
    before them that can still count, and is brought up to date.
    """
    alerts = []
    deliveries = Counter(message for _, message in waiting)
    for time, message in zip(times, messages):
        if quiet_until is not None and time < quiet_until:
            continue
        while waiting and waiting[0][0] <= time - DAY:
            old = waiting.popleft()[1]
            deliveries[old] -= 1
            if not deliveries[old]:
                del deliveries[old]
        waiting.append((time, message))
        deliveries[message] += 1
        if len(deliveries) >= scams:
            alerts.append((time, waiting[0][0]))
            waiting.clear()
            deliveries.clear()
            quiet_until = time + DAY
    return alerts, quiet_until


def sender_alerts(scored: DataFrame, scams: int = 3, out_of_order: str = "1 hour") -> DataFrame:
    """(sender, alerted_at, first_scam_at) of every alert in a stream of scored deliveries
    (msg_id, sender, arrived_at, scam).

    An alert is raised once scams with ``scams`` distinct message ids have arrived from a sender
    within 24 hours. For 24 hours after it the sender's scams neither raise another nor count for a
    later one. Deliveries should come in order of arrival; those more than ``out_of_order`` behind
    are left out.

    State is kept for senders with scams in the last day alone: their deliveries that can still
    count, which are of fewer than ``scams`` messages, and the end of a quiet day.
    """

    def follow(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        times, messages, quiet_until = state.get if state.exists else ([], [], None)
        waiting = deque(zip(times, messages))
        new = [frame[["micros", "msg_id"]].to_numpy() for frame in frames]
        rows = np.concatenate(new)
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        alerts, quiet_until = find_alerts(*rows.T.tolist(), waiting, quiet_until, scams)
        state.update(([time for time, _ in waiting], [message for _, message in waiting], quiet_until))
        last = max(int(rows[-1, 0]) + DAY, quiet_until or 0)
        state.setTimeoutTimestamp(max(last // 1000, state.getCurrentWatermarkMs()) + 1)
        if alerts:
            yield pd.DataFrame([(key[0], *alert) for alert in alerts], columns=["sender", "alerted", "first_scam"])

    found = (
        scored.where("scam and sender is not null")
        .withWatermark("arrived_at", out_of_order)
        .select("sender", "msg_id", "arrived_at", F.unix_micros("arrived_at").alias("micros"))
        .groupBy("sender")
        .applyInPandasWithState(
            follow, "sender string, alerted long, first_scam long", "times array<long>, messages array<long>, quiet_until long",
            "append", GroupStateTimeout.EventTimeTimeout,
        )
    )
    return found.select("sender", F.timestamp_micros("alerted").alias("alerted_at"), F.timestamp_micros("first_scam").alias("first_scam_at"))


def alerts_to_table(
    spark: SparkSession, stream: DataFrame, model, output_path: str, checkpoint_path: str, scams: int = 3
) -> DataFrame:
    """Append each alert of a message stream once to a file table, and return the table.

    Whole texts are scored where they are read, and only scams reach the senders' state. A stopped
    run goes on from its checkpoint without lost or repeated alerts.
    """
    send_package(spark)
    scored = model.append_logits(stream, "text", "_logits").withColumn("scam", F.get("_logits", 1) > 0)
    run_to_table(sender_alerts(scored, scams), output_path, checkpoint_path)
    return spark.read.schema(ALERTS).parquet(output_path)
