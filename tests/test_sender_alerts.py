"""Alerts for senders of several scams within a day, against their definition."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import stream_queries as SQ
from scamsieve.sources import schemas
from scamsieve.streaming import alerts, scoring

DAY = dt.timedelta(days=1)


def alerts_by_definition(scams, least=3):
    """(sender, alerted_at, first_scam_at), from (sender, arrived_at, msg_id) of scams."""
    by_sender, found = defaultdict(list), []
    for sender, time, message in sorted(scams):
        by_sender[sender].append((time, message))
    for sender, own in by_sender.items():
        while own:
            for time in sorted({t for t, _ in own}):
                counted = [(t, m) for t, m in own if time - DAY < t <= time]
                if len({m for _, m in counted}) >= least:
                    found.append((sender, time, min(counted)[0]))
                    own = [x for x in own if x[0] >= time + DAY]
                    break
            else:
                break
    return sorted(found)


def test_alerts_over_the_inbound_stream(spark, odd):
    model = SQ.SC.load_fixed_model(spark, f"{odd}/token_weights.parquet")
    rows = model.append_logits(spark.read.parquet(f"{odd}/inbound_messages.parquet"), "text", "logits").where("logits[1] > 0 and sender is not null")
    scams = [(r["sender"], r["arrived_at"], r["msg_id"]) for r in rows.collect()]
    want = alerts_by_definition(scams)
    assert sorted(map(tuple, SQ.stream_sender_alerts(spark, odd).collect())) == want and want


def test_alerts_do_not_depend_on_batches_and_restarts(spark, scratch):
    # Made-up messages: three senders, few ids, times that repeat over the batches' borders.
    draw = random.Random(8)
    times = sorted(dt.datetime(2026, 3, 1) + dt.timedelta(hours=draw.randrange(400)) for _ in range(240))
    rows = [(draw.randrange(60), "sms", draw.choice(["+1", "+2", "+3", None]), draw.choice(["claim", "claim", "hello", None]), t, t) for t in times]
    model = TokenWeightModel((("claim", 3.0),))
    want = alerts_by_definition([(r[2], r[5], r[0]) for r in rows if r[2] and r[3] == "claim"])
    for k in range(0, len(rows), 40):  # each run starts from where the last one stopped
        spark.createDataFrame(rows[k : k + 40], schemas.INBOUND_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = scoring.read_message_stream(spark, f"{scratch}/in")
        got = alerts.alerts_to_table(spark, stream, model, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(map(tuple, got.collect())) == want and len(want) > 10
    assert got.select(F.count_distinct("sender", "alerted_at")).first()[0] == got.count()
