"""Streaming scoring equals batch scoring and survives a restart without repeats."""

from __future__ import annotations

import shutil
from pathlib import Path

from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import score as SC
from scamsieve.sources import schemas
from scamsieve.streaming import scoring as ST

WEIGHTS = (("claim", 3.0), ("prize", 3.0), ("!", 1.0))


def _land(spark, folder: Path, name: str, rows):
    df = spark.createDataFrame(rows, schemas.INBOUND_MESSAGES)
    df.coalesce(1).write.parquet(str(folder / f"tmp-{name}"))
    src = next((folder / f"tmp-{name}").glob("*.parquet"))
    shutil.copy(src, folder / f"{name}.parquet")


def test_stream_equals_batch_and_restarts_cleanly(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    # Made-up deliveries for the test, including blank texts and 'quit'.
    batch1 = [(1, "sms", "+1", "  claim your prize!  ", t, t), (2, "sms", "+2", "   ", t, t),
              (3, "sms", "+3", None, t, t), (4, "sms", "+4", "quit", t, t)]
    batch2 = [(5, "email", "a@example.test", "　hello there　", t, t), (1, "sms", "+1", "  claim your prize!  ", t, t)]
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    model = TokenWeightModel(WEIGHTS)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    _land(spark, inbox, "part1", batch1)
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet", max_files_per_trigger=1)
    ST.score_to_table(spark, stream, model, out, ckpt)
    _land(spark, inbox, "part2", batch2)
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet", max_files_per_trigger=1)
    ST.score_to_table(spark, stream, model, out, ckpt)
    # a third run with nothing new adds nothing
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet")
    got = ST.score_to_table(spark, stream, model, out, ckpt).drop("sender", "sent_at")

    everything = spark.createDataFrame(batch1 + batch2, schemas.INBOUND_MESSAGES)
    from scamsieve.functions import text as TX
    from pyspark.sql import functions as F

    stripped = everything.withColumn("text", TX.strip_outer("text")).where(F.length("text") > 0)
    want = SC.score_frame(stripped, model).drop("sender", "sent_at")
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 4  # two blanks skipped, the redelivery kept


def test_running_counts_survive_restart(spark, scratch):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    model = TokenWeightModel(WEIGHTS)
    out, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    _land(spark, inbox, "part1", [(1, "sms", None, "claim prize!", t, t), (2, "sms", None, "hi there", t, t)])
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet")
    ST.count_verdicts_to_table(spark, stream, model, out, ckpt)
    _land(spark, inbox, "part2", [(1, "sms", None, "claim prize!", t, t), (3, "url", None, "  ", t, t)])
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet")
    got = ST.count_verdicts_to_table(spark, stream, model, out, ckpt)
    assert sorted(tuple(r) for r in got.collect()) == [("sms", "legit", 1), ("sms", "scam", 2)]


def test_streamed_merge_equals_one_batch_merge(spark, scratch):
    import datetime as dt

    from scamsieve.operators import verdicts as V

    t = dt.datetime(2026, 3, 3)
    # Made-up deliveries for the test: a redelivery with a later arrival in a later file.
    part1 = [(1, "sms", "+1", "claim now!", t, t), (2, "sms", "SC-1", "your code is 1234", t, t)]
    part2 = [(1, "sms", "+1", "claim now! again", t, t + dt.timedelta(hours=3)), (3, "url", None, None, None, t)]
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    model = TokenWeightModel(WEIGHTS)
    _land(spark, inbox, "part1", part1)
    _land(spark, inbox, "part2", part2)
    stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet", max_files_per_trigger=1)
    streamed = ST.merge_stream_into_verdicts(spark, stream, model, f"{scratch}/verdicts", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/verdicts").count() == 4  # the latest of each message of each file
    whole = V.merge_verdicts(
        spark, f"{scratch}/once", spark.createDataFrame(part1 + part2, schemas.INBOUND_MESSAGES), model
    )
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, whole.collect()))


def test_hourly_counts_keep_late_deliveries_apart_and_survive_a_restart(spark, scratch):
    import datetime as dt

    sent = dt.datetime(2026, 3, 2, 9, 30)
    hour, later = sent.replace(minute=0), lambda h: sent + dt.timedelta(hours=h)
    # Made-up deliveries for the test: in time, at the limit, too late, without a sending time, sent in the future.
    part1 = [(1, "sms", None, "claim prize!", sent, sent), (2, "sms", None, "claim prize!", sent, later(1)),
             (3, "sms", None, "hi there", later(5000), later(2)), (4, "sms", None, "  ", sent, later(2))]
    part2 = [(5, "sms", None, "claim prize!", sent, later(72)), (1, "sms", None, "claim prize!", sent, later(73)),
             (6, "sms", None, "hi there", None, later(73))]
    inbox = Path(scratch) / "inbox"
    inbox.mkdir()
    model = TokenWeightModel(WEIGHTS)
    for name, rows in (("part1", part1), ("part2", part2)):
        _land(spark, inbox, name, rows)
        stream = ST.read_message_stream(spark, str(inbox), file_glob="part*.parquet")
        got = ST.count_hours_to_table(spark, stream, model, f"{scratch}/hours", f"{scratch}/ckpt")
    future = later(5000).replace(minute=0)
    assert set(map(tuple, got.collect())) == {
        (hour, "sms", "scam", 3), (future, "sms", "legit", 1), (None, "sms", "scam", 1), (None, "sms", "legit", 1)
    }
