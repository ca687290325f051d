"""Fixed-weight scoring, the batch-model path, review lines and the verdict merge."""

from __future__ import annotations

import tracemalloc
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import functions as F

from scamsieve.functions import text as TX
from scamsieve.model.batch import BatchModel, phrase_predict_fn
from scamsieve.operators import verdicts as V
from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import score as SC

WEIGHTS = {"claim": 3.0, "prize": 3.0, "www": 2.0, "!": 1.0, "meeting": -1.5, "凍結": 3.0}
TOKENS = regex.compile(TX.TOKEN_PATTERN)

# Made-up messages for the test.
TEXTS = [
    "Claim your PRIZE now!!!",
    "www",
    "meeting at 10",
    "",
    None,
    "口座が凍結されました",
    "claim claim claim",
    "x " * 400 + "claim",
]


def brute_z(text):
    if text is None:
        return None
    toks = TOKENS.findall(text.lower())
    return -2.0 + sum(WEIGHTS.get(t, 0.0) for t in set(toks))


def frame(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")


def test_inline_model_matches_brute_force(spark):
    model = TokenWeightModel(tuple(WEIGHTS.items()))
    got = {r["id"]: r["logits"] for r in model.append_logits(frame(spark)).collect()}
    for i, t in enumerate(TEXTS):
        z = brute_z(t)
        assert got[i] == (None if z is None else [0.0, z])


def test_large_weight_table(spark):
    more = {f"word{k}": 0.5 for k in range(2000)}
    table = spark.createDataFrame([*WEIGHTS.items(), *more.items()], "token string, weight double")
    model = TokenWeightModel.from_table(table)
    got = {r["id"]: r["logits"] for r in model.append_logits(frame(spark)).collect()}
    assert got == {i: None if brute_z(t) is None else [0.0, brute_z(t)] for i, t in enumerate(TEXTS)}


def test_batch_model_sees_whole_texts(spark):
    model = BatchModel(phrase_predict_fn({"claim": 3.0, "!": 1.0}, bias=-2.0), batch_size=3)
    got = {r["id"]: r["logits"] for r in model.append_logits(frame(spark)).collect()}
    z = [None if t is None else -2.0 + 3.0 * ("claim" in t.lower()) + ("!" in t) for t in TEXTS]
    assert got == {i: None if x is None else [0.0, x] for i, x in enumerate(z)}


def test_ties_and_nulls_in_verdicts(spark):
    model = TokenWeightModel(tuple(WEIGHTS.items()))
    rows = {r["id"]: r for r in SC.score_frame(frame(spark), model).collect()}
    assert rows[1]["label"] == "legit" and rows[1]["confidence"] == 0.5  # www alone: z = 0
    assert rows[4]["label"] is None
    assert rows[3]["label"] == "legit"  # empty text: z = -2


def test_missing_model_is_a_clear_error(spark, scratch):
    import pytest

    with pytest.raises(FileNotFoundError, match="not found"):
        SC.load_fixed_model(spark, f"{scratch}/no-weights.parquet")


def _deliveries(spark, rows):
    return spark.createDataFrame(
        rows, "msg_id long, channel string, sender string, text string, sent_at timestamp, arrived_at timestamp"
    )


def test_merge_is_idempotent_and_order_free(spark, scratch):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [
        (1, "sms", "+100", "claim your prize!", t0, t0),
        (1, "sms", "+100", "claim your prize! (resent)", t0, t0 + dt.timedelta(hours=2)),
        (2, "email", None, None, None, t0),
        (3, "url", None, "http://www.example.test", t0, t0 + dt.timedelta(days=2)),
    ]
    model = TokenWeightModel(tuple(WEIGHTS.items()))
    one = V.merge_verdicts(spark, f"{scratch}/a", _deliveries(spark, rows), model)
    V.merge_verdicts(spark, f"{scratch}/b", _deliveries(spark, rows[2:]), model)
    before = set(Path(f"{scratch}/b").glob("*.parquet"))
    V.merge_verdicts(spark, f"{scratch}/b", _deliveries(spark, rows[:2]), model)
    later = set(Path(f"{scratch}/b").glob("*.parquet")) - before
    assert [r["msg_id"] for r in spark.read.parquet(*map(str, later)).collect()] == [1]  # its own batch alone
    two = V.merge_verdicts(spark, f"{scratch}/b", _deliveries(spark, rows[:2]), model)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in two.collect())
    assert a == b and len(a) == 3
    first = [r for r in one.collect() if r["msg_id"] == 1][0]
    assert first["text"].endswith("(resent)")
    assert first["first_arrived_at"] == t0 and first["last_arrived_at"] == t0 + dt.timedelta(hours=2)
    compact = V.compact_verdicts(spark, f"{scratch}/b", f"{scratch}/c")
    assert compact.count() == 3 and spark.read.parquet(f"{scratch}/b").count() == 4
    again = V.merge_verdicts(spark, f"{scratch}/c", _deliveries(spark, rows), model)
    assert sorted(tuple(r) for r in again.collect()) == a


def test_quantiles_pick_observed_values(spark):
    df = spark.createDataFrame([("sms", float(i) / 1000) for i in range(1000)] + [("url", 0.25)],
                               "channel string, scam_probability double")
    got = {(r["channel"], r["q"]): r["value"] for r in V.probability_quantiles(df, "channel").collect()}
    assert abs(got[("sms", 0.5)] - 0.5) <= 0.011 and abs(got[("sms", 0.99)] - 0.99) <= 0.011
    assert got[("url", 0.9)] == 0.25
    assert set(r[0] for r in df.select(F.col("channel")).distinct().collect()) == {"sms", "url"}


def test_repeated_tokens_in_weight_table_are_rejected(spark):
    import pytest

    table = spark.createDataFrame([("claim", 3.0), ("claim", 1.0)], "token string, weight double")
    with pytest.raises(ValueError, match="claim"):
        TokenWeightModel.from_table(table)


def test_a_long_text_does_not_widen_its_batch():
    predict = phrase_predict_fn({"claim": 3.0, "é": 1.0}, bias=-2.0)()
    texts = np.array(["x" * 4_000_000 + "CLAIM", "É", *[""] * 30], dtype=object)
    tracemalloc.start()
    logits = predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert logits[:3, 1].tolist() == [1.0, -1.0, -2.0] and peak < 40_000_000
