"""Retraining with reviewed messages: what becomes an example, and which model stays."""

from __future__ import annotations

import datetime as dt

import pytest
from scamsieve.plans.retrain import examples_from_reviews, retrain

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)
REVIEWED = "channel string, text string, label int, reviewed_at timestamp, review_id bigint"


def test_examples_are_clean_new_and_labelled_by_the_latest_review(spark):
    # Made-up reviewed messages for the test.
    reviewed = spark.createDataFrame(
        [("sms", "  claim it\x00 now ", 0, T0, 9), ("email", "claim it now", 1, T0 + HOUR, 1), ("sms", "same time", 1, T0, 2),
         ("url", "same time", 0, T0, 3), ("sms", "known text", 1, T0, 4), ("sms", " short ", 1, T0, 5)], REVIEWED)
    corpus = spark.createDataFrame([("known text", 0)], "text string, label int")
    assert set(map(tuple, examples_from_reviews(reviewed, corpus).collect())) == {("claim it now", 1, "email"), ("same time", 0, "url")}


def made_up_rows(scam: str, legit: str, n: int):
    return [(f"{(legit, scam)[i % 2]} number {i}", i % 2, "sms") for i in range(n)]


def test_missing_current_model_is_an_error(spark, scratch):
    rows = spark.createDataFrame([], REVIEWED)
    with pytest.raises(FileNotFoundError, match="nowhere"):
        retrain(spark, f"{scratch}/nowhere", rows.select("text", "label"), rows, f"{scratch}/new")
