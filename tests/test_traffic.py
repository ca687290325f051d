"""Distinct texts from sketches against exact counts; bursts of senders and campaigns on odd rows."""

from __future__ import annotations

from oracle import assert_same, duckdb_frame
from scamsieve.functions.text import wording
from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import traffic_queries as TQ
from scamsieve.plans import traffic_sql


def test_sender_sessions_on_odd_rows(spark, odd):
    assert_same(TQ.sender_sessions(spark, odd), odd, traffic_sql.SENDER_SESSIONS_SQL)


def test_distinct_texts(spark, sf001):
    exact = duckdb_frame(sf001, """
        SELECT d.channel, d.day, count(DISTINCT text) FILTER (m.day = d.day) AS own, count(DISTINCT text) AS so_far
        FROM (SELECT DISTINCT channel, (arrived_at AT TIME ZONE 'UTC')::DATE AS day FROM inbound_messages WHERE text IS NOT NULL) d
        JOIN (SELECT channel, (arrived_at AT TIME ZONE 'UTC')::DATE AS day, text FROM inbound_messages) m
          ON m.channel = d.channel AND m.day <= d.day
        GROUP BY ALL""")
    want = {(r.channel, str(r.day)[:10]): (r.own, r.so_far) for r in exact.itertuples()}
    got = {(r["channel"], str(r["day"])): (r["distinct_texts"], r["distinct_texts_so_far"]) for r in TQ.distinct_texts_by_day(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, counts in want.items():
        assert all(abs(a - b) <= 0.03 * b for a, b in zip(got[key], counts)), key


def test_scam_campaigns_on_odd_rows(spark, odd):
    assert_same(TQ.scam_campaigns(spark, odd), odd, traffic_sql.SCAM_CAMPAIGNS_SQL)


def test_wording(spark):
    # Messages made up for the test.
    cases = [
        ("Pay 12.50 now:\n http://Win.example/a?b=1  or lose A7-x", "pay # now: http://win.example or lose #"),
        ("\0\u00a0pay\u00a099 NOW: http://win.example/zz or lose B8", "pay # now: http://win.example or lose #"),
        ("x" * 500_000 + " 7", "x" * 500_000 + " #"), ("  ", ""), ("", ""), (None, None), ("http://h1.example/q", "#"),
    ]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "i int, text string")
    got = {r["i"]: r["w"] for r in rows.select("i", wording("text").alias("w")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]


def test_campaigns_count_messages_and_senders(spark):
    rows = [(1, "a", "w"), (2, "a", "w"), (3, None, "w"), (4, "b", "v"), (5, "b", "v"), (6, "c", None)]
    messages = spark.createDataFrame(rows, "msg_id long, sender string, wording string").selectExpr("*", "timestamp_seconds(msg_id) AS sent_at")
    found = TQ.find_campaigns(messages).select("wording", "messages", "senders", "msg_id").collect()
    assert [tuple(r) for r in found] == [("w", 3, 1, 1)]


def test_only_scams_have_their_wording_taken(spark):
    # Messages made up for the test.
    rows = [(1, "a", "You win 5", 1), (1, "a", "Hello", 2), (2, "b", "You win 7", 1), (3, "c", None, 1)]
    messages = spark.createDataFrame(rows, "msg_id long, sender string, text string, t long").selectExpr(
        "*", "timestamp_seconds(t) AS sent_at", "timestamp_seconds(t) AS arrived_at"
    )
    latest = TQ.latest_wordings(TokenWeightModel((("win", 5.0),)), messages).selectExpr("msg_id", "scam", "wording = md5('you win #')")
    assert sorted(map(tuple, latest.collect())) == [(1, False, None), (2, True, True), (3, None, None)]
