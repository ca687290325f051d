"""Hand-worked rows for the threshold sweep and the first day of a sender."""

from __future__ import annotations

import datetime as dt

from scamsieve.plans import round_queries


def test_threshold_sweep(spark, scratch):
    # Probabilities of a scam: 0.5, about 0.88, 1 and 0.
    rows = [(1, 1, 0, [0.0, 0.0]), (2, 1, 1, [0.0, 2.0]), (3, 1, 1, [-1000.0, 1000.0]), (4, 1, 1, [1000.0, -1000.0])]
    spark.createDataFrame(rows, "example_id long, round int, label int, logits array<double>").write.parquet(f"{scratch}/round_logits.parquet")
    got = {round(r["threshold"], 2): r for r in round_queries.threshold_sweep(spark, scratch).collect()}
    assert len(got) == 99
    assert [got[t]["predicted_scam"] for t in (0.01, 0.49, 0.5, 0.88, 0.89, 0.99)] == [3, 3, 2, 2, 1, 1]
    assert (got[0.49]["precision"], got[0.49]["recall"], got[0.49]["f1"]) == (2 / 3, 2 / 3, 4 / 6)
    assert got[0.5]["precision"] == 1.0 and got[0.99]["recall"] == 1 / 3


def test_threshold_half_equals_round_metrics(spark, sf0001):
    sweep = {r["round"]: r for r in round_queries.threshold_sweep(spark, sf0001).where("threshold = 0.5").collect()}
    for row in round_queries.binary_metrics_by_round(spark, sf0001).collect():
        for name in ("precision", "recall", "f1"):
            assert abs(sweep[row["round"]][name] - row[name]) < 1e-12
