"""Label parsing, probabilities, verdicts, review lines, losses and metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from scamsieve.functions import labels as L
from scamsieve.functions import scores as S
from scamsieve.operators import metrics as M


def _col(spark, values, ddl, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r[0] for r in df.orderBy("i").select(expr("v")).collect()]


def test_lookup_is_exact(spark):
    got = _col(spark, ["spam", "ham", "Spam", None, " ham", "1", "0"], "string",
               lambda c: L.lookup_label(c, L.SMS_LABELS))
    assert got == [1, 0, None, None, None, 1, 0]


def test_numeric_labels(spark):
    got = _col(spark, ["1", "1.0", "spam", "0.0", "2", "-1", None, "", "0.5"], "string", L.cast_label)
    assert got == [1, 1, None, 0, 2, -1, None, None, 0]
    kept = _col(spark, ["1", "1.0", "spam", "0.0", "2", "-1", None, "0.5"], "string", L.numeric_label)
    assert kept == [1, 1, None, 0, None, None, None, None]


def test_verdict_edges(spark):
    logits = [[0.0, 0.0], [0.0, 0.0001], [-1000.0, 1000.0], [1000.0, -1000.0], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(logits)], "i int, logits array<double>")
    rows = S.with_verdict(df, "logits").orderBy("i").collect()
    assert (rows[0]["label"], rows[0]["confidence"]) == ("legit", 0.5)
    assert (rows[1]["label"], rows[1]["scam_probability"]) == ("scam", 0.5)
    assert (rows[2]["label"], rows[2]["confidence"], rows[2]["scam_probability"]) == ("scam", 1.0, 1.0)
    assert (rows[3]["label"], rows[3]["legit_probability"]) == ("legit", 1.0)
    assert rows[4]["label"] is None and rows[4]["confidence"] is None
    for r in rows[:4]:
        assert not math.isnan(r["scam_probability"])


def test_probabilities_shift_invariant(spark):
    df = spark.createDataFrame([([1.5, -0.5],), ([101.5, 99.5],)], "logits array<double>")
    ps = [r[0] for r in df.select(S.scam_probability("logits")).collect()]
    assert ps[0] == pytest.approx(ps[1], abs=1e-12)


def test_percent_text_and_scores(spark):
    df = spark.createDataFrame([(0.8735, 0.1192, 0.8808), (0.5, 0.5, 0.5), (1.0, 1.0, 0.0)], "c double, p double, q double")
    rows = df.select(S.percent_text("c"), S.scores_text("p", "q")).collect()
    assert [r[0] for r in rows] == ["87.4%", "50.0%", "100.0%"]
    assert rows[0][1] == "scam=0.1192  legit=0.8808"


def test_loss_is_finite_for_extreme_logits(spark):
    df = spark.createDataFrame([([-1000.0, 1000.0], 0), ([-1000.0, 1000.0], 1), ([0.0, 0.0], 1)],
                               "logits array<double>, label int")
    losses = [r[0] for r in df.select(S.cross_entropy("logits", "label")).collect()]
    assert losses[0] == pytest.approx(2000.0)
    assert losses[1] == pytest.approx(0.0, abs=1e-12)
    assert losses[2] == pytest.approx(math.log(2))


def test_metrics_from_known_counts(spark):
    counts = spark.createDataFrame([(366, 255, 42, 24, 45)], "rows long, tn long, fp long, fn long, tp long")
    m = M.binary_metrics(counts).first()
    assert round(m["accuracy"], 4) == 0.8197
    assert (round(m["precision"], 4), round(m["recall"], 4), round(m["f1"], 4)) == (0.5172, 0.6522, 0.5769)
    report = {r["row_name"]: r for r in M.classification_report(counts).collect()}
    assert set(report) == {"legit", "scam", "accuracy", "macro avg", "weighted avg"}
    assert report["accuracy"]["precision"] is None and report["accuracy"]["support"] == 366
    assert report["legit"]["support"] == 297 and report["scam"]["support"] == 69


def test_only_one_class_still_two_by_two(spark):
    rows = spark.createDataFrame([(0, 0)] * 5, "label int, predicted int")
    counts = M.confusion_counts(rows)
    matrix = sorted(tuple(r) for r in M.confusion_matrix(counts).collect())
    assert matrix == [(0, 0, 5), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    report = {r["row_name"]: r for r in M.classification_report(counts).collect()}
    assert report["scam"]["f1"] == 0.0 and report["scam"]["precision"] == 0.0


@pytest.mark.parametrize(
    "history, walked, best",
    [([0.8, 0.8, 0.7, 0.9], [1, 2, 3], 1), ([0.7, 0.6, 0.8, 0.8], [1, 2, 3, 4], 3), ([0.5], [1], 1)],
)
def test_early_stopping_replay(spark, history, walked, best):
    df = spark.createDataFrame([(i + 1, f) for i, f in enumerate(history)], "round int, f1 double")
    rows = M.replay_early_stopping(df).orderBy("round").collect()
    assert [r["round"] for r in rows] == walked
    assert [r["round"] for r in rows if r["is_best"]] == [best]


def test_predicted_class_ties_are_legit(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([1.0, 2.0],), ([2.0, 1.0],)], "logits array<double>")
    assert [r[0] for r in df.select(S.predicted_class("logits")).collect()] == [0, 1, 0]
    assert df.select(F.sum(S.predicted_class("logits"))).first()[0] == 1
