"""The prepare, evaluate and score jobs write what they promise."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from scamsieve.plans import prepare as P
from scamsieve.plans import score as SC
from scamsieve.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def prepared(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("prepare") / "out")
    return out, P.prepare(spark, P.default_sources(sf001), table_path(sf001, P.SEED_TABLE), out)


def test_prepare_writes_every_output(prepared):
    out, result = prepared
    for name in ("corpus", "corpus_csv", "label_stats", "ingest_status", "dropped_labels", "totals", "profile"):
        assert (Path(out) / name / "_SUCCESS").exists(), name
    total = result.totals.first()
    assert total["total"] == result.corpus.count() == total["scam"] + total["legit"]
    assert sum(r["rows"] for r in result.profile.collect()) == total["total"]
    status = {r["source"]: r for r in result.status.collect()}
    assert set(status) == {"sms", "email", "url", "seed"} and all(r["status"] == "ok" for r in status.values())
    dropped = sum(r["rows"] for r in result.dropped.collect())
    assert dropped == sum(r["rows_read"] - r["rows_kept"] for r in status.values())


def test_prepare_refuses_to_overwrite(spark, sf001, prepared):
    out, _ = prepared
    with pytest.raises(Exception):
        P.prepare(spark, P.default_sources(sf001), table_path(sf001, P.SEED_TABLE), out)


def test_score_job_keeps_input_columns(spark, sf001, tmp_path):
    model = SC.load_fixed_model(spark, table_path(sf001, "token_weights"))
    inbound = read_table(spark, sf001, "inbound_messages")
    scored = SC.score(spark, inbound, model, str(tmp_path / "scored"))
    assert scored.columns == inbound.columns + SC.VERDICT_COLUMNS
    assert scored.count() == inbound.count()
    assert scored.where(F.col("text").isNull() != F.col("label").isNull()).count() == 0


def test_stage_counts_never_increase_and_unlabelled_source_gets_zero_row(spark, sf001):
    from scamsieve.operators.corpus import build_corpus
    from scamsieve.sources import labelled as LB

    # Made-up SMS rows for the test: none of their labels is usable.
    bad = spark.createDataFrame([(1, "free prize inside!", "SPAM"), (2, "see you soon, ok?", None)],
                                "row_id long, sms string, label string")
    sources = [(LB.SMS, bad), (LB.URL, table_path(sf001, "url_raw"))]
    build = build_corpus(LB.ingest(spark, sources, seeds_path=table_path(sf001, P.SEED_TABLE)))
    counts = {r["source"]: (r["scam"], r["legit"]) for r in P.source_class_counts(build).collect()}
    assert counts["sms"] == (0, 0) and set(counts) == {"sms", "url", "seed"}
    stages = [r["rows"] for r in P.stage_row_counts(build).orderBy("stage_order").collect()]
    assert stages == sorted(stages, reverse=True) and stages[-1] == build.deduped.count()
