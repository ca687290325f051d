"""Physical-plan properties of the default paths."""

from __future__ import annotations

from scamsieve.operators.fixed_model import TokenWeightModel
from scamsieve.plans import corpus_queries as CQ
from scamsieve.plans import score as SC
from scamsieve.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fixed_scoring_is_jvm_only_and_shuffle_free(spark, sf001):
    model = TokenWeightModel((("claim", 3.0), ("www", 2.0)))
    inbound = read_table(spark, sf001, "inbound_messages")
    plan = plan_of(model.append_logits(inbound))
    assert "Python" not in plan and "Exchange" not in plan


def test_source_scan_is_pruned_and_filtered(spark, sf001):
    plan = plan_of(CQ.source_url(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,url:string,status:string>" in plan


def test_cap_has_no_unpartitioned_window(spark, sf001):
    capped = CQ.cap_per_class(spark, sf001)
    plan = plan_of(capped)
    assert "Window [" in plan
    assert "SinglePartition" not in plan


def test_corpus_build_uses_no_python(spark, sf001):
    corpus = CQ.prepare_corpus(spark, sf001)
    assert "Python" not in plan_of(corpus)
    scored = SC.score_frame(read_table(spark, sf001, "inbound_messages"),
                            TokenWeightModel((("claim", 3.0),)))
    assert "Python" not in plan_of(scored)
