"""Stratified split: quotas, disjointness, completeness and reproducibility."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scamsieve.operators import split as SP


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 5000), st.integers(0, 5000))
def test_quotas_follow_the_size_rules(n0, n1):
    counts = {0: n0, 1: n1}
    q = SP.split_quotas(counts)
    n = n0 + n1
    held = (n + 4) // 5
    test = (held + 1) // 2
    assert sum(q[SP.TRAIN].values()) == n - held
    assert sum(q[SP.TEST].values()) == test
    assert sum(q[SP.VALIDATION].values()) == held - test
    for c in counts:
        assert q[SP.TRAIN][c] + q[SP.VALIDATION][c] + q[SP.TEST][c] == counts[c]
        assert min(q[s][c] for s in SP.SPLITS) >= 0


def test_leftover_goes_to_larger_remainder_then_lower_label():
    assert SP.draw_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}
    assert SP.draw_quotas({0: 1, 1: 3}, 3) == {0: 1, 1: 2}


def test_split_of_corpus(spark, sf001):
    from scamsieve.plans.prepare import build_from_folder

    corpus = build_from_folder(spark, sf001).corpus
    split = SP.assign_splits(corpus)
    rows = split.select("text", "label", "split").collect()
    n = len(rows)
    assert n == corpus.count() and len({r["text"] for r in rows}) == n
    counts = SP.class_counts(corpus)
    quotas = SP.split_quotas(counts)
    for s in SP.SPLITS:
        for c in counts:
            assert sum(1 for r in rows if r["split"] == s and r["label"] == c) == quotas[s][c]
    again = {r["text"]: r["split"] for r in SP.assign_splits(corpus.repartition(5)).collect()}
    assert again == {r["text"]: r["split"] for r in rows}
    six = SP.split_class_counts(split).collect()
    assert len(six) == 6 and sum(r["rows"] for r in six) == n


def test_split_from_csv_copy_matches(spark, sf001, scratch):
    from scamsieve.plans.prepare import build_from_folder
    from scamsieve.sources.csv import read_corpus_csv, write_corpus_csv

    corpus = build_from_folder(spark, sf001).corpus
    write_corpus_csv(corpus, f"{scratch}/csv")
    back = read_corpus_csv(spark, f"{scratch}/csv")
    a = {r["text"]: r["split"] for r in SP.assign_splits(corpus).collect()}
    b = {r["text"]: r["split"] for r in SP.assign_splits(back).collect()}
    assert a == b


@pytest.mark.parametrize("n0, n1", [(0, 5), (1, 0), (0, 0)])
def test_degenerate_class_counts(n0, n1):
    q = SP.split_quotas({0: n0, 1: n1})
    assert sum(q[s][c] for s in SP.SPLITS for c in (0, 1)) == n0 + n1
