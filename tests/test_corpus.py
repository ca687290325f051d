"""Corpus operators: exact cap, union order, keep-first deduplication, exact ranks."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scamsieve.operators import corpus as C
from scamsieve.operators.ranking import exact_rank
from scamsieve.operators.topk import smallest_per_group
from scamsieve.sources import labelled as LB

SCHEMA = "source string, source_rank int, row_id long, text string, label int, category string"


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def test_cap_keeps_min_cap_n_per_class(spark):
    rows = [("sms", 0, i, f"scam {i}", 1, "sms") for i in range(3)]
    rows += [("sms", 0, 100 + i, f"legit {i}", 0, "sms") for i in range(10)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = C.cap_per_class(df, cap=5).collect()
    assert sum(1 for r in kept if r["label"] == 1) == 3
    legit = sorted(r["row_id"] for r in kept if r["label"] == 0)
    want = sorted(range(100, 110), key=lambda i: (md5(f"42:cap:sms:{i}"), i))[:5]
    assert legit == sorted(want)


@pytest.mark.parametrize("k", [1, 7, 50, 400])
def test_smallest_per_group_matches_brute_force(spark, k):
    rng = random.Random(k)
    data = [(rng.choice(["a", "b", "c", None]), i, md5(str(rng.randint(0, 300)))) for i in range(1500)]
    df = spark.createDataFrame(data, "g string, id long, key string").repartition(7)
    # one digit leaves many rows in the bucket where the result ends
    got = smallest_per_group(df, ["g"], "key", ["id"], k, digits=1)
    got_ids = sorted(r["id"] for r in got.collect())
    want = []
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[2], d[1]))
        want += [d[1] for d in members[:k]]
    assert got_ids == sorted(want)


def test_exact_rank_is_a_permutation_independent_of_partitioning(spark):
    texts = [f"text {i}" for i in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    keyed = df.withColumn("k", F.md5(F.concat(F.lit("42:shuffle:"), "text")))
    a = {r["text"]: r["position"] for r in exact_rank(keyed, "k", ["text"], digits=2).collect()}
    b = {r["text"]: r["position"] for r in exact_rank(keyed.repartition(13), "k", ["text"], digits=3).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(len(texts)))
    want = sorted(texts, key=lambda t: (md5("42:shuffle:" + t), t))
    assert [t for t, _ in sorted(a.items(), key=lambda kv: kv[1])] == want


def test_dedup_priority(spark):
    rows = [
        ("email", 1, 5, "same text here", 1, "email"),
        ("sms", 0, 9, "same text here", 0, "sms"),
        ("url", 2, 1, "both labels one source", 0, "url"),
        ("url", 2, 2, "both labels one source", 1, "url"),
        ("sms", 0, 3, "Hello there", 0, "sms"),
        ("sms", 0, 4, "hello there", 0, "sms"),
        ("seed", 3, 0, "seed text kept", 1, "email"),
    ]
    out = {r["text"]: r for r in C.dedup_keep_first(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (out["same text here"]["source"], out["same text here"]["label"]) == ("sms", 0)
    assert out["both labels one source"]["label"] == 1
    assert {"Hello there", "hello there"} <= set(out)
    assert out["seed text kept"]["category"] == "email"


def test_label_conflicts(spark):
    rows = [
        ("sms", 0, 9, "same text here", 0, "sms"),
        ("email", 1, 5, "same text here", 1, "email"),
        ("email", 1, 6, "same text here", 1, "email"),
        ("sms", 0, 3, "no conflict", 0, "sms"),
    ]
    out = C.label_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["sources"], r["scam_rows"], r["legit_rows"], r["kept_label"]) == (["email", "sms"], 2, 1, 0)


def test_ingest_skips_missing_sources(spark, sf001, scratch):
    from scamsieve.plans import prepare as P
    from scamsieve.sources.tables import table_path

    sources = [(LB.SMS, table_path(sf001, "sms_raw")), (LB.EMAIL, f"{scratch}/missing.parquet")]
    ingested = LB.ingest(spark, sources, seeds_path=table_path(sf001, P.SEED_TABLE))
    status = {r["source"]: r for r in ingested.status.collect()}
    assert status["email"]["status"] == "skipped" and status["email"]["error"]
    assert status["email"]["rows_read"] is None
    assert status["sms"]["status"] == "ok" and status["sms"]["rows_read"] == 1000
    corpus = C.build_corpus(ingested).corpus
    assert set(r[0] for r in corpus.select("source").distinct().collect()) <= {"sms", "seed"}


def test_only_seeds_when_every_source_is_missing(spark, sf001, scratch):
    from scamsieve.sources.tables import table_path

    sources = [(spec, f"{scratch}/none-{spec.name}.parquet") for spec in LB.DEFAULT_SOURCES]
    ingested = LB.ingest(spark, sources, seeds_path=table_path(sf001, "seed_examples"))
    corpus = C.build_corpus(ingested).corpus
    assert corpus.count() == 29
    with pytest.raises(RuntimeError):
        C.build_corpus(LB.ingest(spark, sources))


def test_missing_column_is_reported(spark):
    df = spark.createDataFrame([(1, "text only")], "row_id long, sms string")
    ingested = LB.ingest(spark, [(LB.SMS, df)])
    row = ingested.status.first()
    assert row["status"] == "skipped" and "label" in row["error"]


def test_corpus_does_not_depend_on_partitioning(spark, sf001):
    from scamsieve.plans import prepare as P
    from scamsieve.sources.tables import read_table

    def build(parts):
        sources = [
            (spec, read_table(spark, sf001, P.SOURCE_TABLES[spec.name]).repartition(parts))
            for spec in LB.DEFAULT_SOURCES
        ]
        seeds = read_table(spark, sf001, P.SEED_TABLE).repartition(parts)
        corpus = C.build_corpus(LB.ingest(spark, sources, seeds_df=seeds)).corpus
        return sorted(map(tuple, corpus.collect()))

    assert build(1) == build(11)


def test_csv_source_with_its_own_spec(spark, scratch):
    from dataclasses import replace

    from pyspark.sql import types as T

    # Made-up labelled texts for the test, in a CSV file with integer labels.
    rows = [(1, "win a free prize now!!", 1), (2, "see you at lunch today", 0), (3, "ok", 0)]
    spark.createDataFrame(rows, "id long, body string, is_scam int").coalesce(1).write.option(
        "header", "true"
    ).csv(f"{scratch}/csv_source")
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("is_scam", T.StringType()),
    ])
    spec = replace(
        LB.SMS, name="forum", rank=0, schema=schema, text_col="body", label_col="is_scam",
        id_col="id", label_map={"1": 1, "0": 0}, fmt="csv", options={"header": "true"},
    )
    ingested = LB.ingest(spark, [(spec, f"{scratch}/csv_source")])
    corpus = C.build_corpus(ingested, materialize=False).deduped
    got = sorted((r["text"], r["label"], r["category"]) for r in corpus.collect())
    assert got == [("see you at lunch today", 0, "forum"), ("win a free prize now!!", 1, "forum")]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40)), min_size=1, max_size=120),
    st.integers(1, 60),
    st.integers(1, 4),
)
def test_smallest_per_group_property(spark, rows, k, digits):
    # Repeated keys (many rows with one digest) exercise the tie-break on the id.
    data = [(g, i, md5(str(v))) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, id long, key string")
    kept = smallest_per_group(df, ["g"], "key", ["id"], k, digits=digits)
    got = sorted(r["id"] for r in kept.collect())
    want = []
    for g in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == g), key=lambda d: (d[2], d[1]))
        want += [d[1] for d in members[:k]]
    assert got == sorted(want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(0, 30)), min_size=1, max_size=150),
    st.integers(1, 3),
)
def test_exact_rank_property(spark, rows, digits):
    data = [(label, i, md5(str(v))) for i, (label, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "label int, id long, key string")
    got = {r["id"]: r["rank"] for r in exact_rank(df, "key", ["id"], ["label"], "rank", digits).collect()}
    want = {}
    for label in {d[0] for d in data}:
        members = sorted((d for d in data if d[0] == label), key=lambda d: (d[2], d[1]))
        want.update({d[1]: pos for pos, d in enumerate(members)})
    assert got == want
