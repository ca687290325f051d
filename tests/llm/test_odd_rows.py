"""Every operator and pipeline stage on rows with nulls, repeats, very long texts and clashing names, and on no rows."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scamsieve.llm import bpe, embeddings, fingerprints, language, licenses, merkle, mixing, pieces, pii, secrets, simhash, substrings, vectorcodes

# Columns beside those that are read have names that operators use themselves.
CLASHING = ["id", "i", "n", "part", "found", "score", "ids", "bits", "hash", "size", "taken", "words", "row", "label"]
SHAPE = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "one more word for a very long text " * 30_000


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Made-up texts.
    texts = [None, "", " \t", "ok", "The same text twice", "The same text twice", LONG, "password = q7Rk2Lx9Wd4Z", "🙂", "\x00 nul"]
    rows = [(i, text, lang, source, n) for i, (text, lang, source, n) in enumerate(zip(texts, ["en", None, "de"] * 4, [None, "a", ""] * 4, [None, 0] * 5))]
    rows += [rows[4], rows[4], (5, "The same id", None, None, None), (-7, None, None, None, None)]
    docs = spark.createDataFrame(rows, SHAPE)
    return docs.select("*", *[F.lit("made up").alias(name) for name in CLASHING]), len(rows)


def with_leaf(docs):
    return merkle.with_proofs(docs.withColumn("digest", merkle.leaf_digest("doc_id", "text")), "lang", "doc_id", "digest", ["doc_id"])


def column(make):
    return lambda docs: docs.select("doc_id", make(F.col("text")))


OPERATORS = {
    "secrets": column(secrets.secret_spans),
    "bpe": lambda docs: bpe.with_token_digests(docs, bpe.read_rank_table()),
    "pii": lambda docs: docs.select("doc_id", pii.personal_spans(F.col("text"), pii.learn_weights(docs))),
    "substrings": substrings.remove_repeats,
    "licenses": licenses.label_licenses,
    "mixing": mixing.mix,
    "language": lambda docs: docs.select("doc_id", language.predict_language(F.col("text"), language.learn_profiles(docs))),
    "fingerprints": lambda docs: docs.select("doc_id", fingerprints.compare(F.col("text"), F.col("source"))),
    "simhash": simhash.near_duplicates,
    "pieces": lambda docs: pieces.with_piece_digests(docs, pieces.read_model()),
    "merkle": with_leaf,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gets_its_result(odd_docs, name):
    docs, n = odd_docs
    first, again = (sorted(map(str, OPERATORS[name](docs).collect())) for _ in range(2))
    assert len(first) == n and first == again


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(odd_docs, name):
    assert OPERATORS[name](odd_docs[0].limit(0)).count() == 0


@pytest.mark.parametrize("operator", [embeddings.near_duplicates, vectorcodes.compress])
def test_repeated_vectors(spark, operator):
    rows = [(1, [0.5] * 16), (1, [0.5] * 16), (2, [0.5] * 16), (3, [-0.5] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(None).cast("int"))
    vectors = vectors.select("*", *[F.lit("made up").alias(name) for name in CLASHING if name != "label"])
    assert operator(vectors).count() == 4 and operator(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_rows(spark, odd_docs, name, stage):
    docs, n = odd_docs
    kept = sorted(map(str, stage(spark, docs, "").collect()))
    assert 0 < len(kept) and kept == sorted(map(str, stage(spark, docs.repartition(3), "").collect()))
    ids = {r["doc_id"] for r in stage(spark, docs, "").select("doc_id").collect()}
    every = {*range(10), -7}
    expected = {
        "language": every - {0, 1, 2, 8, -7}, "near_duplicates": every - {0, 1, 2, 5, 8, 9} | ids & {5, 8, 9}, "secrets": every, "tokens": every,
        "mix": ids - {0, 1, 2, -7},
    }
    assert ids == expected[name]
    assert stage(spark, docs.limit(0), "").count() == 0
