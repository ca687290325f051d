"""From raw documents to token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the raw tables. All but the last return the columns of ``documents``: doc_id, text, lang,
source and n_chars. :func:`run` writes what a stage returns to the shared folder and gives
the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import bpe, language, mixing, secrets, simhash, tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without text or without a letter go.

    A missing ``lang`` is filled in. Without any labelled document nothing can be told apart,
    and whatever has a letter stays.
    """
    tables.send_package(spark)
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = docs.withColumn("found", language.predict_language(F.col("text"), profiles)["lang"])
    return found.where(F.col("found") != language.UNDETERMINED).withColumn("lang", F.coalesce("lang", "found")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.

    Of rows that share this id the first by text, lang, source and n_chars stays, nulls first.
    Null, empty and blank texts are one group.
    """
    tables.send_package(spark)
    first = simhash.near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", "lang", "source", "n_chars")).alias("row"))
    return kept.select("doc_id", "row.*").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret. Null and empty texts stay as they are."""
    tables.send_package(spark)
    clean = docs.withColumn("text", secrets.redact(F.col("text")))
    return clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them, in training order.

    A document that the mix takes in part stays whole. One without words has nothing to give, and
    goes, be its text null, empty or blank.
    """
    taken = mixing.mix(docs).where("taken > 0").select("doc_id", F.explode("times").alias("time"))
    return docs.select(COLUMNS).join(taken, "doc_id").orderBy("time", "doc_id").select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers, in the order given.

    ``exact`` tells whether the ids decode to the very bytes of the text. A null or empty text has
    no ids, and is exact.
    """
    tables.send_package(spark)
    coded = bpe.with_token_ids(docs, ["doc_id", "source", "lang"], bpe.read_rank_table())
    return coded.select(
        "doc_id", "source", "lang", F.expr("cast(length(ids) div 4 as bigint)").alias("n_tokens"), "ids", "exact"
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name)
    return docs
