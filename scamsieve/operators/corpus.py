"""Corpus operators: per-class cap, union with seeds, cleaning, keep-first
deduplication, seeded shuffle and the label-conflict report.

The stage order changes the result and is kept exactly: adapt (with the email
cut), class filter, cap, union with seeds, clean, length filter, deduplicate,
shuffle. The cap precedes cleaning, so a class can end below the cap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scamsieve.functions import hashing as H
from scamsieve.functions import text as TX
from scamsieve.operators.ranking import exact_rank
from scamsieve.operators.topk import smallest_per_group
from scamsieve.sources.labelled import LABELLED_COLUMNS, Ingested, union_all

DEFAULT_CAP = 2000

UNION_COLUMNS = ["text", "label", "category", "source", "source_rank", "row_id"]
CORPUS_COLUMNS = ["text", "label", "category", "source", "row_id", "position"]


def cap_per_class(rows: DataFrame, cap: int | None = DEFAULT_CAP, seed: int = H.DEFAULT_SEED) -> DataFrame:
    """Keep exactly ``min(cap, n)`` rows per (source, label) group of ``n`` rows.

    Rows are chosen by the md5 of ``'SEED:cap:SOURCE:ROW_ID'``, ties by row id.
    ``cap=None`` keeps every row. Null, blank and repeated texts count like any row.
    """
    if cap is None:
        return rows
    keyed = rows.withColumn("_cap_key", H.cap_key(seed, F.col("source"), F.col("row_id")))
    kept = smallest_per_group(keyed, ["source", "label"], "_cap_key", ["row_id"], cap)
    return kept.drop("_cap_key")


def union_sources(capped: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Capped source rows plus every seed row, with their source rank kept."""
    parts = [capped.select(*UNION_COLUMNS)]
    if seeds is not None:
        parts.append(seeds.select(*UNION_COLUMNS))
    return union_all(parts)


def clean_rows(rows: DataFrame, min_chars: int = TX.MIN_TEXT_CHARS) -> DataFrame:
    """Clean each text and keep those with more than ``min_chars`` code points."""
    return rows.withColumn("text", TX.clean_text("text")).where(TX.long_enough("text", min_chars))


def dedup_keep_first(rows: DataFrame) -> DataFrame:
    """One row per exact text: lowest source rank, then scam before legit, then
    lowest row id. Conflicting labels raise no error.

    A grouped ``min`` over a struct whose leading fields are the priority; it
    aggregates map-side first, so a text repeated millions of times is reduced
    before the shuffle.
    """
    best = F.min(
        F.struct(
            F.col("source_rank").alias("source_rank"),
            (-F.col("label")).alias("neg_label"),
            F.col("row_id").alias("row_id"),
            F.col("label").alias("label"),
            F.col("category").alias("category"),
            F.col("source").alias("source"),
        )
    ).alias("_best")
    return rows.groupBy("text").agg(best).select(
        "text",
        F.col("_best.label").alias("label"),
        F.col("_best.category").alias("category"),
        F.col("_best.source").alias("source"),
        F.col("_best.source_rank").alias("source_rank"),
        F.col("_best.row_id").alias("row_id"),
    )


def shuffle_positions(rows: DataFrame, seed: int = H.DEFAULT_SEED) -> DataFrame:
    """Append ``position``: 0-based rank by md5 of ``'SEED:shuffle:TEXT'``, ties by text."""
    keyed = rows.withColumn("_shuffle_key", H.shuffle_key(seed, F.col("text")))
    return exact_rank(keyed, "_shuffle_key", ["text"], out_col="position").drop("_shuffle_key")


def label_conflicts(cleaned: DataFrame) -> DataFrame:
    """Texts that occur with both labels: their sources, rows per label and the
    label that keep-first deduplication keeps."""
    best = F.min(F.struct(F.col("source_rank"), (-F.col("label")).alias("neg"), "row_id", "label"))
    return (
        cleaned.groupBy("text")
        .agg(
            F.array_sort(F.collect_set("source")).alias("sources"),
            F.count_if(F.col("label") == 1).alias("scam_rows"),
            F.count_if(F.col("label") == 0).alias("legit_rows"),
            best.alias("_best"),
        )
        .where((F.col("scam_rows") > 0) & (F.col("legit_rows") > 0))
        .select("text", "sources", "scam_rows", "legit_rows", F.col("_best.label").alias("kept_label"))
    )


@dataclass
class CorpusBuild:
    """Every stage of one corpus build, as lazy frames (the corpus is materialised)."""

    ingested: Ingested
    labelled: DataFrame  # usable-label rows of all sources read
    capped: DataFrame  # after the per-class cap (sources only)
    union: DataFrame  # capped rows plus seed rows
    cleaned: DataFrame  # cleaned and length-filtered union rows
    deduped: DataFrame  # one row per text: text, label, category, source, source_rank, row_id
    corpus: DataFrame  # deduped rows with their shuffled position


def build_corpus(
    ingested: Ingested,
    cap: int | None = DEFAULT_CAP,
    seed: int = H.DEFAULT_SEED,
    materialize: bool = True,
) -> CorpusBuild:
    """Run the corpus stages over ingested sources.

    With ``materialize`` the deduplicated rows are checkpointed to the session's
    checkpoint folder: the shuffle positions (which read them twice: bucket counts
    and ranks), the split and training reuse them instead of rescanning the
    sources, and a lost executor does not restart the build. Without it, use
    ``deduped`` for single-pass reports that need no positions.
    """
    spark = _session(ingested)
    parts: Sequence[DataFrame] = list(ingested.labelled.values())
    if not parts and ingested.seeds is None:
        raise RuntimeError(
            "no labelled source and no seed rows could be read: "
            + "; ".join(f"{k}: {v}" for k, v in ingested.skipped.items())
        )
    if parts:
        labelled_rows = union_all([p.select(*LABELLED_COLUMNS) for p in parts])
    else:
        labelled_rows = spark.createDataFrame([], ingested.seeds.schema).select(*LABELLED_COLUMNS)
    capped = cap_per_class(labelled_rows, cap, seed)
    union = union_sources(capped, ingested.seeds)
    cleaned = clean_rows(union)
    deduped = dedup_keep_first(cleaned)
    if materialize:
        from scamsieve.session import checkpoint_dir

        checkpoint_dir(spark)
        deduped = deduped.checkpoint(eager=True)
    corpus = shuffle_positions(deduped, seed).select(*CORPUS_COLUMNS)
    return CorpusBuild(ingested, labelled_rows, capped, union, cleaned, deduped, corpus)


def _session(ingested: Ingested):
    for df in list(ingested.labelled.values()) + [ingested.seeds, ingested.status]:
        if df is not None:
            return df.sparkSession
    raise RuntimeError("no frames to take a session from")
