"""Prepare job: labelled sources plus seeds into one clean, deduplicated,
class-capped and shuffled corpus, written as a table with a CSV copy.

Run from the command line::

    python -m scamsieve.plans.prepare --tables /data/raw --out /data/corpus

or call :func:`prepare` from an application that owns a session.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.functions import hashing as H
from scamsieve.functions import text as TX
from scamsieve.operators.corpus import DEFAULT_CAP, CorpusBuild, build_corpus
from scamsieve.sources import labelled as LB
from scamsieve.sources.csv import write_corpus_csv
from scamsieve.sources.tables import table_path, write_table

SOURCE_TABLES = {"sms": "sms_raw", "email": "email_raw", "url": "url_raw"}
SEED_TABLE = "seed_examples"


def default_sources(folder: str) -> list[tuple[LB.SourceSpec, str]]:
    """The SMS, email and URL presets, read from ``folder/NAME.parquet``."""
    return [(spec, table_path(folder, SOURCE_TABLES[spec.name])) for spec in LB.DEFAULT_SOURCES]


def build_from_folder(
    spark: SparkSession,
    folder: str,
    cap: int | None = DEFAULT_CAP,
    seed: int = H.DEFAULT_SEED,
    with_seeds: bool = True,
    materialize: bool = True,
) -> CorpusBuild:
    """Ingest the default sources (and seeds) of a folder and build the corpus."""
    ingested = LB.ingest(
        spark,
        default_sources(folder),
        seeds_path=table_path(folder, SEED_TABLE) if with_seeds else None,
    )
    return build_corpus(ingested, cap, seed, materialize=materialize)


def corpus_totals(corpus: DataFrame) -> DataFrame:
    """One row: total, scam and legit rows."""
    return corpus.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 1).alias("scam"),
        F.count_if(F.col("label") == 0).alias("legit"),
    )


def corpus_profile(corpus: DataFrame) -> DataFrame:
    """Rows per observed (category, label), sorted by key."""
    return (
        corpus.groupBy("category", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("category", "label")
    )


def source_class_counts(build: CorpusBuild) -> DataFrame:
    """Scam and legit rows each source contributes after the cap, before cleaning.

    Every source that was read gets a row, with zeros when none of its rows
    had a usable label.
    """
    spark = build.union.sparkSession
    names = list(build.ingested.labelled)
    if build.ingested.seeds is not None:
        names.append(LB.SEED_SOURCE)
    read = spark.createDataFrame([(n,) for n in names], "source string")
    counts = build.union.groupBy("source").agg(
        F.count_if(F.col("label") == 1).alias("scam"),
        F.count_if(F.col("label") == 0).alias("legit"),
    )
    return read.join(F.broadcast(counts), "source", "left").select(
        "source",
        F.coalesce(F.col("scam"), F.lit(0)).cast("long").alias("scam"),
        F.coalesce(F.col("legit"), F.lit(0)).cast("long").alias("legit"),
    )


def stage_row_counts(build: CorpusBuild) -> DataFrame:
    """Rows surviving each stage: labelled, capped, cleaned, deduplicated.

    The last three come from one pass over the capped rows: deduplication leaves one row
    for each distinct text.
    """
    labelled = build.labelled.select("label")
    if build.ingested.seeds is not None:
        labelled = labelled.unionByName(build.ingested.seeds.select("label"))
    kept = F.when(TX.long_enough("text"), F.col("text"))
    later = build.union.select(TX.clean_text("text").alias("text")).agg(
        F.count(F.lit(1)).alias("capped"), F.count(kept).alias("cleaned"), F.count_distinct(kept).alias("deduplicated")
    )
    return labelled.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("labelled").alias("stage"), F.lit(1).alias("stage_order"), "rows"
    ).unionByName(
        later.select(
            F.expr(
                "stack(3, 'capped', 2, capped, 'cleaned', 3, cleaned, 'deduplicated', 4, deduplicated)"
                " as (stage, stage_order, rows)"
            )
        )
    )


@dataclass
class PrepareResult:
    corpus: DataFrame  # the written corpus, read back
    status: DataFrame
    dropped: DataFrame
    totals: DataFrame
    profile: DataFrame
    corpus_path: str
    csv_path: str


def prepare(
    spark: SparkSession,
    sources: Sequence[tuple[LB.SourceSpec, str]],
    seeds_path: str | None,
    output_path: str,
    cap: int | None = DEFAULT_CAP,
    seed: int = H.DEFAULT_SEED,
    mode: str = "errorifexists",
) -> PrepareResult:
    """Build the corpus and write it under ``output_path``.

    Writes ``corpus`` (Parquet), ``corpus_csv`` (CSV with a header),
    ``label_stats``, ``ingest_status`` (per-source read status and counts), ``dropped_labels``
    (rows dropped per source and raw label), ``totals`` and ``profile``.
    Unreadable sources are skipped and reported; the job fails only when no
    source and no seed row remains.
    """
    ingested = LB.ingest(spark, sources, seeds_path=seeds_path)
    build = build_corpus(ingested, cap, seed)
    out = output_path.rstrip("/")
    corpus_path, csv_path = f"{out}/corpus", f"{out}/corpus_csv"
    written = write_table(build.corpus, corpus_path, mode)
    write_corpus_csv(written, csv_path, mode)
    # One pass over each source gives both its status and its drop counts.
    stats = write_table(ingested.label_stats, f"{out}/label_stats", mode)
    status = write_table(
        LB.status_from_stats(stats, ingested.read_sources(spark)).unionByName(ingested.skipped_status), f"{out}/ingest_status", mode
    )
    dropped = write_table(LB.dropped_from_stats(stats), f"{out}/dropped_labels", mode)
    return PrepareResult(
        corpus=written,
        status=status,
        dropped=dropped,
        totals=write_table(corpus_totals(written), f"{out}/totals", mode),
        profile=write_table(corpus_profile(written), f"{out}/profile", mode),
        corpus_path=corpus_path,
        csv_path=csv_path,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of sms_raw, email_raw, url_raw, seed_examples")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--cap", type=int, default=DEFAULT_CAP, help="rows per source and class")
    parser.add_argument("--seed", type=int, default=H.DEFAULT_SEED)
    parser.add_argument("--no-seeds", action="store_true")
    args = parser.parse_args(argv)
    from scamsieve.session import build_session

    spark = build_session()
    seeds = None if args.no_seeds else table_path(args.tables, SEED_TABLE)
    result = prepare(spark, default_sources(args.tables), seeds, args.out, args.cap, args.seed)
    result.status.show(truncate=False)
    result.totals.show()
    result.profile.show()


if __name__ == "__main__":
    main()
