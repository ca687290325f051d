"""Labelled sources of the corpus: declarative specs, normalisation, labels, ingest.

A source is described by a :class:`SourceSpec` (which columns hold the text, the
label and the row id, how labels map to 0 legit / 1 scam, and an optional
character limit). The SMS, email and URL presets below are three such specs;
any other labelled table can be added the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scamsieve.functions import labels as L
from scamsieve.functions import text as TX
from scamsieve.sources import schemas
from scamsieve.sources.tables import SourceUnavailable, read_declared

SEED_SOURCE = "seed"

LABELLED_COLUMNS = ["source", "source_rank", "row_id", "text", "label", "category"]


@dataclass(frozen=True)
class SourceSpec:
    """How to read one labelled table into the common corpus shape."""

    name: str
    rank: int
    schema: T.StructType
    text_col: str
    label_col: str
    id_col: str | None = "row_id"
    label_map: Mapping[str, int] | None = None  # None: the label is a number
    max_chars: int | None = None
    category: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def category_value(self) -> str:
        return self.category or self.name

    @property
    def required_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SMS = SourceSpec("sms", 0, schemas.SMS_RAW, "sms", "label", label_map=L.SMS_LABELS)
EMAIL = SourceSpec("email", 1, schemas.EMAIL_RAW, "text", "label", max_chars=TX.DEFAULT_MAX_CHARS)
URL = SourceSpec("url", 2, schemas.URL_RAW, "url", "status", label_map=L.URL_LABELS)
DEFAULT_SOURCES = (SMS, EMAIL, URL)
SEED_RANK = 3


def read_source(spark: SparkSession, spec: SourceSpec, where: str | DataFrame) -> DataFrame:
    """Read a source with its declared schema (raises SourceUnavailable).

    ``where`` is a path, or a DataFrame that is checked for the required columns.
    """
    if isinstance(where, DataFrame):
        present = set(where.columns)
        missing = [c for c in spec.required_columns if c not in present]
        if missing:
            raise SourceUnavailable(f"{spec.name} lacks required column(s): {', '.join(missing)}")
        return where.select([F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
    return read_declared(spark, where, spec.schema, spec.fmt, dict(spec.options), (spec.id_col,) if spec.id_col else ())


def normalize(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per input row: source, source_rank, row_id, text, raw_label, category.

    Nothing is dropped or changed; a row without an id gets ``xxhash64(text)``.
    """
    text = F.col(spec.text_col).cast("string")
    row_id = F.coalesce(F.col(spec.id_col).cast("long"), F.xxhash64(text)) if spec.id_col else F.xxhash64(text)
    return df.select(
        F.lit(spec.name).alias("source"),
        F.lit(spec.rank).alias("source_rank"),
        row_id.alias("row_id"),
        text.alias("text"),
        F.col(spec.label_col).cast("string").alias("raw_label"),
        F.lit(spec.category_value).alias("category"),
    )


def label_expr(spec: SourceSpec, raw: str = "raw_label"):
    """0/1 label of a normalised row, or null when the raw value is unusable."""
    if spec.label_map is not None:
        return L.lookup_label(raw, spec.label_map)
    return L.numeric_label(raw)


def labelled(normalized: DataFrame, spec: SourceSpec) -> DataFrame:
    """Adapt a normalised source: cut the text, map labels, drop unusable labels."""
    text = TX.truncate("text", spec.max_chars) if spec.max_chars else F.col("text")
    return (
        normalized.withColumn("label", label_expr(spec))
        .where(F.col("label").isNotNull())
        .select("source", "source_rank", "row_id", text.alias("text"), "label", "category")
    )


def seed_rows(seeds: DataFrame, rank: int = SEED_RANK) -> DataFrame:
    """Seed examples as corpus source rows (source ``seed``, row_id = position)."""
    return seeds.select(
        F.lit(SEED_SOURCE).alias("source"),
        F.lit(rank).alias("source_rank"),
        F.coalesce(F.col("seed_pos").cast("long"), F.xxhash64("text")).alias("row_id"),
        F.col("text").cast("string").alias("text"),
        F.col("label").cast("int").alias("label"),
        F.col("category").cast("string").alias("category"),
    )


@dataclass
class Ingested:
    """Result of reading every source: survivors, label statistics and skips."""

    normalized: dict[str, DataFrame]  # name -> normalised rows of sources that were read
    labelled: dict[str, DataFrame]  # name -> rows with a usable label
    seeds: DataFrame | None
    label_stats: DataFrame  # source, source_rank, usable, raw_label (if unusable), rows
    skipped: dict[str, str]  # name -> error message
    skipped_status: DataFrame  # status rows of skipped sources
    read: list[tuple[str, int]]  # name and rank of sources that were read

    @property
    def status(self) -> DataFrame:
        """Per source: ok or skipped, the error, rows read and rows with a usable label."""
        spark = self.skipped_status.sparkSession
        return status_from_stats(self.label_stats, self.read_sources(spark)).unionByName(self.skipped_status)

    def read_sources(self, spark: SparkSession) -> DataFrame:
        """(source, source_rank) of every source that was read, be it empty."""
        return spark.createDataFrame(self.read, "source string, source_rank int")

    @property
    def dropped(self) -> DataFrame:
        """Rows dropped per source and raw label value (null labels form their own row)."""
        return dropped_from_stats(self.label_stats)


_STATUS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_kept", T.LongType()),
])

_STATS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("usable", T.BooleanType()),
    T.StructField("raw_label", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def label_stats(normalized: DataFrame, spec: SourceSpec) -> DataFrame:
    """One pass over a source: row counts per (usable, raw label if unusable).

    The groups are the usable rows plus one per distinct rejected value, and the
    count is aggregated map-side, so a source is read once for both its status
    and its drop report.
    """
    usable = label_expr(spec).isNotNull()
    return normalized.groupBy(
        usable.alias("usable"), F.when(~usable, F.col("raw_label")).alias("raw_label")
    ).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(spec.name).alias("source"), F.lit(spec.rank).alias("source_rank"),
        "usable", "raw_label", "rows",
    )


def status_from_stats(stats: DataFrame, read: DataFrame) -> DataFrame:
    """Per read source: rows read and rows with a usable label (status ``ok``), 0 if it is empty."""
    rows = F.coalesce("rows", F.lit(0))
    return read.join(stats.drop("source_rank"), "source", "left").groupBy("source", "source_rank").agg(
        F.sum(rows).cast("long").alias("rows_read"),
        F.sum(F.when(F.col("usable"), rows).otherwise(F.lit(0))).cast("long").alias("rows_kept"),
    ).select(
        "source", F.col("source_rank").cast("int").alias("source_rank"), F.lit("ok").alias("status"),
        F.lit(None).cast("string").alias("error"), "rows_read", "rows_kept",
    )


def dropped_from_stats(stats: DataFrame) -> DataFrame:
    """Rows dropped per source and rejected raw label value."""
    return stats.where(~F.col("usable") & (F.col("source") != F.lit(SEED_SOURCE))).select(
        "source", "raw_label", "rows"
    )


def ingest(
    spark: SparkSession,
    sources: Sequence[tuple[SourceSpec, str | DataFrame]],
    seeds_path: str | None = None,
    seeds_df: DataFrame | None = None,
) -> Ingested:
    """Resolve every source; a missing or malformed one is skipped and reported.

    Resolution only reads schemas, so this is cheap; the returned frames are lazy.
    """
    normalized: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    skipped: dict[str, str] = {}
    skipped_rows: list[tuple] = []
    read: list[tuple[str, int]] = []
    stats_parts: list[DataFrame] = []
    for spec, path in sources:
        try:
            norm = normalize(read_source(spark, spec, path), spec)
        except SourceUnavailable as exc:
            skipped[spec.name] = str(exc)
            skipped_rows.append((spec.name, spec.rank, "skipped", str(exc), None, None))
            continue
        normalized[spec.name] = norm
        read.append((spec.name, spec.rank))
        kept[spec.name] = labelled(norm, spec)
        stats_parts.append(label_stats(norm, spec))

    seeds = None
    if seeds_df is None and seeds_path is not None:
        try:
            seeds_df = read_declared(spark, seeds_path, schemas.SEED_EXAMPLES, optional=("seed_pos",))
        except SourceUnavailable as exc:
            skipped[SEED_SOURCE] = str(exc)
            skipped_rows.append((SEED_SOURCE, SEED_RANK, "skipped", str(exc), None, None))
    if seeds_df is not None:
        seeds = seed_rows(seeds_df)
        read.append((SEED_SOURCE, SEED_RANK))
        stats_parts.append(
            seeds.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(SEED_SOURCE).alias("source"), F.lit(SEED_RANK).alias("source_rank"),
                F.lit(True).alias("usable"), F.lit(None).cast("string").alias("raw_label"), "rows",
            )
        )

    stats = _union(stats_parts) if stats_parts else spark.createDataFrame([], _STATS_SCHEMA)
    skipped_status = spark.createDataFrame(skipped_rows, _STATUS_SCHEMA)
    return Ingested(normalized, kept, seeds, stats, skipped, skipped_status, read)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """``unionByName`` of several frames with the same columns."""
    return _union(parts)
