"""Mixing sources to target weights along a curriculum that changes over training.

Each source has a schedule: its weight at the start and at the end of training, and in
between a straight line. The schedule's integral is the source's overall weight, which
gives it a share of the words that the mix takes. A source's words are taken in a hashed
order, and each document trains at the time by which the schedule has asked for the words
before it: the cumulative demand, inverted. Everything here is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.tables import stored

# Weight at the start and at the end, dealt to the sources in turn; the means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
SHARE = 1.5
MOST = 2
BUCKET_BITS = 12


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """(source, source_size, start, end, target) of each source in ``sizes`` (source, size).

    The targets add up to ``share`` times all sizes and stand in proportion to the weights,
    but stop at ``most`` times the source's size; the excess goes to the others by weight.
    The sources that stop are those with the least room for their weight: in that order,
    the first that has enough room for the level it would get sets the level of all others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedules) + 1
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in schedules])
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("schedule", F.element_at(pairs, turn.cast("int")))
        .select("source", "source_size", "schedule.start", "schedule.end")
        .withColumn("weight", (F.col("start") + F.col("end")) / 2)
        .withColumn("room", F.lit(float(most)) * F.col("source_size"))
    )
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(full), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sources.withColumn("level", level)
        .withColumn("enough", F.col("level") * F.col("weight") <= F.col("room"))
        .withColumn("level", F.min(F.when(F.col("enough"), F.struct(F.col("room") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", "start", "end", F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target"))
    )


def words_before(sizes: DataFrame) -> DataFrame:
    """``sizes`` (doc_id, source, size) with ``before``: the source's words in front of the row.

    The order is that of hashed ids. Totals of hash ranges come first, so that no task holds
    a whole source, however large.
    """
    drawn = sizes.withColumn("draw", F.xxhash64("doc_id")).withColumn("range", F.shiftright("draw", 64 - BUCKET_BITS))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        drawn.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .select(F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source", "range").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        drawn.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("before", F.col("offset") + F.sum("size").over(within) - F.col("size"))
        .drop("draw", "range", "of", "at", "offset")
    )


def training_time(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a schedule has asked for ``share`` of its words."""
    ramp = (F.sqrt(start * start + (end * end - start * start) * share) - start) / (end - start)
    return F.when(start == end, share).otherwise(F.abs(ramp))


def mix(
    docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text), in training order.

    Returns doc_id, source, size, source_size, target, taken, and ``times``: when in training
    the document comes, once for each time that it is taken. Rows are sorted by the first of
    these; those that are not taken come last. A source's last document may be taken in part,
    so that ``taken`` adds up to the target but for rounding. Sources take their turn of
    ``schedules`` by name, null last; an empty name is a source like any other. A null text has
    no words, and texts without words are never taken. Ties in the order fall to the id;
    repeated rows count as often as they stand. Other columns are left out.
    """
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, schedules, share, most).withColumnRenamed("source", "of")
    placed = words_before(sizes).join(targets, F.col("source").eqNullSafe(F.col("of")))
    starts = [F.col("before") + k * F.col("source_size") for k in range(most)]
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start)) for start in starts]
    times = F.array(*[
        F.when(part > 0, training_time(start / F.col("target"), F.col("start"), F.col("end"))) for part, start in zip(parts, starts)
    ])
    return placed.select(
        "doc_id", "source", "size", "source_size", "target", sum(parts[1:], parts[0]).alias("taken"), F.array_compact(times).alias("times")
    ).orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix(tables.read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times")
