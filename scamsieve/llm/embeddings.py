"""Embedding near-duplicates, found with spherical-cap filters.

A filter is a direction; a vector passes those with which its cosine reaches a limit that
depends on the length of the vectors and on how near a pair has to be. The directions form a product code: each joins one code word for either half of
the (rotated) vector, so that the directions a vector passes are listed from the sums of two
short lists of scores. Vectors that pass a common filter are compared exactly, and chains of
near ones make up groups. The links of a vector are then counted within its group. Vectors
in the core of a group, less than half the angle of a link from its centre, are all linked
to each other, so that even a group of a third of all rows needs no pair by pair comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scamsieve.llm import tables
from scamsieve.llm.components import smallest_reachable, whole_groups
from scamsieve.llm.tables import stored

SIMILARITY = 0.9
CODE_WORDS = 256
# Share of the pairs just at the similarity asked for that pass a common filter.
RECALL = 0.95
TRIAL_PAIRS = 1000
CHUNK = 2048
# Vectors of one filter that a single task compares, and how many stand for a larger crowd.
CROWD = 2 * CHUNK
SAMPLE = 256
SEED = 42


@lru_cache(maxsize=4)
def product_code(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation, and the code words of the first and the second half."""
    draw = np.random.default_rng(SEED)
    rotation = np.linalg.qr(draw.standard_normal((size, size)))[0]
    halves = [draw.standard_normal((CODE_WORDS, n)) for n in (size - size // 2, size // 2)]
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves)
    return rotation, first, second


@lru_cache(maxsize=16)
def filter_limit(size: int, similarity: float) -> float:
    """The cosine from which on a vector of ``size`` components passes a filter.

    Cosines with a random direction shrink as vectors get longer, so the limit is read off
    random pairs that are just near enough: RECALL of them reach it in a common filter.
    """
    _, first, second = product_code(size)
    draw = np.random.default_rng(SEED + 1)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    a, other = unit(draw.standard_normal((TRIAL_PAIRS, size))), draw.standard_normal((TRIAL_PAIRS, size))
    across = unit(other - (other * a).sum(axis=1, keepdims=True) * a)
    b = unit(similarity * a + np.sqrt(max(0.0, 1 - similarity**2)) * across)
    half = first.shape[1]
    scores = [(x[:, :half] @ first.T, x[:, half:] @ second.T) for x in (a, b)]
    common = [
        np.minimum(one_a[:, None] + two_a, one_b[:, None] + two_b).max()
        for one_a, two_a, one_b, two_b in zip(*scores[0], *scores[1])
    ]
    return float(np.quantile(common, 1 - RECALL))


def passed_filters(vectors: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of unit vectors, in order, and the filters that they pass."""
    rotation, first, second = product_code(vectors.shape[1])
    limit = filter_limit(vectors.shape[1], similarity)
    turned = vectors @ rotation
    one, two = turned[:, : first.shape[1]] @ first.T, turned[:, first.shape[1] :] @ second.T
    by_score = np.argsort(-two, axis=1)
    falling = np.take_along_axis(two, by_score, axis=1)
    rows, filters = [], []
    for row, (own, best) in enumerate(zip(one, falling)):
        # Of the second half's words, best first, as many as still reach the limit with each word of the first.
        counts = np.searchsorted(-best, own - limit, side="right")
        words = np.repeat(np.arange(CODE_WORDS), counts)
        order = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        filters.append(words * CODE_WORDS + by_score[row, order])
        rows.append(np.full(len(words), row))
    return np.concatenate(rows), np.concatenate(filters)


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_pairs(vectors: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Index pairs that connect just the vectors that chains of near ones connect."""
    n = len(vectors)
    left = np.concatenate([
        k + np.flatnonzero((vectors[k : k + CHUNK] @ vectors.T >= similarity).sum(axis=1) > 1) for k in range(0, n, CHUNK)
    ])
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = vectors[left] @ vectors[at] >= similarity
            for k in left[near]:
                yield at, k
            front.extend(left[near])
            left = left[~near]


def pack(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with the components as packed doubles; null where there is no direction."""

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            x = np.array([] if vector.as_py() is None else vector.as_py(), np.float64)
            top = np.abs(x).max(initial=0.0)
            out.append((x / top).tobytes() if np.isfinite(x).all() and top > 0 else None)
        return pa.array(out, pa.binary())

    return embeddings.select("vec_id", packed(F.col("embedding").cast("array<double>")).alias("vector"))


def with_filters(vectors: DataFrame, similarity: float) -> DataFrame:
    """``vectors`` (id, vector) with the list of filters that each passes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, CHUNK):
                part = batch.slice(k, CHUNK)
                sizes = np.array([len(v.as_py()) for v in part["vector"]])
                for size in np.unique(sizes):  # vectors of unlike size have no cosine
                    same = part.filter(pa.array(sizes == size))
                    rows, filters = passed_filters(unit_vectors(same["vector"].to_pylist()), similarity)
                    ends = np.searchsorted(rows, np.arange(same.num_rows + 1)).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(filters + size // 8 * CODE_WORDS**2))
                    yield pa.RecordBatch.from_arrays([same["id"], same["vector"], lists], ["id", "vector", "filters"])

    return vectors.mapInArrow(spread, "id bigint, vector binary, filters array<bigint>")


def link_groups(rows: DataFrame, keys: list[str], similarity: float) -> DataFrame:
    """Links (a, b) that connect the near ones among ``rows`` (``keys``, id, vector) of equal keys."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*_, ids, packed), bounds in whole_groups(batches, len(keys)):
            links = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if end - start > 1:
                    pairs = near_pairs(unit_vectors(packed[start:end].tolist()), similarity)
                    links += [(ids[start + i], ids[start + j]) for i, j in pairs]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select(*keys, "id", "vector").repartition(n, *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(link, "a bigint, b bigint")


def link_crowds(crowds: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) within filters that too many vectors pass for one task.

    ``crowds`` has filter, id, vector and n, the filter's number of vectors. The largest linked
    group in a sample of a filter's vectors stands for it: whatever is near one of that group
    is linked to it and needs no comparison with the others that are. Only the rest is
    compared with all of the filter's vectors, in blocks of about CHUNK by CHUNK.
    """

    def largest_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (filters, ids, packed), bounds in whole_groups(batches, 1):
            chosen = [np.empty(0, np.int64)]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                label = np.arange(end - start)
                for i, j in near_pairs(unit_vectors(packed[start:end].tolist()), similarity):
                    label[j] = label[i]  # pairs come from the first of a group outwards
                chosen.append(start + np.flatnonzero(label == np.bincount(label).argmax()))
            at = np.concatenate(chosen)
            yield pa.RecordBatch.from_arrays([pa.array(filters[at]), pa.array(ids[at]), pa.array(packed[at], pa.binary())], ["filter", "id", "vector"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (filters, _, stands, ids, packed), bounds in whole_groups(batches, 2):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                here = np.arange(start, end)
                group, others = here[stands[here]], here[~stands[here]]
                if not len(others):
                    continue
                centre = unit_vectors(packed[group].tolist())
                scores = unit_vectors(packed[others].tolist()) @ centre.T
                near = scores.max(axis=1) >= similarity
                pairs = np.array(list(near_pairs(centre, similarity)), np.int64).reshape(-1, 2)
                a = np.concatenate([ids[group[pairs[:, 0]]], ids[others]])
                b = np.concatenate([ids[group[pairs[:, 1]]], ids[group[scores.argmax(axis=1)]]])
                far = np.append(np.zeros(len(pairs), bool), ~near)
                vectors = [None] * len(pairs) + [None if ok else v for ok, v in zip(near, packed[others])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(a), filters[start])), pa.array(a), pa.array(b, mask=far), pa.array(vectors, pa.binary())],
                    ["filter", "a", "b", "vector"],
                )

    n = int(crowds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = lambda n: F.ceil(F.col(n) / CHUNK)
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    count_to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    sample = crowds.where(F.pmod(F.xxhash64("filter", "id"), F.col("n")) < SAMPLE).select("filter", "id", "vector")
    standing = stored(
        sample.repartition(n, "filter").sortWithinPartitions("filter").mapInArrow(largest_group, "filter bigint, id bigint, vector binary"), "standing"
    )
    sizes = crowds.select("filter", "n").distinct()
    columns = ["filter", "j", "stands", "id", "vector"]
    faced = (
        standing.join(sizes, "filter").withColumns({"j": count_to("n"), "stands": F.lit(True)}).select(columns)
        .union(crowds.withColumns({"j": block("n"), "stands": F.lit(False)}).select(columns))
    )
    settled = stored(
        faced.repartition(n, "filter", "j").sortWithinPartitions("filter", "j").mapInArrow(settle, "filter bigint, a bigint, b bigint, vector binary"), "settled"
    )
    rest = settled.where("b is null").select("filter", F.col("a").alias("id"), "vector")
    facing = crowds.join(F.broadcast(rest.groupBy("filter").agg(F.count("*").alias("n_rest"))), "filter")
    keys = ["filter", "i", "j"]
    pairs = (
        rest.join(F.broadcast(facing.select("filter", "n", "n_rest").distinct()), "filter")
        .withColumns({"i": block("n_rest"), "j": count_to("n")}).select(*keys, "id", "vector")
        .union(facing.withColumns({"j": block("n"), "i": count_to("n_rest")}).select(*keys, "id", "vector"))
    )
    return settled.where("b is not null").select("a", "b").union(link_groups(pairs, keys, similarity)).where("a != b")


def near_links(vectors: DataFrame, similarity: float = SIMILARITY, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect the near rows of ``vectors`` (id, vector) that pass a common filter.

    A filter that more than ``crowd`` vectors pass is dealt out over many tasks.
    """
    listed = stored(with_filters(vectors, similarity), "filters")
    each = listed.select("id", "vector", F.explode("filters").alias("filter"))
    # At most CODE_WORDS squared rows for each length of vectors.
    sizes = stored(each.groupBy("filter").agg(F.count("*").alias("n")).where("n > 1"), "filter_sizes")
    sized = each.join(F.broadcast(sizes), "filter")
    links = link_groups(sized.where(F.col("n") <= crowd), ["filter"], similarity)
    if not sizes.where(F.col("n") > crowd).isEmpty():
        links = links.union(link_crowds(sized.where(F.col("n") > crowd), similarity))
    return links.distinct()


def group_centres(members: DataFrame) -> DataFrame:
    """(component, centre): the sum of a component's unit vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[int, np.ndarray] = {}
            for k in range(0, batch.num_rows, CHUNK):
                part = batch.slice(k, CHUNK)
                for component, vector in zip(part["component"].to_pylist(), unit_vectors(part["vector"].to_pylist())):
                    sums[component] = sums.get(component, 0.0) + vector
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int64()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["component", "part"]
            )

    parts = members.mapInArrow(add, "component bigint, part array<double>")
    size = parts.select(F.max(F.size("part"))).first()[0] or 0
    return parts.groupBy("component").agg(F.array(*[F.sum(F.get("part", F.lit(k))) for k in range(size)]).alias("centre"))


def count_links(members: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_links) of ``members`` (component, id, vector, n), n being a vector's copies.

    All vectors within half a link's angle of the centre link to each other. Only the fringe
    beyond is compared, with all members of its component, in blocks of about CHUNK by CHUNK.
    Centres and totals are written before they are joined, as Spark splits a large component
    over several tasks only where both sides of a join come straight from a shuffle.
    """
    half_angle = float(np.cos(np.arccos(similarity) / 2)) + 1e-9

    @F.arrow_udf("boolean")
    def in_core(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(vectors), CHUNK):
            own = unit_vectors(vectors[k : k + CHUNK].to_pylist())
            centre = np.array(centres[k : k + CHUNK].to_pylist())[:, : own.shape[1]]
            out += ((own * centre).sum(axis=1) >= half_angle * np.linalg.norm(centre, axis=1)).tolist()
        return pa.array(out, pa.bool_())

    placed = members.join(stored(group_centres(members), "centres"), "component").select("component", "id", "vector", "n", in_core("vector", "centre").alias("core"))
    placed = stored(placed, "members")
    totals = stored(placed.groupBy("component").agg(
        F.sum(F.when(F.col("core"), F.col("n"))).alias("core_n"),
        F.ceil(F.count("*") / CHUNK).alias("blocks"),
        F.ceil(F.count(F.when(~F.col("core"), 1)) / CHUNK).alias("fringe_blocks"),
    ), "totals")
    sized = placed.join(totals, "component")
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    count_to = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    facing = sized.where("fringe_blocks > 0")
    columns = ["component", "i", "j", "fringe", "id", "core", "n", "vector"]
    pairs = (
        facing.where(~F.col("core")).withColumns({"i": block("fringe_blocks"), "j": count_to("blocks"), "fringe": F.lit(True)}).select(columns)
        .union(facing.withColumns({"j": block("blocks"), "i": count_to("fringe_blocks"), "fringe": F.lit(False)}).select(columns))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, _, fringe, ids, core, n, packed), bounds in whole_groups(batches, 3):
            out_ids, out = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                here = np.arange(start, end)
                a, b = here[fringe[here]], here[~fringe[here]]
                if len(a) and len(b):
                    near = unit_vectors(packed[a].tolist()) @ unit_vectors(packed[b].tolist()).T >= similarity
                    near &= ids[a][:, None] != ids[b]
                    out_ids += [ids[a], ids[b][core[b]]]
                    out += [near @ n[b], n[a] @ near[:, core[b]]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_ids)), pa.array(np.concatenate(out))], ["id", "more"])

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = (
        pairs.repartition(n, "component", "i", "j").sortWithinPartitions("component", "i", "j")
        .mapInArrow(compare, "id bigint, more bigint").groupBy("id").agg(F.sum("more").alias("more"))
    )
    known = F.when(F.col("core"), F.col("core_n")).otherwise(F.col("n")) - 1
    return sized.join(more, "id", "left").select("id", (known + F.coalesce("more", F.lit(0))).alias("n_links"))


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine, in double precision, is at least
    ``similarity``; ``component_id`` is the smallest vec_id that links reach, and the row that
    has it is ``kept``. Copies of a vector stand for one in all comparisons. A vector that is
    null, empty or zero, or holds null or non-finite numbers, links with nothing, and neither do
    vectors of unlike length. Other columns are left out, whatever their names.

    A pair can be missed where no filter takes both vectors: about one in twenty just at
    ``similarity``, whatever the length of the vectors, and fewer the closer they are. Within
    a group every link counts.
    """
    rows = stored(pack(embeddings), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct")
    groups = smallest_reachable(near_links(distinct.select("id", "vector"), similarity))
    members = distinct.join(groups, "id").select("component", "id", "vector", "n")
    found = groups.join(count_links(members, similarity), "id")
    classes = distinct.join(found, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.col("n") - 1).alias("n_links")
    )
    return rows.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"), (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, whatever their labels."""
    return near_duplicates(tables.read(spark, folder, "embeddings"))
