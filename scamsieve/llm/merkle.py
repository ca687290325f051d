"""A Merkle manifest of a dataset: a digest of all rows, and a proof that a row belongs to it.

Rows with a key, such as a language, make one tree for each key, and the trees' roots make a
tree of their own. Two nodes in a row become the digest of both; one left over at the end of its
level becomes the digest of itself alone.

A tree is kept as a log of its nodes in the order in which they are completed. A leaf is
appended, and then every node that it completes, so that the leaf with index i stands at place
2 i - (one bits of i), and a node h levels up h places behind its last leaf. Such sums of subtree
sizes tell where siblings stand, without links between nodes. The log is cut into segments of
:data:`BLOCK` leaves, whose nodes depend on no other segment: Spark tasks build them side by
side, and the segments' last nodes are the leaves of the next, far smaller log.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scamsieve.llm.tables import stored

BLOCK = 64
DIGEST = 64  # a digest's characters, lower-case hex


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(n: int) -> int:
    """Levels above the leaves of a tree with ``n`` leaves."""
    return (n - 1).bit_length()


def place(last_leaf: int, level: int) -> int:
    """Place in the log of the node at ``level`` whose last leaf has the index ``last_leaf``."""
    return 2 * last_leaf - last_leaf.bit_count() + level


def append_all(leaves: list[str], height: int) -> str:
    """The log of up to 2 ** height leaves, up to the node at ``height`` above them all."""
    log: list[str] = []
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        for level in range(1, height + 1):
            if (i + 1) % (1 << level) and i + 1 < len(leaves):
                break
            # The right child has just been appended; the left one ends where that one starts.
            middle = ((i >> level) << level) + (1 << (level - 1))
            left = [log[place(middle - 1, level - 1)]] if middle <= i else []
            log.append(digest(*left, log[-1]))
    return "".join(log)


def fold(leaf: str, i: int, n: int, proof: str) -> tuple[str, str]:
    """The root that a leaf at index ``i`` of ``n`` and its siblings lead to, and the unused rest of ``proof``."""
    at = 0
    for _ in range(levels(n)):
        if i ^ 1 < n:
            other = proof[at : at + DIGEST]
            at += DIGEST
            leaf = digest(other, leaf) if i & 1 else digest(leaf, other)
        else:
            leaf = digest(leaf)
        i, n = i >> 1, (n + 1) >> 1
    return leaf, proof[at:]


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their index ``i`` in the order of their ``tree``, and its number of rows ``n``.

    Rows are sorted by range over all tasks. Only their counts for each tree and task are put
    together, so that a tree may hold any share of the rows.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, tree, *order).sortWithinPartitions(tree, *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("at", 33).alias("part")
    counts = ranged.groupBy(tree, part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        tree, "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy(tree)).alias("n"),
    )
    joined = ranged.withColumn("part", part).join(starts, [tree, "part"])
    return joined.withColumn("i", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _height(n: Column) -> Column:
    """Levels that a segment spans: all of a small tree, else those of a full segment."""
    return F.when(n > BLOCK, levels(BLOCK)).when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


@F.arrow_udf(T.StringType())
def _log(leaves: pa.Array, height: pa.Array) -> pa.Array:
    return pa.array(map(append_all, leaves.to_pylist(), height.to_pylist()), pa.string())


def _siblings(log: Column, size: Column, height: Column, k: Column) -> Column:
    """Siblings of leaf ``k`` of a segment and of the nodes above it, from the leaf upwards."""
    found = []
    for level in range(levels(BLOCK)):
        other = F.shiftright(k, level).bitwiseXOR(F.lit(1))
        last = F.least(F.shiftleft(other + 1, level), size) - 1
        at = DIGEST * (2 * last - F.bit_count(last) + level) + 1
        there = (F.lit(level) < height) & (F.shiftleft(other, level) < size)
        found.append(F.when(there, F.substring(log, at, F.lit(DIGEST))).otherwise(""))
    return F.concat(*found)


def build_log(leaves: DataFrame) -> list[DataFrame]:
    """The log of every tree in ``leaves`` (tree, i, n, digest, row), as tables of segments.

    The first table holds the segments over the leaves, each next one those over the last nodes
    of the segments before it, until every tree has its root at the end of a segment. Columns:
    tree, n (leaves of the tree at this height), block (the segment's index), own (its leaves, as
    given), height (the levels it spans), log.
    """
    found: list[DataFrame] = []
    while True:
        block = F.expr(f"i div {BLOCK}").alias("block")
        own = F.sort_array(F.collect_list(F.struct("i", "digest", "row"))).alias("own")
        grouped = leaves.groupBy("tree", "n", block).agg(own).withColumn("height", _height(F.col("n")))
        found.append(stored(grouped.withColumn("log", _log("own.digest", "height")), "log"))
        if (found[-1].agg(F.max("n")).first()[0] or 0) <= BLOCK:
            return found
        leaves = found[-1].select(
            "tree", F.col("block").alias("i"), F.ceil(F.col("n") / BLOCK).alias("n"), F.right("log", F.lit(DIGEST)).alias("digest"), F.lit(None).alias("row")
        )


def extract_proofs(log: list[DataFrame]) -> DataFrame:
    """(tree, i, n, digest, row, proof, root) of every leaf; ``proof`` strings its siblings together, from the leaf upwards."""
    above = log[-1].select("tree", "block", F.lit("").alias("above"), F.right("log", F.lit(DIGEST)).alias("root"))
    for segments in reversed(log):
        leaves = segments.join(above, ["tree", "block"]).select("*", F.posexplode("own").alias("k", "leaf"))
        proof = F.concat(_siblings(F.col("log"), F.size("own"), F.col("height"), F.col("k")), "above").alias("proof")
        proofs = leaves.select("tree", "leaf.i", "n", "leaf.digest", "leaf.row", proof, "root")
        above = proofs.select("tree", F.col("i").alias("block"), F.col("proof").alias("above"), "root")
    return proofs


def _value(column: Column | str) -> Column:
    """A value as it enters a leaf: its length in bytes and itself, or a dash for null."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row, from its whole values in this order."""
    return F.sha2(F.concat(*map(_value, columns)), 256)


def with_proofs(rows: DataFrame, key: str, order: str, leaf: str, keep: list[str]) -> DataFrame:
    """Each of ``rows`` with the root of all, and the proof that its ``leaf`` belongs to it.

    Trees hold the rows of one ``key`` each, by ``order`` and then ``leaf``, so that repeated rows
    are leaves of their own, side by side; nulls come first. Returns the columns ``keep`` (others
    are left out, whatever their names), leaf, ``place`` (where the leaf stands: index and number
    of leaves in its tree, index and number of trees), proof (the siblings up to the root), subroot
    (the tree's root) and root. Without rows there is no root, and no row comes back.
    """
    # A prefix tells a null key from an empty one, and sorts before all others.
    tree = F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*keep).alias("row"))
    log = build_log(numbered(leaves, "tree", ["order", "digest"]))
    subroots = log[-1].select(F.lit("").alias("tree"), F.right("log", F.lit(DIGEST)).alias("digest"), F.col("tree").alias("row"))
    trees = extract_proofs(build_log(numbered(subroots, "tree", ["row"]))).select(
        F.col("row").alias("tree"), F.col("i").alias("tree_i"), F.col("n").alias("trees"), F.col("proof").alias("rest"), F.col("digest").alias("subroot"), F.col("root").alias("top")
    )
    return extract_proofs(log).join(trees, "tree").select(
        "row.*", F.col("digest").alias("leaf"), F.struct("i", "n", "tree_i", "trees").alias("place"),
        F.concat("proof", "rest").alias("proof"), "subroot", F.col("top").alias("root"),
    )


@F.arrow_udf(T.StringType())
def _folded(leaf: pa.Array, place: pa.Array, proof: pa.Array) -> pa.Array:
    found = []
    for node, at, rest in zip(leaf.to_pylist(), place.to_pylist(), proof.to_pylist()):
        node, rest = fold(node, at["i"], at["n"], rest)
        found.append(fold(node, at["tree_i"], at["trees"], rest)[0])
    return pa.array(found, pa.string())


def folded_root(leaf: Column | str, place: Column | str = "place", proof: Column | str = "proof") -> Column:
    """The root that a leaf leads to by its proof. It is the dataset's if, and only if, the leaf is as it was."""
    return _folded(leaf, place, proof)
