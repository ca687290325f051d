"""The Merkle manifest, against a plain tree over lists."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scamsieve.llm import merkle
from scamsieve.llm.merkle import digest

ROWS = "doc_id long, lang string, text string, leaf string, tree string, place int"


def plain_tree(nodes):
    """Root and, for each leaf, its siblings from the bottom up."""
    proofs, under = [""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k in range(0, len(nodes) - 1, 2):
            for a, b in ((k, k + 1), (k + 1, k)):
                for leaf in under[a]:
                    proofs[leaf] += nodes[b]
        nodes = [digest(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
        under = [sum(under[k : k + 2], []) for k in range(0, len(under), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 7, 31, 33, 64])
def test_a_log_holds_each_node_at_its_place(n):
    leaves = [digest(str(k)) for k in range(n)]
    log = merkle.append_all(leaves, merkle.levels(n))
    root, proofs = plain_tree(leaves)
    assert log[-64:] == root and all(log[64 * merkle.place(k, 0) :][:64] == leaf for k, leaf in enumerate(leaves))
    assert all(merkle.fold(leaf, k, n, proofs[k]) == (root, "") for k, leaf in enumerate(leaves))


def test_proofs(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK", 4)  # small segments, so that there are several storeys of them
    draw = random.Random(4)
    rows = [(i, lang, "x" * draw.randrange(9)) for lang, n in (("en", 70), (None, 9), ("", 1), ("é", 17)) for i in range(n)]
    rows += [rows[3], rows[3], (5, "en", None), (None, "en", None)]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, "made up", "made up", 0) for r in rows], ROWS)
    docs = docs.select("*", merkle.leaf_digest("doc_id", "lang", "text").alias("own"), merkle.leaf_digest("doc_id", "lang", F.lit("wrong")).alias("other"))
    got = merkle.with_proofs(docs, "lang", "doc_id", "own", ["doc_id", "lang", "other"])
    got = got.select("*", merkle.folded_root("leaf").alias("back"), merkle.folded_root("other").alias("wrong")).collect()

    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = {}
    for i, lang, text in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, digest(value(i), value(lang), value(text))))
    order = [None, "", "en", "é"]
    roots = {lang: plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in order}
    root, tops = plain_tree([roots[lang][0] for lang in order])
    want = [
        (lang, leaf, proof + top, roots[lang][0], root)
        for lang, top in zip(order, tops)
        for (*_, leaf), proof in zip(sorted(trees[lang]), roots[lang][1])
    ]
    key = lambda row: [str(x) for x in row]
    assert sorted(((r["lang"], r["leaf"], r["proof"], r["subroot"], r["root"]) for r in got), key=key) == sorted(want, key=key)
    assert all(r["back"] == root != r["wrong"] for r in got)


def test_an_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], ROWS)
    assert merkle.with_proofs(docs, "lang", "doc_id", "leaf", ["doc_id"]).count() == 0
