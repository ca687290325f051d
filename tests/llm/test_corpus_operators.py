"""Operators that compare documents, against brute force on small and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from scamsieve.llm import embeddings, fingerprints, mixing, simhash, substrings

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_docs(n=60):
    """Invented words, with shared passages, copies, a null, an empty and a blank text."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcde", k=4))
    passages = [" ".join(word() for _ in range(20)) for _ in range(4)]
    rows = [
        (i * 3, " ".join([*(word() for _ in range(draw.randrange(30))), draw.choice(passages), *(word() for _ in range(draw.randrange(9)))]),
         "en", draw.choice(["a", "b", "", None]), 0)
        for i in range(n)
    ]
    return [*rows, (500, rows[3][1], "en", "a", 0), (501, None, None, None, 0), (502, "", "en", "a", 0), (503, " \t\n", "en", "b", 0)]


def test_substrings(spark):
    rows = made_up_docs()
    got = {r["doc_id"]: r for r in substrings.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    first = {}
    texts = sorted((r[0], (r[1] or "").split()) for r in rows)
    for i, words in texts:
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert got[i]["kept"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert substrings.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_covering_masks_miss_any_three_bits():
    masks = simhash.covering_masks(3)
    draw = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in draw.sample(range(64), 3))
        assert any(not mask & bits for mask in masks)


def test_simhash_groups(spark):
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << k for k in draw.sample(range(64), n)) for b in base for n in (0, 2, 3, 5)} | {0, 1 << 63})
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    links = {tuple(sorted(r)) for r in simhash.near_links(spark.createDataFrame(rows, "id long, bits long")).collect()}
    near = {(i, j) for i, a in enumerate(values) for j, b in enumerate(values) if i < j and (a ^ b).bit_count() <= 3}
    assert links <= near and groups(links, len(values)) == groups(near, len(values))


def groups(links, n):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_simhash_fingerprint_and_copies(spark):
    rows = made_up_docs()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[500]["component_id"] <= rows[3][0] and got[501]["bits"] == 0
    assert {got[i]["component_id"] for i in (501, 502, 503)} == {501}
    words = rows[0][1].lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(len(words) - 2)]
    assert got[0]["bits"] % (1 << 64) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_embeddings(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:12] + 0.08 * draw.standard_normal((12, 16)), centres[:3], np.repeat(centres[5:6], 30, 0) + 0.1 * draw.standard_normal((30, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16)]
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true = near.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(900, 904))


def test_links_beyond_the_core_are_counted(spark):
    # A fan of vectors: neighbours are near, both ends are not.
    angles = np.linspace(0, 1.2, 25)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows = [(0, i, v.tobytes(), 1) for i, v in enumerate(vectors)]
    got = {r["id"]: r["n_links"] for r in embeddings.count_links(spark.createDataFrame(rows, "component long, id long, vector binary, n long")).collect()}
    assert got == dict(enumerate(((vectors @ vectors.T >= 0.9).sum(axis=1) - 1).tolist()))


def links_and_near_pairs(vectors, spark, **how):
    """The links found, and all near pairs by brute force."""
    rows = [(i, v.tobytes()) for i, v in enumerate(vectors)]
    links = {tuple(sorted(r)) for r in embeddings.near_links(spark.createDataFrame(rows, "id long, vector binary"), **how).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = set(zip(*(x.tolist() for x in np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)))))
    return links, near


@pytest.mark.parametrize("size", [64, 384, 768])
def test_near_vectors_of_any_length_are_found(spark, size):
    draw = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(draw.standard_normal((400, size)))
    across = draw.standard_normal((400, size))
    across = unit(across - (across * a).sum(axis=1, keepdims=True) * a)
    links, near = links_and_near_pairs(np.concatenate([a, 0.901 * a + np.sqrt(1 - 0.901**2) * across]), spark)
    assert len(near) == 400 and links <= near and len(links) >= 0.9 * len(near)


def test_a_crowd_in_one_filter_is_linked_in_blocks(spark):
    draw = np.random.default_rng(7)
    centres = draw.standard_normal((2, 32))
    crowd = np.repeat(centres, [1500, 500], 0) + 0.28 * draw.standard_normal((2000, 32))
    vectors = np.concatenate([crowd, draw.standard_normal((200, 32))])
    plain, near = links_and_near_pairs(vectors, spark, crowd=len(vectors))
    dealt, _ = links_and_near_pairs(vectors, spark, crowd=400)
    assert dealt <= near and dealt != plain and groups_of(dealt, len(vectors)) == groups_of(plain, len(vectors))


def groups_of(links, n):
    label = list(range(n))

    def first(i):
        while label[i] != i:
            label[i] = i = label[label[i]]
        return i

    for a, b in links:
        a, b = sorted((first(a), first(b)))
        label[b] = a
    return [first(i) for i in range(n)]


def test_mix(spark):
    rows = made_up_docs(160)
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    sizes = {r[0]: len((r[1] or "").split()) for r in rows}
    by_source: dict = {}
    for r in got:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    for own in by_source.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    assert abs(sum(own[0]["target"] for own in by_source.values()) - 1.5 * sum(sizes.values())) < 1e-6
    assert mixing.mix(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints(spark):
    texts = [row[1] for row in made_up_docs()]
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(texts, [*texts[1:], texts[0]]))]
    pairs.append((len(pairs), "abc" * 40, "abc" * 50))  # all windows the same
    pairs += [(len(pairs), texts[0], texts[0][:50] + "#" + texts[0][51:]), (len(pairs) + 1, None, "")]
    rows = spark.createDataFrame(pairs, "id long, a string, b string")
    got = {r["id"]: r["found"] for r in rows.select("id", fingerprints.compare(F.col("a"), F.col("b"), F.col("a")).alias("found")).collect()}
    assert len(got) == len(pairs)
    for i, a, b in pairs:
        a, b = a or "", b or ""
        other, itself = got[i]["others"]
        same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert (other["common_prefix"], itself["common_prefix"], itself["likeness"]) == (same, len(a), 1.0)
        assert (got[i]["fingerprint"] == other["fingerprint"]) == (a == b) == (other["likeness"] == 1.0)
    windows = lambda text: {text[k : k + fingerprints.WINDOW] for k in range(len(text) - fingerprints.WINDOW + 1)}
    a, b = map(windows, pairs[-2][1:])
    assert abs(got[len(pairs) - 2]["others"][0]["likeness"] - len(a & b) / len(a | b)) < 0.2


def test_one_span_hashes_like_many():
    hashes = fingerprints.PrefixHashes("one made-up text, and one made-up text 🙂")
    for length in range(1, hashes.size + 1):
        many = hashes.spans(0, hashes.size - length + 1, length).tolist()
        assert many == [hashes.span(start, length) for start in range(len(many))]
    assert hashes.span(0, 16) == hashes.span(22, 16)


def test_short_texts_are_like_their_edited_copies():
    text, other = "abcdefghijklmnopqrstuvwxyz0123456789ABCD", "#" * 40
    of = lambda x: fingerprints.fingerprint(fingerprints.PrefixHashes(x))
    for n in range(1, len(text) + 1):
        own, kept = text[:n], n - n // 3
        assert 0 < fingerprints.likeness(of(own), of(own[:kept] + other[: n - kept])), n
        assert 0 < fingerprints.likeness(of(own), of(own[:kept])), n
        assert fingerprints.likeness(of(own), of(other[:n])) == 0, n


def test_pipeline_stages_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == corpus_pipeline.COLUMNS, name
    result = corpus_pipeline.run(spark, sf0001)
    assert result.count() > 0 and result.where("not exact").count() == 0
