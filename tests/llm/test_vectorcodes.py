"""Vector codes, against k-means over whole arrays."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scamsieve.llm import vectorcodes

ROWS = "vec_id long, embedding array<double>, label int, code string, error int"


def plain_codes(vectors, parts, size, rounds):
    """Entry and squared distance of each part of each vector, and the entries."""
    cuts = [c.tolist() for c in np.array_split(np.arange(vectors.shape[1]), parts)]
    codes, errors, books = [], [], []
    for cut in cuts:
        own = vectors[:, cut]
        entries = own[:size].copy()
        for last in range(rounds, -1, -1):
            distance = ((own[:, None] - entries[None]) ** 2).sum(axis=2)
            best = distance.argmin(axis=1)
            for e in range(len(entries)) if last else ():
                if (best == e).any():
                    entries[e] = own[best == e].sum(axis=0) // (best == e).sum()
        codes.append(best)
        errors.append(distance.min(axis=1))
        books.append(entries)
    return np.array(codes).T, np.array(errors).sum(axis=0), books


@pytest.mark.parametrize("length", [32, 37, 5])
def test_codes(spark, length):
    draw = np.random.default_rng(length)
    vectors = draw.standard_normal((300, length))
    vectors[100:200] = vectors[draw.integers(0, 9, 100)]  # copies
    vectors[:, 0] = np.round(vectors[:, 0])  # parts that begin alike
    labels = [None if i % 5 == 0 else i % 3 for i in range(300)]
    rows = [(i, v.tolist(), label, "made up", 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    broken = [None, [None] * length, [math.nan] * length, [math.inf] + [0.0] * (length - 1), [0.5] * (length + 1), []]
    rows += [(900 + i, v, 1, "made up", 0) for i, v in enumerate(broken)]
    got = {r["vec_id"]: r for r in vectorcodes.compress(spark.createDataFrame(rows, ROWS)).collect()}
    codes, errors, books = plain_codes(np.floor(vectors * 256).astype(int), 16, 64, 2)
    assert sorted(got) == list(range(300))
    for i, (code, error) in enumerate(zip(codes, errors.tolist())):
        assert (got[i]["code"], got[i]["error"]) == (bytes(code.tolist()).hex(), error)
        assert got[i]["label_error"] == sum(e for e, label in zip(errors.tolist(), labels) if label == labels[i])
    assert {r["codebooks_sha256"] for r in got.values()} == {vectorcodes.Codebooks(length, books).digest()}


def test_few_and_no_vectors(spark):
    assert vectorcodes.compress(spark.createDataFrame([], ROWS)).count() == 0
    rows = [(7, [1e300] * 16, 1, "", 0), (7, [1e300] * 16, 1, "", 0), (8, [-1e300] * 16, 1, "", 0)]
    got = sorted((r["vec_id"], r["error"]) for r in vectorcodes.compress(spark.createDataFrame(rows, ROWS)).collect())
    assert got == [(7, 0), (7, 0), (8, 0)]
    empty = vectorcodes.compress(spark.createDataFrame([(1, [], None, "", 0)], ROWS)).collect()
    assert [(r["code"], r["error"]) for r in empty] == [("00" * 16, 0)]
