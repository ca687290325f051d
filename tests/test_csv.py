"""The corpus CSV copy round-trips awkward texts exactly."""

from __future__ import annotations

from scamsieve.sources.csv import read_corpus_csv, write_corpus_csv

# Made-up texts for the test, chosen to break naive CSV handling.
AWKWARD = [
    'she said "hi", then left',
    "line one\nline two",
    "windows\r\nline",
    "lone\rcarriage",
    "back\\slash \\n literal",
    "  outer spaces  ",
    "tab\tinside",
    "#N/A N/A",
    "NULL",
    "nan",
    "",
    "ünïcödé ✓ 😀",
    '"',
    ",",
]


def test_round_trip(spark, scratch):
    rows = [(t, i % 2, "sms") for i, t in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "text string, label int, category string")
    write_corpus_csv(df, f"{scratch}/c")
    back = read_corpus_csv(spark, f"{scratch}/c").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)
