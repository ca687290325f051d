"""Hosts of links in scam messages, and the true labels that reviews give."""

from __future__ import annotations

import datetime as dt

from scamsieve.functions import text as TX

T0 = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def test_link_hosts(spark):
    # Made-up texts for the test.
    texts = {
        "see HTTP://Www.Example.test./a and https://www.example.test?x": ["www.example.test"],
        "http://user@bank.test@evil.test:80/x": ["evil.test"],
        "http://http://inner.test": ["http", "inner.test"],
        "http:// nothing, https://?x, ftp://a.test": [],
        "https://b\u00fccher.test\u3000next http://a.test\\\\@b.test": ["b\u00fccher.test", "a.test"],
        "": [],
        None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r["text"]: r["hosts"] for r in df.select("text", TX.link_hosts("text").alias("hosts")).collect()} == texts
