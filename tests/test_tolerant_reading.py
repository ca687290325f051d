"""Bad, empty and split tables: ingest reports them, streams read them."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from scamsieve.plans import corpus_queries, prepare, stream_queries


@pytest.fixture()
def folder(sf0001, scratch) -> Path:
    """A folder of the small tables that a test may change."""
    out = Path(scratch) / "tables"
    out.mkdir()
    for table in Path(sf0001).glob("*.parquet"):
        if table.is_file():
            shutil.copyfile(table, out / table.name)  # without the mode, which may forbid writing
    return out


def test_every_source_gets_a_status_row(spark, folder):
    (folder / "sms_raw.parquet").write_bytes(b"made up for the test: not a table")
    urls = spark.read.parquet(str(folder / "url_raw.parquet"))
    urls.limit(0).write.parquet(str(folder / "empty"))
    emails = spark.read.parquet(str(folder / "email_raw.parquet"))
    emails.drop("row_id").write.parquet(str(folder / "no_id"))
    n_emails = emails.count()
    for name, new in (("url_raw", "empty"), ("email_raw", "no_id")):
        (folder / f"{name}.parquet").unlink()
        (folder / new).rename(folder / f"{name}.parquet")
    status = {r["source"]: r for r in corpus_queries.ingest_source_status(spark, str(folder)).collect()}
    assert set(status) == {"sms", "email", "url", "seed"}
    assert status["sms"]["status"] == "skipped" and status["sms"]["error"] and status["sms"]["rows_read"] is None
    assert (status["url"]["status"], status["url"]["rows_read"], status["url"]["rows_kept"]) == ("ok", 0, 0)
    assert (status["email"]["status"], status["email"]["rows_read"]) == ("ok", n_emails)
    result = prepare.prepare(spark, prepare.default_sources(str(folder)), str(folder / "seed_examples.parquet"), str(folder / "corpus"))
    assert result.corpus.count() > 0


@pytest.mark.parametrize("query", [
    stream_queries.stream_score_inbound, stream_queries.stream_verdict_report, stream_queries.stream_channel_verdict_counts,
])
def test_streams_read_a_folder_of_part_files(spark, sf0001, folder, query):
    table = folder / "inbound_messages.parquet"
    rows = spark.read.parquet(str(table))
    rows.repartition(3).write.parquet(str(folder / "parts"))
    table.unlink()
    (folder / "parts").rename(table)
    whole, parts = query(spark, sf0001), query(spark, str(folder))
    assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))
