"""CSV copy of the corpus that round-trips quotes, commas and line breaks.

Spark's default CSV options corrupt texts with embedded quotes and newlines and
trim outer spaces. The writer quotes every value and doubles embedded quotes;
the reader parses multi-line records with the declared schema and never turns
text such as ``#N/A N/A`` or ``NULL`` into null. Multi-line CSV files cannot be
split across tasks, which is why Parquet is the corpus's primary format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scamsieve.sources import schemas

# Options for both directions; an empty string and null are told apart by
# quoting every written value and by an unlikely null marker.
_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
WRITE_OPTIONS = {
    **_COMMON,
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}
READ_OPTIONS = {
    **_COMMON,
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
}


def write_corpus_csv(corpus: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the text, label and category columns as CSV with a header row."""
    (
        corpus.select([f.name for f in schemas.CORPUS_CSV.fields])
        .write.mode(mode)
        .options(**WRITE_OPTIONS)
        .csv(path)
    )


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV corpus copy back with the declared three-column schema."""
    return spark.read.schema(schemas.CORPUS_CSV).options(**READ_OPTIONS).csv(path)
