"""Reading the document tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scamsieve.session import run_dir, send_package
from scamsieve.sources.tables import table_path, write_table


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``NAME.parquet`` tables."""
    send_package(spark)
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder that all executors share, and read back.

    Later steps start from the written table, so that a lost executor costs only the
    step at hand, and steps that use the result more than once compute it once.
    """
    return write_table(df, run_dir(df.sparkSession, "llm", purpose))
