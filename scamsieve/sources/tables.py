"""Reading tables with a declared schema and a clear error for missing columns."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scamsieve.sources import schemas


class SourceUnavailable(Exception):
    """A table is missing, unreadable or lacks a required column."""


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``NAME.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read ``path`` and return exactly the declared columns, cast to their types.

    Self-describing formats are checked against the file's own schema first, so
    a missing column raises :class:`SourceUnavailable` instead of silently reading
    nulls, unless it is ``optional``. Text formats are read with the declared schema directly.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    try:
        if fmt in ("csv", "json", "text"):
            df = reader.schema(schema).load(path)
        else:
            file_schema = _file_schema(spark, reader, path)
            df = reader.schema(file_schema).load(path)
        present = {f.name.lower(): f.name for f in df.schema.fields}
    except (PySparkException, Py4JJavaError) as exc:
        raise SourceUnavailable(f"cannot read {path}: {_first_line(exc)}") from exc
    missing = [f.name for f in schema.fields if f.name.lower() not in present and f.name not in optional]
    if missing:
        raise SourceUnavailable(f"{path} lacks required column(s): {', '.join(missing)}")
    return df.select(
        [
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


# Schemas of single self-describing files already inferred in this process, keyed by
# path, size and modification time, so reading the same file again skips Spark's
# schema-inference job. Folders are inferred each time (one footer read per load).
_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}


def _file_schema(spark: SparkSession, reader, path: str) -> T.StructType:
    from scamsieve import paths

    version = paths.file_version(spark, path)
    if version is None:
        return reader.load(path).schema
    key = (path, *version)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = reader.load(path).schema
    return _SCHEMAS[key]


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    The table is read back with the schema it was written with, so reading it
    needs no schema-inference job.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    schema = df.schema
    if partition_by:
        fields = [f for f in schema.fields if f.name not in partition_by]
        fields += [schema[c] for c in partition_by]
        schema = T.StructType(fields)
    return df.sparkSession.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from a folder of parquet tables."""
    return read_declared(spark, table_path(folder, name), schemas.BY_TABLE[name])


def _first_line(exc: Exception) -> str:
    text = str(exc).strip()
    return text.splitlines()[0] if text else type(exc).__name__
