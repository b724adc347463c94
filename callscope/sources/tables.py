"""Reading the call tables, by catalog name or by Parquet path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from callscope import schemas

TABLES = {
    "call_segments": schemas.SEGMENTS,
    "call_metadata": schemas.METADATA,
    "recording_files": schemas.LISTING,
    "emotion_results": schemas.EMOTIONS,
    "call_insights": None,
}


def is_path(source: str) -> bool:
    return "/" in source or source.endswith(".parquet")


def read_table(spark: SparkSession, source: str,
               schema: T.StructType | None = None) -> DataFrame:
    """A table by three-part catalog name, or a Parquet file or folder.

    With a schema, Parquet is read under it (missing columns read NULL) so
    that type drift in the files does not reach the operators.
    """
    if not is_path(source):
        return spark.table(source)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the call tables stored as ``<folder>/<name>.parquet``."""
    return read_table(spark, table_path(folder, name), TABLES.get(name))


def source_columns(spark: SparkSession, source: str) -> list[str]:
    """Column names a source actually has (Parquet footers only)."""
    if is_path(source):
        return spark.read.parquet(source).columns
    return spark.table(source).columns


def read_segments(spark: SparkSession, source: str) -> DataFrame:
    """Segments under the declared schema, keeping only columns that exist,
    so that an absent speaker or text column can take its default."""
    present = set(source_columns(spark, source))
    fields = [f for f in schemas.SEGMENTS.fields if f.name in present]
    df = read_table(spark, source, T.StructType(fields) if is_path(source)
                    else None)
    return df.select(*[f.name for f in fields])
