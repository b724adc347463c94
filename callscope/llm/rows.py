"""Running Python over the texts of a DataFrame in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from callscope.llm.words import BATCH_CHARS, slices
from callscope.sources.sinks import stage
from callscope.sources.tables import read_table, table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "documents"))


def map_texts(df: DataFrame, schema: str, work: Callable[..., tuple],
              chars: int = BATCH_CHARS) -> DataFrame:
    """Apply ``work`` to the columns of ``df``, the last of which is a text.

    ``work`` gets one list per column, holding rows with about ``chars``
    characters of text (a longer text comes alone), and returns one sequence
    per column of ``schema``; it may return any number of rows.
    """
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for part in slices(columns[-1], chars):
                out = work(*(c[part] for c in columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type)
                     for values, field in zip(out, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def stage_lean(df: DataFrame, purpose: str) -> DataFrame:
    """As ``stage``, but what Spark shuffled for ``df`` leaves the disks as soon
    as the result is written, not when the driver next collects garbage."""
    conf, name = df.sparkSession.conf, \
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return stage(df, purpose)
    finally:
        conf.set(name, before)
