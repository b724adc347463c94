"""Stored tables of cleaned segments, for jobs that should not check again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import segments as seg
from callscope.sources import sinks


def _replace(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the whole contents of a table, and read it back.  A stop
    leaves the old contents or the new ones."""
    spark = df.sparkSession
    if sinks.table_exists(spark, target):
        sinks.swap(df, target, df.schema)
    else:
        sinks.append(df, target, df.schema)
    return sinks.read_target(spark, target, df.schema)


def store_segments(raw: DataFrame, clean: str,
                   quarantine: str) -> tuple[DataFrame, DataFrame]:
    """Write segments with usable times to the table ``clean`` and all others,
    with the reason as their status, to ``quarantine``.

    Every row of ``raw`` goes to exactly one of them, repeats included.  Both
    tables are replaced, and returned as stored.
    """
    rows = seg.normalize_segments(raw)
    usable = F.col("status") == "ok"
    return (_replace(rows.where(usable), clean),
            _replace(rows.where(~usable), quarantine))


def store_distinct_segments(segments: DataFrame, target: str) -> DataFrame:
    """Replace the table ``target`` by one row per segment, as first delivered,
    and return it as stored."""
    return _replace(seg.dedup_segments(segments), target)
