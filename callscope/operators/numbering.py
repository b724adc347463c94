"""Numbering the rows of a sorted table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.sinks import stage

# Bits that count the rows of one partition in monotonically_increasing_id.
_ROW_BITS = 33


def number_rows(df: DataFrame, *order: str, name: str = "at") -> DataFrame:
    """``df`` with its rows numbered from 0 in the given order, NULLs first.

    The rows are dealt to sorted ranges and written to the shared folder;
    what is then added to a row's place in its range is a sum over the ranges
    before it.  There are as many ranges as shuffle partitions.
    """
    placed = stage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(name, F.monotonically_increasing_id()),
                   "numbered")
    part = F.shiftright(name, _ROW_BITS)
    before = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    ranges = placed.groupBy(part.alias("_range")).count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0))
        .alias("_before"))
    return placed.join(F.broadcast(ranges), part == F.col("_range")).select(
        *df.columns, (F.col("_before") + F.col(name).bitwiseAND(
            F.lit((1 << _ROW_BITS) - 1))).alias(name))
