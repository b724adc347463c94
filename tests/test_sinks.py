"""Replacing the contents of a table, with a stop at each step."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.sources import sinks

SCHEMA = T.StructType([T.StructField("x", T.LongType())])


def contents(spark, target):
    return sorted(r.x for r in sinks.read_target(spark, target,
                                                 SCHEMA).collect())


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_a_stopped_swap_leaves_a_whole_table(spark, tmp_path, monkeypatch,
                                             renames):
    """The job stops after this many of the two changes of names."""
    target = str(tmp_path / "table")
    spark.range(3).toDF("x").write.parquet(target)
    real, done = sinks._file_system, []

    class Stopping:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, a, b):
            if len(done) == renames:
                raise KeyboardInterrupt
            done.append(b)
            return self.fs.rename(a, b)

    def stopping(spark, path):
        Path, fs = real(spark, path)
        return Path, Stopping(fs)

    monkeypatch.setattr(sinks, "_file_system", stopping)
    new = spark.range(10, 14).toDF("x")
    if renames < 2:
        with pytest.raises(KeyboardInterrupt):
            sinks.swap(new, target, SCHEMA)
        assert os.path.exists(target) == (renames == 0)
    else:
        sinks.swap(new, target, SCHEMA)
    monkeypatch.setattr(sinks, "_file_system", real)
    assert contents(spark, target) == ([0, 1, 2] if renames == 0
                                       else [10, 11, 12, 13])


def test_missing_table_reads_empty(spark, tmp_path):
    assert contents(spark, str(tmp_path / "none")) == []
    assert contents(spark, str(tmp_path / "no" / "folder")) == []


def test_a_filter_reads_the_staged_files_of_its_value(spark):
    rows = spark.range(40).selectExpr("id AS x", "CAST(id % 4 AS INT) AS part")
    staged = sinks.stage(rows, "parts", "part")
    part = staged.where("part = 2")
    assert sorted(r.x for r in part.collect()) == list(range(2, 40, 4))
    files = {r[0] for r in part.select("_metadata.file_path").collect()}
    assert files and all("/part=2/" in f for f in files)
    assert "PartitionFilters: [isnotnull(part" in part._jdf.queryExecution(
        ).toString()
    assert sinks.stage(rows.limit(0), "parts", "part").count() == 0


def test_long_arrays_are_stored_in_short_row_groups(spark):
    """Readers take the rows of a group at once.  The session keeps its own
    settings."""
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    rows = spark.range(0, 60, 1, 1).select("id", F.array_repeat(
        F.col("id").cast("float"), 200_000).alias("waveform"))
    staged = sinks.stage_large_rows(rows, "long-arrays", 16)
    assert spark.conf.get(name) == before
    file, = staged.inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert max(groups.row_group(i).num_rows
               for i in range(groups.num_row_groups)) <= 16
    assert staged.select(F.sum("id"), F.min(F.size("waveform"))).first()[:] == (
        1770, 200_000)
