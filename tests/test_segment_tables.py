"""Stored segment tables.  All rows are made up for the test."""

from __future__ import annotations

import pytest

from callscope.plans import segment_tables as tables

COLUMNS = ("audio_filename string, speaker string, text string, start double, "
           "end double, ingested_at timestamp_ntz")
NAN = float("nan")
ROWS = [("a", "LEFT", "x", 0.0, 1.0, None), ("a", "LEFT", "x", 0.0, 1.0, None),
        ("a", None, None, 2.0, 1.0, None), (None, "right", "", -1.0, 1.0, None),
        ("b", "LEFT", "y", None, 1.0, None), ("b", "LEFT", "y", NAN, 1.0, None)]


def test_each_row_goes_to_one_table(spark, tmp_path):
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    raw = spark.createDataFrame(ROWS, COLUMNS)
    for _ in range(2):  # the second run replaces the tables
        tables.store_segments(raw, clean, quarantine)
        assert [r.status for r in spark.read.parquet(clean).collect()] == [
            "ok", "ok"]
        assert sorted(r.status for r in spark.read.parquet(
            quarantine).collect()) == ["end_before_start", "negative_start",
                                       "non_finite_time", "null_time"]
    found = tables.store_segments(raw.limit(0), clean, quarantine)
    assert [t.count() for t in found] == [0, 0]


@pytest.mark.parametrize("again", [False, True])
def test_distinct_segments_are_stored_once(spark, tmp_path, again):
    raw = spark.createDataFrame(ROWS, COLUMNS)
    target = str(tmp_path / "distinct")
    if again:
        tables.store_distinct_segments(raw.limit(1), target)
    tables.store_distinct_segments(raw, target)
    assert spark.read.parquet(target).count() == 5
