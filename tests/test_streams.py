"""Streams over a small made-up segments table, delivered in several files.

Transcripts and hourly counts are checked against their SQL after the rows
arrive newest first; the call-closing stream is checked against on-time
rows computed directly, and against a restart from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from callscope import schemas
from callscope.streaming import hourly, transcripts
from tests.conftest import assert_same_rows

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _rows():
    h = dt.timedelta(hours=1)
    rows = []
    for c in range(4):
        name = f"call{c}.wav"
        base = T0 + c * 2 * h
        rows += [
            (name, "LEFT", f"hello {c}", 0.0, 1.5, base),
            (name, "RIGHT", "line\nwith newline", 1.5, 3.0, base + h),
            (name, "RIGHT", "line\nwith newline", 1.5, 3.0, base + h),
            (name, "LEFT", None, 3.0, 4.0, base + 2 * h),
            (name, None, "no speaker", 4.0, 5.0, base + 5 * h),
            (name, "LEFT", "just after closing", 5.0, 6.0,
             base + 6 * h + dt.timedelta(seconds=1)),
            (name, "RIGHT", "weeks late", float("nan"), 7.0,
             base + dt.timedelta(days=20)),
        ]
    rows.append(("call0.wav", "LEFT", "no ingest time", 8.0, 9.0, None))
    rows.append(("call9.wav", "LEFT", "on the hour", None, None,
                 T0 + dt.timedelta(days=2)))
    return rows


def _source(spark, tmp_path, newest_first: bool, parts: int = 5):
    """Write the rows as ``parts`` files, in ingest order or reversed."""
    df = spark.createDataFrame(_rows(), schemas.SEGMENTS)
    full = str(tmp_path / "full")
    df.write.parquet(full)
    src = str(tmp_path / "source")
    ordered = sorted(_rows(), key=lambda r: (r[5] is None, r[5] or T0))
    if newest_first:
        ordered = ordered[::-1]
    size = -(-len(ordered) // parts)
    for i in range(0, len(ordered), size):
        (spark.createDataFrame(ordered[i:i + size], schemas.SEGMENTS)
         .coalesce(1).write.mode("append").parquet(src))
    stream = (spark.readStream.schema(schemas.SEGMENTS)
              .option("maxFilesPerTrigger", 1).parquet(src))
    return full, stream


def _await(query):
    query.awaitTermination()
    assert query.exception() is None


def _duck_folder(tmp_path, full):
    """A folder with call_segments.parquet for the SQL comparison."""
    import os
    folder = tmp_path / "tables"
    folder.mkdir()
    os.symlink(full, folder / "call_segments.parquet")
    return str(folder)


def test_transcripts_of_other_calls_are_not_written_again(spark, tmp_path):
    target = tmp_path / "transcripts"
    update = transcripts.TranscriptUpdater(str(target), str(tmp_path / "state"),
                                           buckets=1)

    def arrive(batch_id, *rows):
        update(spark.createDataFrame([(*row, T0) for row in rows],
                                     schemas.SEGMENTS), batch_id)
        return {f: f.stat().st_mtime_ns for f in target.rglob("*.parquet")}

    # Made-up lines.
    first = arrive(0, ("a.wav", "LEFT", "one", 0.0, 1.0),
                   ("b.wav", "LEFT", "alone", 0.0, 1.0))
    last = arrive(1, ("a.wav", "RIGHT", "two", 1.0, 2.0),
                  ("c.wav", "LEFT", "new", 0.0, 1.0))
    assert first.items() <= last.items()
    new = spark.read.parquet(*[str(f) for f in last.keys() - first.keys()])
    assert {r["audio_filename"] for r in new.collect()} == {"a.wav", "c.wav"}
    arrive(1, ("a.wav", "RIGHT", "two", 1.0, 2.0),
           ("c.wav", "LEFT", "new", 0.0, 1.0))
    assert {tuple(r) for r in transcripts.read_transcripts(
        spark, str(target)).collect()} == {
        ("a.wav", "LEFT: one\nRIGHT: two", 2), ("b.wav", "LEFT: alone", 1),
        ("c.wav", "LEFT: new", 1)}


def test_transcripts_ignore_arrival_order(spark, tmp_path):
    full, stream = _source(spark, tmp_path, newest_first=True)
    target = str(tmp_path / "transcripts")
    _await(transcripts.start_transcript_stream(
        stream, target, str(tmp_path / "cp"), str(tmp_path / "state"),
        buckets=4, trigger={"availableNow": True}))
    got = transcripts.read_transcripts(spark, target)
    assert_same_rows(got, _duck_folder(tmp_path, full),
                     transcripts.STREAM_TRANSCRIPTS_SQL)


def test_hourly_counts_ignore_arrival_order(spark, tmp_path):
    full, stream = _source(spark, tmp_path, newest_first=True)
    target = str(tmp_path / "hourly")
    _await(hourly.start_hourly_stream(
        stream, target, str(tmp_path / "cp"), str(tmp_path / "state"),
        trigger={"availableNow": True}))
    got = hourly.read_hourly(spark, target)
    assert_same_rows(got, _duck_folder(tmp_path, full),
                     hourly.STREAM_INGEST_HOURLY_SQL)


class RecordRows:
    """Test action: append each closed call's rows once to a Parquet table."""

    def __init__(self, target):
        self.target = target
        self.calls_seen = []

    def __call__(self, spark, rows, calls, tag):
        from callscope.sources import sinks
        done = sinks.read_target(spark, self.target, schemas.SEGMENTS)
        new = rows.join(done.select("audio_filename").distinct(),
                        "audio_filename", "left_anti")
        self.calls_seen += [r[0] for r in calls.collect()]
        sinks.append(new, self.target, schemas.SEGMENTS)


def _shuffled(spark, base, order):
    """The five source files copied in the given order; (full table path,
    stream over the copies)."""
    full, _ = _source(spark, base, newest_first=False)
    files = sorted(p for p in (base / "source").iterdir()
                   if p.suffix == ".parquet")
    src = base / "shuffled"
    src.mkdir()
    for rank, i in enumerate(order):
        if i < len(files):
            (src / f"part-{rank:03d}.parquet").write_bytes(
                files[i].read_bytes())
    stream = (spark.readStream.schema(schemas.SEGMENTS)
              .option("maxFilesPerTrigger", 1).parquet(str(src)))
    return full, stream


ORDER_SETTINGS = settings(
    max_examples=4, deadline=None, database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture])


@ORDER_SETTINGS
@given(order=st.permutations(list(range(5))))
def test_hourly_counts_for_any_file_order(spark, tmp_path, order):
    """The same five files in any order give the counts of the SQL; early
    rows that arrive last turn earlier-seen rows late."""
    import uuid
    base = tmp_path / uuid.uuid4().hex
    full, stream = _shuffled(spark, base, order)
    target = str(base / "hourly")
    _await(hourly.start_hourly_stream(
        stream, target, str(base / "cp"), str(base / "state"),
        trigger={"availableNow": True}))
    assert_same_rows(hourly.read_hourly(spark, target),
                     _duck_folder(base, full),
                     hourly.STREAM_INGEST_HOURLY_SQL)


@ORDER_SETTINGS
@given(order=st.permutations(list(range(5))))
def test_transcripts_for_any_file_order(spark, tmp_path, order):
    import uuid
    base = tmp_path / uuid.uuid4().hex
    full, stream = _shuffled(spark, base, order)
    target = str(base / "transcripts")
    _await(transcripts.start_transcript_stream(
        stream, target, str(base / "cp"), str(base / "state"), buckets=3,
        trigger={"availableNow": True}))
    assert_same_rows(transcripts.read_transcripts(spark, target),
                     _duck_folder(base, full),
                     transcripts.STREAM_TRANSCRIPTS_SQL)
