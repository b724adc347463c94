"""Property checks: interval and transcript reports equal their SQL on
generated segment tables with overlaps, NaN and negative times, NULL and
oddly cased speakers, and repeated rows, whatever the row order and file
split.  The rows are generated for the test."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from callscope import jobs
from callscope.operators import intervals as iv
from callscope.operators import transcripts as tr
from tests.conftest import assert_same_rows

TIMES = st.one_of(st.floats(-5, 200, allow_nan=False),
                  st.sampled_from([float("nan"), float("inf"), 0.0, 30.0,
                                   60.0]))
ROW = st.tuples(st.sampled_from(["a.wav", "b.wav", None]),
                st.sampled_from(["LEFT", "RIGHT", " left ", "Right", None,
                                 "OTHER"]),
                st.sampled_from(["hi", "", "two\nlines", None]),
                TIMES, TIMES)


def _write(folder, rows, files):
    os.makedirs(folder)
    base = dt.datetime(2026, 1, 1)
    table = pa.table({
        "audio_filename": pa.array([r[0] for r in rows], pa.string()),
        "speaker": pa.array([r[1] for r in rows], pa.string()),
        "text": pa.array([r[2] for r in rows], pa.string()),
        "start": pa.array([r[3] for r in rows], pa.float64()),
        "end": pa.array([r[4] for r in rows], pa.float64()),
        "ingested_at": pa.array([base + dt.timedelta(minutes=i)
                                 for i in range(len(rows))],
                                pa.timestamp("us")),
    })
    out = os.path.join(folder, "call_segments.parquet")
    os.makedirs(out)
    step = max(1, -(-len(rows) // files))
    for i in range(0, max(len(rows), 1), step):
        pq.write_table(table.slice(i, step), os.path.join(out, f"{i}.parquet"))


CASES = [(jobs.talk_time_by_speaker, iv.TALK_TIME_BY_SPEAKER_SQL),
         (jobs.longest_silence, iv.LONGEST_SILENCE_SQL),
         (jobs.crosstalk_overlaps, iv.CROSSTALK_OVERLAPS_SQL),
         (jobs.build_transcripts, tr.BUILD_TRANSCRIPTS_SQL)]


@settings(max_examples=12, deadline=None, database=None,
          phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=25),
       files=st.integers(1, 4), data=st.data())
def test_reports_equal_sql(spark, tmp_path, rows, files, data):
    # Repeat some rows and shuffle the order before splitting into files.
    rows = rows + data.draw(st.lists(st.sampled_from(rows), max_size=5))
    rows = data.draw(st.permutations(rows))
    folder = str(tmp_path / uuid.uuid4().hex)
    _write(folder, rows, files)
    for job, sql in CASES:
        assert_same_rows(job(spark, folder), folder, sql)
