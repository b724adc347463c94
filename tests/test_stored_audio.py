"""Jobs over recordings kept in a table.  Audio and votes are made up for the
test."""

from __future__ import annotations

import numpy as np

from callscope.operators import wav
from callscope.plans import insights_job

SEGMENTS = ("audio_filename string, speaker string, text string, "
            "start double, end double")
VOTES = ("audio_filename string, channel int, start double, end double, "
         "listener string, emotion_label string")


def stereo(seconds=4.0, rate=16000):
    n = int(seconds * rate)
    left = (np.arange(n) % 1000).astype(np.int16)
    return np.stack([left, -left], axis=1)


def stored(spark, **files):
    return spark.createDataFrame(
        [(f"store://x/{name}.wav", data) for name, data in files.items()],
        "path string, content binary")


def channel_model():
    """'angry' (index 0) above a mean of zero, else 'calm' (index 1)."""
    def logits(chunk, rate):
        z = np.zeros(8)
        z[0 if chunk.mean() > 0 else 1] = 5
        return z
    return logits


def test_recorded_replies(spark):
    import hashlib
    segments = spark.createDataFrame(
        [("a", "L", "hi", 1.0, 2.0), ("a", "R", "yo", 0.0, 1.0),
         ("b", "L", "hi", 0.0, 1.0)], SEGMENTS)
    replies = spark.createDataFrame(
        [(hashlib.sha256(b"R: yo\nL: hi").hexdigest(),
          '{"call_topic": "greeting"}')], "prompt_hash string, reply string")
    metadata = spark.createDataFrame(
        [], "name string, timestamp timestamp_ntz, op_id string, "
            "duration_s double")
    run = insights_job.recorded_insights(
        segments, segments.select("audio_filename").distinct(), metadata,
        replies)
    row, = run.rows.collect()
    assert (row.file_name, row.call_topic) == ("a", "greeting")
    assert [(r.audio_filename, r.reason) for r in run.rejects.collect()] == [
        ("b", "no recorded reply")]
