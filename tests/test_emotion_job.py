"""The segment-emotion job end to end on WAV files written by the test.

The recordings, segments and model below are made up for the test: each
call is a 16 kHz stereo square pulse, and the stub classifier's logits
depend only on the chunk length, so every label is known in advance.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.operators import audio, wav
from callscope.plans import emotion_repair as er
from callscope.sources.recordings import listed_recordings

LABELS = ["angry", "calm", "upset", "fearful", "happy", "sad", "neutral",
          "surprised"]


class LengthModel:
    """Logit 1 + (n // 16000) % 5 at index n % 8, zero elsewhere."""

    def __call__(self, chunk, sample_rate):
        n = int(chunk.size)
        z = np.zeros(8)
        z[n % 8] = 1 + (n // 16000) % 5
        return z


def length_model():
    return LengthModel()


def broken_model():
    raise RuntimeError("model weights not found")


def _expected_label(n):
    return LABELS[n % 8]


def _write_call(folder, name, seconds, spans):
    pcm = np.zeros((16000 * seconds, 2), dtype=np.int16)
    for ch, a, b in spans:
        pcm[int(a * 16000):int(b * 16000), ch] = 1000
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(wav.pcm_bytes(pcm, 16000))


@pytest.fixture()
def calls(spark, tmp_path):
    audio_dir = tmp_path / "audio"
    audio_dir.mkdir()
    rows = []
    for i in range(7):
        name = f"call_{i}.wav"
        spans = [(0, 0.5, 2.0 + 0.1 * i), (1, 3.0, 5.5)]
        _write_call(str(audio_dir), name, 8, spans)
        rows += [(name, "LEFT", "hello", 0.5, 2.0 + 0.1 * i),
                 (name, "right", "fine", 3.0, 5.5),
                 (name, "RIGHT", "fine", 3.0, 5.5),        # repeated row
                 (name, "LEFT", "uh", 6.0, 6.3),           # too short
                 (name, "LEFT", "late", 7.5, 9.0)]         # past the end
    # A call whose file is not a WAV, and one with no file at all.
    with open(audio_dir / "broken.wav", "wb") as fh:
        fh.write(b"this is not audio")
    rows += [("broken.wav", "LEFT", "x", 0.0, 2.0),
             ("missing.wav", "LEFT", "y", 0.0, 2.0)]
    segments = spark.createDataFrame(
        rows, "audio_filename string, speaker string, text string, "
              "start double, end double").withColumn(
        "ingested_at", F.lit("2026-01-05 10:00:00").cast("timestamp_ntz"))
    listing = (spark.read.format("binaryFile").load(str(audio_dir))
               .drop("content"))
    return segments, listed_recordings(listing), tmp_path


def _shuffled_columns(df):
    """Column lists of the rows each Exchange in the physical plan moves."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [lines[i + 1] for i, line in enumerate(lines[:-1])
            if "Exchange hashpartitioning" in line
            or "Exchange RoundRobinPartitioning" in line
            or "Exchange SinglePartition" in line]


def test_bracketed_and_deleted_recordings(spark, tmp_path):
    """A name with pattern characters is read as it is; a file deleted after
    the listing is unreadable."""
    for name in ("call [1].wav", "call 1.wav", "gone.wav", "a b%20é.wav"):
        _write_call(str(tmp_path), name, 3, [(0, 0.5, 2.0)])
    found = (spark.read.format("binaryFile").load(str(tmp_path))
             .drop("content"))
    listing = spark.createDataFrame(found.collect(), found.schema)
    os.remove(tmp_path / "gone.wav")
    names = spark.createDataFrame(
        [("call [1].wav",), ("gone.wav",), ("a b%20é.wav",), ("other.wav",)],
        "audio_filename string")
    files = {r.audio_filename: r for r in audio.decode_recordings(
        listed_recordings(listing)(names), "audio_filename").collect()}
    assert set(files) == {"call [1].wav", "gone.wav", "a b%20é.wav"}
    assert files["gone.wav"].error.startswith("FileNotFoundError")
    for name in ("call [1].wav", "a b%20é.wav"):
        assert (files[name].frames, files[name].nonzero_samples) == (
            48000, 24000)


def test_repair_drops_repeats_and_scores_what_is_missing(spark, tmp_path):
    _write_call(str(tmp_path), "a.wav", 8, [(0, 0, 8), (1, 0, 8)])
    listing = spark.read.format("binaryFile").load(
        str(tmp_path / "a.wav")).drop("content")
    segments = spark.createDataFrame(
        [("a.wav", "LEFT", "known", 0.0, 2.0), ("a.wav", None, None, 2.0, 4.0),
         ("a.wav", None, None, 2.0, 4.0), ("a.wav", "LEFT", "short", 4.0, 4.5),
         ("a.wav", "LEFT", "outside", 7.0, 9.0), ("b.wav", "LEFT", "", 0., 2.)],
        "audio_filename string, speaker string, text string, start double, "
        "end double")
    target = str(tmp_path / "emotions")
    spark.createDataFrame(
        [("a.wav", "LEFT", "known", 0.0, 2.0, "sad", 0.5, "2026-01-01"),
         ("a.wav", "LEFT", "known", 0.0, 2.0, "happy", 0.4, "2026-01-02"),
         ("a.wav", "LEFT", "known", 0.0, 2.0, "calm", 0.4, "2026-01-02"),
         ("a.wav", "LEFT", "gone", 1.0, 2.0, "sad", 0.5, "2026-01-01")],
        "audio_filename string, speaker string, text string, start float, "
        "end float, emotion_label string, confidence float, "
        "processing_timestamp string").write.parquet(target)

    def repair():
        return er.repair_emotions(
            spark, segments, target, listed_recordings(listing),
            length_model)

    first = repair()
    rows = {(r.text, r.emotion_label, round(r.confidence, 2))
            for r in first.rows.collect()}
    assert rows == {("known", "calm", 0.4), ("gone", "sad", 0.5),
                    (None, _expected_label(32000), 0.51),
                    ("short", "neutral", 0.0)}
    assert [tuple(r) for r in first.report.collect()] == [("a.wav", 2, 2)]
    assert spark.read.parquet(first.old_contents).count() == 4
    again = repair()
    assert again.report.isEmpty() and again.rows.count() == 4
