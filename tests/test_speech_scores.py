"""Long segments scored in pieces, and the fit of the confidence.  Audio, model
and votes are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from callscope.functions.columns import EMOTION_LABELS
from callscope.operators import wav
from callscope.plans import calibration, long_speech

SEGMENTS = ("audio_filename string, speaker string, text string, "
            "start double, end double")
EMOTIONS = ("audio_filename string, speaker string, text string, start float, "
            "end float, emotion_label string, confidence float, "
            "processing_timestamp string")


def level_model():
    """Logits that depend on the chunk's length and its first sample."""
    def logits(chunk, rate):
        assert 0 < len(chunk) <= 120000 and np.abs(chunk).max() <= 1
        z = np.zeros(8)
        z[len(chunk) % 8] = 2.0
        z[1 if chunk[0] > 0 else 5] += 1.5
        return z
    return logits


def recording(seconds=70):
    """One stereo channel that changes its sign every 9 s and pauses once."""
    t = np.arange(seconds * 16000)
    left = np.where(t // 144000 % 2, -500, 500)
    left[30 * 16000:45 * 16000] = 0
    return np.stack([left, left * 0], axis=1).astype(np.int16)


def plain_score(samples, s, e):
    k = -(-(e - s) // 120000)
    found = []
    for i in range(k):
        piece = samples[s + i * (e - s) // k:s + (i + 1) * (e - s) // k]
        if piece.any():
            z = level_model()(piece / max(1, np.abs(piece).max()), 16000)
            p = np.exp(z / 1.5)
            found.append(p / p.sum())
    if not found:
        return k, "neutral", 0.0
    mean = np.mean(found, axis=0)
    return k, EMOTION_LABELS[int(mean.argmax())], round(float(mean.max()), 2)


def test_long_segments(spark, tmp_path):
    samples = recording()
    stored = spark.createDataFrame(
        [("x://a.wav", wav.pcm_bytes(samples, 16000)), ("x://b.wav", b"")],
        "path string, content binary")
    rows = [("a.wav", "LEFT", "x", 0.0, 20.0), ("a.wav", "LEFT", "x", 0.0, 20.0),
            ("a.wav", "left", "y", 0.5, 69.9), ("a.wav", "LEFT", None, 31., 44.),
            ("a.wav", None, "z", 0.0, 8.0), ("a.wav", "LEFT", "short", 0., 7.5),
            ("a.wav", "LEFT", "out", 60.0, 71.0), ("b.wav", "LEFT", "", 0., 9.),
            ("c.wav", "LEFT", "", 0.0, 9.0), ("a.wav", "LEFT", "", None, 9.0)]
    table = [("a.wav", "LEFT", "x", 0.0, 20.0, "neutral", 0.0, "t"),
             ("a.wav", "left", "y", 0.5, 69.9, "sad", 0.9, "t"),
             ("d.wav", "LEFT", "x", 0.0, 20.0, "neutral", 0.0, "t")]
    target = str(tmp_path / "emotions")
    spark.createDataFrame(table, EMOTIONS).write.parquet(target)
    run = long_speech.fill_unscored(spark.createDataFrame(rows, SEGMENTS),
                                    stored, target, level_model)
    found = run.rows.collect()
    assert len(found) == 5
    for r in found:
        channel = 0 if (r.speaker or "").upper() == "LEFT" else 1
        k, label, confidence = plain_score(samples[:, channel].astype(float), int(
            r.start * 16000), int(r.end * 16000))
        assert (r.pieces, r.emotion_label) == (k, label)
        assert r.confidence == pytest.approx(confidence, abs=0.011)
    assert {(r.audio_filename, r.reason) for r in run.rejects.collect()} == {
        ("a.wav", "out of bounds"), ("b.wav", "empty file"),
        ("c.wav", "no recording")}
    after = sorted(spark.read.parquet(target).collect())
    k, label, confidence = plain_score(samples[:, 0].astype(float), 0, 320000)
    assert [r.emotion_label for r in after] == [label, "sad", "neutral"]
    assert after[0].confidence == pytest.approx(confidence, abs=0.011)


def test_fitted_temperature(spark, monkeypatch):
    """The fitted temperature has the least loss of all that are tried."""
    rng = np.random.default_rng(2)
    scores = []
    for _ in range(300):
        z = rng.normal(size=8) * 4
        p = np.exp(z / 2.5)
        scores.append((EMOTION_LABELS[rng.choice(8, p=p / p.sum())], z.tolist()))
    table = spark.createDataFrame(scores, "human_label string, "
                                          "logits array<double>")
    monkeypatch.setattr(calibration, "labelled_scores", lambda *_: table)

    def loss(t):
        return np.mean([math.log(sum(math.exp(x / t) for x in z))
                        - z[EMOTION_LABELS.index(label)] / t
                        for label, z in scores])

    run = calibration.calibrate_confidence(None, None, None)
    rows = {r.setting: r for r in run.rows.collect()}
    assert rows["current"].temperature == 1.5
    for r in rows.values():
        assert r.chunks == 300
        assert r.log_loss == pytest.approx(loss(r.temperature))
    best = min(map(loss, np.geomspace(0.1, 10, 2000)))
    assert rows["fitted"].log_loss == pytest.approx(best, rel=1e-4)
    assert rows["fitted"].accuracy == rows["current"].accuracy == np.mean(
        [EMOTION_LABELS[int(np.argmax(z))] == label for label, z in scores])
    assert sum(r.chunks for r in run.tenths.collect()) == 600


def test_nothing_to_calibrate(spark, monkeypatch):
    monkeypatch.setattr(calibration, "labelled_scores", lambda *_:
                        spark.createDataFrame([], "human_label string, "
                                                  "logits array<double>"))
    assert calibration.calibrate_confidence(None, None, None).rows.count() == 0
