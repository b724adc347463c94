"""WAV parsing and resampling, checked against direct NumPy computations."""

from __future__ import annotations

import io
import struct
import tracemalloc

import numpy as np
import pytest

from callscope.operators import audio, wav


def test_pcm_round_trip_keeps_samples_and_channels():
    rng = np.random.default_rng(7)
    samples = rng.integers(-32768, 32767, size=(1001, 2)).astype(np.int16)
    w = wav.parse(wav.pcm_bytes(samples, 8000))
    assert (w.rate, w.channels, w.bits, w.frames) == (8000, 2, 16, 1001)
    np.testing.assert_array_equal(w.channel(0), samples[:, 0])
    np.testing.assert_array_equal(w.channel(1), samples[:, 1])


def test_truncated_file_reads_whole_frames_only():
    samples = np.arange(20, dtype=np.int16).reshape(10, 2)
    data = wav.pcm_bytes(samples, 16000)[:-3]
    w = wav.parse(data)
    assert w.frames == 9  # 37 data bytes hold 9 whole 4-byte frames
    np.testing.assert_array_equal(w.channel(1), samples[:9, 1])


@pytest.mark.parametrize("blob", [b"", b"RIFF", b"not audio at all....",
                                  b"RIFF\x00\x00\x00\x00WAVEjunk"])
def test_garbage_is_rejected(blob):
    with pytest.raises(wav.WavError):
        wav.parse(blob)


@pytest.mark.parametrize("rate", [8000, 22050, 44100, 48000])
def test_resampled_frame_count_and_tone(rate):
    n = rate * 2
    t = np.arange(n) / rate
    x = np.sin(2 * np.pi * 440.0 * t) * 1000
    m = wav.out_frames(n, rate, 16000)
    assert m == -(-n * 16000 // rate)
    y = wav.resample(x, rate, 16000, 0, m)
    ref = np.sin(2 * np.pi * 440.0 * np.arange(m) / 16000) * 1000
    inner = slice(400, m - 400)
    assert np.max(np.abs(y[inner] - ref[inner])) < 5.0


def test_tone_above_new_nyquist_is_removed():
    rate = 44100
    t = np.arange(rate) / rate
    x = np.sin(2 * np.pi * 10000.0 * t) * 1000
    y = wav.resample(x, rate, 16000, 0, wav.out_frames(rate, rate, 16000))
    assert np.sqrt(np.mean(y[400:-400] ** 2)) < 5.0


def test_pieces_equal_the_whole_and_constants_stay_constant():
    rate = 48000
    x = np.zeros(rate * 3)
    x[rate // 2: rate * 2] = 1000.0
    m = wav.out_frames(x.size, rate, 16000)
    whole = wav.resample(x, rate, 16000, 0, m)
    parts = np.concatenate([wav.resample(x, rate, 16000, a, min(m, a + 7777))
                            for a in range(0, m, 7777)])
    np.testing.assert_array_equal(whole, parts)
    assert np.all(whole[9000:31000] == pytest.approx(1000.0, abs=1e-3))
    assert np.all(np.abs(whole[:7500]) < 1e-3)


def test_same_rate_is_a_plain_slice():
    x = np.arange(100, dtype=np.float32)
    np.testing.assert_array_equal(wav.resample(x, 16000, 16000, 10, 20),
                                  x[10:20])


def test_chunk_stats():
    assert wav.chunk_stats(np.zeros(0)) == (0, True, None, None)
    n, zero, rms, peak = wav.chunk_stats(np.array([3.0, -4.0]))
    assert (n, zero, peak) == (2, False, 4.0)
    assert rms == pytest.approx(np.sqrt(12.5))


def test_chunk_stats_hold_little_of_a_long_chunk():
    chunk = np.broadcast_to(np.float32(-0.5), 20_000_000)
    tracemalloc.start()
    found = wav.chunk_stats(chunk)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == (20_000_000, False, 0.5, 0.5)
    assert peak < 4 << 20


def long_wav_header(samples: np.ndarray, rate: int) -> bytes:
    """The samples as an RF64 file, whose sizes have 64 bits."""
    data = samples.astype("<i2").tobytes()
    sizes = struct.pack("<QQQI", 36 + len(data), len(data), len(samples), 0)
    fmt = wav.pcm_bytes(samples, rate)[12:36]
    return (b"RF64\xff\xff\xff\xffWAVE" + b"ds64" + struct.pack("<I", 28)
            + sizes + fmt + b"data\xff\xff\xff\xff" + data)


@pytest.mark.parametrize("make", [wav.pcm_bytes, long_wav_header])
@pytest.mark.parametrize("rate", [8000, 16000, 44100])
def test_open_file_reads_as_bytes_do(make, rate):
    samples = np.random.default_rng(3).integers(
        -9999, 9999, size=(20001, 2)).astype(np.int16)
    blob = make(samples, rate)
    whole, opened = wav.parse(blob), wav.open_wav(io.BytesIO(blob))
    assert (opened.frames, opened.rate) == (whole.frames, rate) == (20001, rate)
    np.testing.assert_array_equal(np.concatenate(list(opened.blocks(
        5, 20001, 7000))), samples[5:])
    n = wav.out_frames(20001, rate, 16000)
    for a, b in ((0, n), (0, 10), (777, 3000), (n - 5, n)):
        np.testing.assert_array_equal(
            wav.resample(opened.channel(1), rate, 16000, a, b),
            wav.resample(whole.channel(1), rate, 16000, a, b))


def test_resampling_reads_a_file_about_once(spark, tmp_path):
    rng = np.random.default_rng(5)
    levels = np.repeat(rng.integers(-3, 4, (300, 2)) * 1000, 2000, axis=0)
    data = wav.pcm_bytes(levels, 48000)
    log = tmp_path / "sizes"

    def fetch(row):
        class Counted(io.BytesIO):
            def read(self, size=-1):
                found = super().read(size)
                with open(log, "a") as f:
                    f.write(f"{len(found)}\n")
                return found
        return Counted(data)

    rows = audio.resample_recordings(
        spark.createDataFrame([("a.wav",)], "path string"), "path",
        fetch).collect()
    assert [tuple(r)[:4] for r in rows] == [("a.wav", 48000, 2, 200_000)]
    assert rows[0]["max_dev"] <= 0.02
    assert sum(map(int, log.read_text().split())) < 1.1 * len(data)


def test_unusable_samples_spoil_only_what_they_are_part_of():
    x = np.ones(5000, np.float32)
    x[2500] = np.nan
    bad = np.flatnonzero(np.isnan(wav.resample_quickly(
        x, 48000, 16000, 0, 1667)))
    assert bad.size and abs(bad * 3 - 2500).max() <= wav.kernel_half_width(
        48000, 16000)


@pytest.mark.parametrize("rate", [8000, 11025, 16000, 44100, 48000])
def test_both_ways_to_resample_agree(rate):
    x = np.random.default_rng(3).integers(-30000, 30000, 50_001).astype("<i2")
    n = wav.out_frames(len(x), rate, 16000)
    for start, stop in ((0, n), (n // 3, n // 2), (n - 7, n)):
        np.testing.assert_allclose(
            wav.resample_quickly(x, rate, 16000, start, stop),
            wav.resample(x, rate, 16000, start, stop), rtol=1e-6, atol=1e-3)
