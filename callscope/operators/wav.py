"""PCM WAV reading and band-limited resampling, run inside Spark tasks.

These are small NumPy helpers for one recording at a time.  Of bytes in
memory, channels are strided views; of an open file, only the header is read
at first, and then the stretches of samples that a caller asks for.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np


class WavError(ValueError):
    """The bytes are not a readable PCM WAV file."""


class Header(NamedTuple):
    """What a WAV file's chunks say, and where its samples lie."""

    rate: int
    channels: int
    bits: int
    is_float: bool
    frames: int
    data_at: int

    @property
    def frame_bytes(self) -> int:
        return self.channels * self.bits // 8


@dataclass
class Wav:
    rate: int
    channels: int
    bits: int
    is_float: bool
    frames: int
    data: np.ndarray | FileSamples  # shape (frames, channels), raw values

    def channel(self, c: int) -> np.ndarray | FileChannel:
        """Samples of channel ``c``, to be sliced.  Bytes in memory give a view
        (no copy); a file is read slice by slice."""
        return self.data[:, c] if isinstance(self.data, np.ndarray) else \
            FileChannel(self.data, c)

    def blocks(self, start: int = 0, stop: int | None = None,
               size: int = 1 << 22) -> Iterator[np.ndarray]:
        """The frames [start, stop) in pieces of bounded size."""
        stop = self.frames if stop is None else min(stop, self.frames)
        for at in range(start, stop, size):
            yield self.data[at:min(stop, at + size)]


class FileSamples:
    """The frames of an open WAV file, read when they are sliced."""

    def __init__(self, file: BinaryIO, header: Header):
        self.file, self.header = file, header

    def __getitem__(self, frames: slice) -> np.ndarray:
        h = self.header
        start, stop, _ = frames.indices(h.frames)
        n = max(0, stop - start)
        raw = _read_at(self.file, h.data_at + start * h.frame_bytes,
                       n * h.frame_bytes)
        if len(raw) < n * h.frame_bytes:
            raise WavError("the file became shorter while it was read")
        return _samples(raw, n, h.channels, h.bits, h.is_float)


class FileChannel:
    """One channel of an open file, sliced like an array."""

    def __init__(self, samples: FileSamples, channel: int):
        self.samples, self.number = samples, channel
        self.shape = (samples.header.frames,)

    def __getitem__(self, frames: slice) -> np.ndarray:
        return self.samples[frames][:, self.number]


class Stretch:
    """Part of a channel in memory, sliced by positions in the whole channel."""

    def __init__(self, samples: np.ndarray, start: int, frames: int):
        self.samples, self.start, self.shape = samples, start, (frames,)

    def __getitem__(self, frames: slice) -> np.ndarray:
        return self.samples[frames.start - self.start:frames.stop - self.start]


_DTYPES = {(8, False): np.uint8, (16, False): np.dtype("<i2"),
           (32, False): np.dtype("<i4"), (32, True): np.dtype("<f4"),
           (64, True): np.dtype("<f8")}


def _read_at(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    parts = []
    while size > 0:
        part = file.read(size)
        if not part:
            break
        parts.append(part)
        size -= len(part)
    return parts[0] if len(parts) == 1 else b"".join(parts)


def read_header(read: Callable[[int, int], bytes], length: int) -> Header:
    """Read the chunks up to the samples of a file of ``length`` bytes.

    ``read`` returns the bytes from a position on.  Accepts PCM integer (8, 16,
    24, 32 bit) and IEEE float (32, 64 bit), including the extensible format,
    and the 64-bit forms RF64 and BW64 for files over 4 GiB.  Samples cut short
    by a truncated file count up to the last complete frame.
    """
    head = bytes(read(0, 12))
    if len(head) < 12 or head[:4] not in (b"RIFF", b"RF64", b"BW64") or \
            head[8:] != b"WAVE":
        raise WavError("not a RIFF/WAVE file")
    pos, fmt, long_size = 12, None, None
    while pos + 8 <= length:
        name, size = struct.unpack("<4sI", bytes(read(pos, 8)))
        body = pos + 8
        if name == b"ds64":
            long_size = struct.unpack("<8xQ", bytes(read(body, 16)))[0]
        elif name == b"fmt ":
            if size < 16 or body + 16 > length:
                raise WavError("short fmt chunk")
            tag, ch, rate, _bps, align, bits = struct.unpack(
                "<HHIIHH", bytes(read(body, 16)))
            if tag == 0xFFFE and size >= 40:
                tag = struct.unpack("<H", bytes(read(body + 24, 2)))[0]
            fmt = (tag, ch, rate, align, bits)
        elif name == b"data":
            if fmt is None:
                raise WavError("data before fmt")
            tag, ch, rate, align, bits = fmt
            if tag not in (1, 3) or ch < 1 or rate < 1:
                raise WavError("unsupported encoding")
            if align != ch * (bits // 8) or bits % 8 or not align:
                raise WavError("inconsistent block alignment")
            if (bits, tag == 3) not in _DTYPES and (bits, tag) != (24, 1):
                raise WavError(f"unsupported sample width {bits}")
            if size == 0xFFFFFFFF and long_size is not None:
                size = long_size
            return Header(rate, ch, bits, tag == 3,
                          min(size, length - body) // align, body)
        pos = body + size + (size & 1)
    raise WavError("no data chunk")


def parse(buf) -> Wav:
    """Parse the bytes of a WAV file without copying the sample data."""
    mv = memoryview(buf)
    h = read_header(lambda at, size: mv[at:at + size], len(mv))
    raw = mv[h.data_at:h.data_at + h.frames * h.frame_bytes]
    return Wav(*h[:5], _samples(raw, h.frames, h.channels, h.bits, h.is_float))


def open_wav(file: BinaryIO) -> Wav:
    """A WAV file whose samples are read as they are needed."""
    length = file.seek(0, 2)
    h = read_header(lambda at, size: _read_at(file, at, size), length)
    return Wav(*h[:5], FileSamples(file, h))


def _samples(raw, frames: int, ch: int, bits: int, is_float: bool
             ) -> np.ndarray:
    if bits == 24 and not is_float:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(frames * ch, 3)
        v = (b[:, 0].astype(np.int32) | (b[:, 1].astype(np.int32) << 8)
             | (b[:, 2].astype(np.int8).astype(np.int32) << 16))
        return v.reshape(frames, ch)
    arr = np.frombuffer(raw, dtype=_DTYPES[bits, is_float]).reshape(frames, ch)
    if bits == 8:
        return arr.astype(np.int16) - 128
    return arr


def out_frames(frames: int, rate: int, target: int) -> int:
    """Frames after resampling: ceil(frames * target / rate)."""
    return -(-frames * target // rate)


def kernel_half_width(rate: int, target: int, zero_crossings: int = 8) -> int:
    """Input samples on either side that an output sample is made of."""
    return int(np.ceil(zero_crossings * max(1.0, rate / target)))


@lru_cache(maxsize=16)
def _phase_weights(rate: int, target: int, zero_crossings: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Kaiser-windowed sinc weights for each output phase.

    For a rational ratio the fractional input position of output j repeats
    with period target / gcd, so one weight row per phase serves all outputs.
    Rows sum to one, so constant stretches come out exactly constant.
    """
    g = np.gcd(rate, target)
    phases = target // g
    half = kernel_half_width(rate, target, zero_crossings)
    taps = np.arange(-half + 1, half + 1)
    cutoff = 0.5 * min(rate, target) / rate * 0.94  # cycles per input sample
    frac = (np.arange(phases, dtype=np.int64) * rate % target) / target
    d = frac[:, None] - taps[None, :]
    w = (2 * cutoff) * np.sinc(2 * cutoff * d)
    beta = 8.0
    w *= np.i0(beta * np.sqrt(np.clip(1 - (d / half) ** 2, 0, 1))) / np.i0(beta)
    w /= w.sum(axis=1, keepdims=True)
    return w, taps


def resample(x: np.ndarray, rate: int, target: int, start: int, stop: int,
             zero_crossings: int = 8, block: int = 1 << 18) -> np.ndarray:
    """Output samples [start, stop) of ``x`` resampled from rate to target.

    Band-limited interpolation with the cutoff below both Nyquist rates,
    evaluated as a polyphase filter bank: outputs of one phase read the
    input at a fixed stride, so each tap is one strided multiply-add.  Only
    the input window the requested outputs need is read, block by block;
    samples past either end repeat the edge value.
    """
    stop = max(start, stop)
    if rate == target:
        return np.asarray(x[start:stop], dtype=np.float32)
    n_in = x.shape[0]
    out = np.zeros(stop - start, dtype=np.float32)
    if n_in == 0 or stop == start:
        return out
    w, taps = _phase_weights(rate, target, zero_crossings)
    g = int(np.gcd(rate, target))
    phases, stride = target // g, rate // g
    block = max(block, phases * 16384)
    for b0 in range(start, stop, block):
        b1 = min(stop, b0 + block)
        in_lo = (b0 * rate) // target + int(taps[0])
        in_hi = ((b1 - 1) * rate) // target + int(taps[-1]) + 1
        win = np.asarray(x[max(in_lo, 0):min(in_hi, n_in)], dtype=np.float64)
        if in_lo < 0 or in_hi > n_in:
            win = np.pad(win, (max(0, -in_lo), max(0, in_hi - n_in)), "edge")
        for p in range(phases):
            j0 = b0 + ((p - b0) % phases)
            if j0 >= b1:
                continue
            count = (b1 - 1 - j0) // phases + 1
            first = (j0 * rate) // target - in_lo + int(taps[0])
            # Row i of the view is the input window of output j0 + i*phases.
            view = np.lib.stride_tricks.as_strided(
                win[first:], shape=(count, taps.size),
                strides=(stride * win.itemsize, win.itemsize),
                writeable=False)
            out[j0 - start:b1 - start:phases] = view @ w[p]
    return out


@lru_cache(maxsize=32)
def _filter_bank(rate: int, target: int, zero_crossings: int, run: int
                 ) -> tuple[int, int, list[tuple[int, int, np.ndarray]]]:
    """The filter as matrices that give ``run`` neighbouring outputs each.

    Returns the outputs and inputs of a period, after which the matrices repeat,
    and for each matrix its first output, its first input and its weights.
    """
    w, taps = _phase_weights(rate, target, zero_crossings)
    g = int(np.gcd(rate, target))
    phases = target // g
    # Periods so long that the windows of a matrix don't overlap, which lets the
    # product read them in place.
    repeats = -(-(run + 4 * zero_crossings) // phases)
    period = phases * repeats
    first = np.arange(period, dtype=np.int64) * rate // target + int(taps[0])
    bank = []
    for j0 in range(0, period, run):
        own = first[j0:j0 + run] - first[j0]
        weights = np.zeros((int(own[-1]) + taps.size, own.size))
        for i, at in enumerate(own):
            weights[at:at + taps.size, i] = w[(j0 + i) % phases]
        bank.append((j0, int(first[j0]), weights))
    return period, rate // g * repeats, bank


def resample_quickly(x: np.ndarray, rate: int, target: int, start: int,
                     stop: int, zero_crossings: int = 8,
                     block: int = 1 << 14) -> np.ndarray:
    """:func:`resample` for whole recordings, at less than half the time.

    A few neighbouring outputs read one short window of the input, so all such
    windows times a small matrix of weights give them.  Sums are formed in
    another order, so samples can differ in the last place; audio that is stored
    or handed out comes from :func:`resample`.
    """
    stop = max(start, stop)
    if rate == target:
        return np.asarray(x[start:stop], dtype=np.float32)
    n_in = x.shape[0]
    out = np.zeros(stop - start, dtype=np.float32)
    if n_in == 0 or stop == start:
        return out
    half = kernel_half_width(rate, target, zero_crossings)
    for b0 in range(start, stop, block):
        b1 = min(stop, b0 + block)
        in_lo = (b0 * rate) // target - half + 1
        in_hi = ((b1 - 1) * rate) // target + half + 1
        win = np.asarray(x[max(in_lo, 0):min(in_hi, n_in)], dtype=np.float64)
        # A matrix also multiplies inputs by zero, which must stay zero.
        run = 16 if np.isfinite(win).all() else 1
        period, stride, bank = _filter_bank(rate, target, zero_crossings, run)
        q0, q1 = b0 // period, -(-b1 // period)
        # Whole periods are computed; what they read beyond the block is cut off.
        lo = q0 * stride - half + 1
        hi = q1 * stride + half + 1
        win = np.pad(win, (max(0, -in_lo), max(0, in_hi - n_in)), "edge")
        win = np.pad(win, (in_lo - lo, max(0, hi - in_hi)))
        found = np.empty((q1 - q0, period), dtype=np.float32)
        for j0, first, weights in bank:
            # Row i of the view is the input window of period q0 + i.
            view = np.lib.stride_tricks.as_strided(
                win[first + half - 1:], shape=(q1 - q0, weights.shape[0]),
                strides=(stride * win.itemsize, win.itemsize),
                writeable=False)
            found[:, j0:j0 + weights.shape[1]] = view @ weights
        out[b0 - start:b1 - start] = found.reshape(-1)[
            b0 - q0 * period:b1 - q0 * period]
    return out


def stretches(chunk: np.ndarray, size: int = 1 << 16
              ) -> Iterator[np.ndarray]:
    """``chunk`` in pieces so short that copies of them stay in the processor's
    cache, however long the chunk is."""
    for at in range(0, chunk.shape[0], size):
        yield chunk[at:at + size]


def chunk_stats(chunk: np.ndarray) -> tuple[int, bool, float | None,
                                            float | None]:
    """Sample count, all-zero flag, RMS and absolute peak of a chunk.

    Computed in 64-bit floating point; RMS and peak are None when empty.
    """
    n = int(chunk.shape[0])
    if n == 0:
        return 0, True, None, None
    squares, extremes, held = 0.0, [], None
    for piece in stretches(chunk):
        piece = np.ascontiguousarray(piece)
        held = np.empty(len(piece)) if held is None else held[:len(piece)]
        held[:] = piece
        squares += float(np.dot(held, held))
        extremes += [float(piece.max()), float(piece.min())]
    peak = float(np.max(np.abs(extremes)))
    return n, peak == 0, float(np.sqrt(squares / n)), peak


def pcm_bytes(samples: np.ndarray, rate: int) -> bytes:
    """16-bit PCM WAV bytes of ``samples`` shaped (frames, channels)."""
    frames, ch = samples.shape
    data = np.ascontiguousarray(samples, dtype="<i2").tobytes()
    header = struct.pack("<4sI4s4sIHHIIHH4sI", b"RIFF", 36 + len(data),
                         b"WAVE", b"fmt ", 16, 1, ch, rate, rate * ch * 2,
                         ch * 2, 16, b"data", len(data))
    return header + data
