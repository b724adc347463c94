"""Audio stages over a table of recordings, each a ``mapInArrow`` pass.

A recordings DataFrame has a key column (``path`` or ``audio_filename``) and
says where its bytes are: in a ``path`` that tasks open, in the columns that a
``fetch`` callable reads, or in a ``content`` column.  Of files, tasks read only
the header and the stretches they need, so files of any size work, and several
tasks share a long one.  Samples stay in the Python worker: every stage returns
small rows (file facts, channel sums, per-segment statistics or logits).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callscope.functions.columns import TARGET_RATE
from callscope.operators import wav
from callscope.sources.recordings import open_recording

# Returns a recording's bytes, or a file opened for reading at any place.
Fetch = Callable[[dict], Any]

# Validation limits of a scorable chunk, in samples at 16 kHz, and the RMS
# floor in the units of the decoded samples.
MIN_SAMPLES = 16000
MAX_SAMPLES = 120000
RMS_FLOOR = 0.001
FULL_SCALE_16BIT = 32768.0
# Frames of a file that one task goes through.
RANGE_FRAMES = 1 << 26


def _value(col: pa.Array, i: int):
    v = col[i]
    if not v.is_valid:
        return None
    if pa.types.is_binary(col.type) or pa.types.is_large_binary(col.type):
        return v.as_buffer()
    return v.as_py()


def _iter_recordings(batches: Iterator[pa.RecordBatch], key: str,
                     fetch: Fetch | None, extra: list[str]):
    """Yield (key, row_values, bytes or file, error) per recording row."""
    fetch = fetch or open_recording
    for batch in batches:
        names = batch.schema.names
        cols = {n: batch.column(n) for n in names}
        for i in range(batch.num_rows):
            row = {n: (_value(cols[n], i) if n != "content" else None)
                   for n in names if n != "content"}
            data, err = None, None
            try:
                if "content" in cols:
                    data = _value(cols["content"], i)
                else:
                    data = fetch(row)
            except Exception as exc:  # an unreadable file, not a failed task
                err = f"{type(exc).__name__}: {exc}"
            yield row[key], row, data, err
            if hasattr(data, "close"):
                data.close()


def _decode(data, err):
    """(status, Wav or None, error)."""
    if err is not None:
        return "undecodable", None, err
    is_file = hasattr(data, "read")
    if data is None or not (data.seek(0, 2) if is_file else len(data)):
        return "empty", None, None
    try:
        return "ok", (wav.open_wav if is_file else wav.parse)(data), None
    except wav.WavError as exc:
        return "undecodable", None, str(exc)


class _Out:
    """Column buffers flushed as Arrow batches of bounded row count."""

    def __init__(self, schema: T.StructType, rows: int = 256):
        from pyspark.sql.pandas.types import to_arrow_schema
        self.schema = to_arrow_schema(schema)
        self.names = [f.name for f in schema.fields]
        self.rows = rows
        self.buf: dict[str, list] = {n: [] for n in self.names}

    def add(self, **values) -> pa.RecordBatch | None:
        for n in self.names:
            self.buf[n].append(values.get(n))
        if len(self.buf[self.names[0]]) >= self.rows:
            return self.flush()
        return None

    def flush(self) -> pa.RecordBatch | None:
        if not self.buf[self.names[0]]:
            return None
        b = pa.RecordBatch.from_pydict(self.buf, schema=self.schema)
        self.buf = {n: [] for n in self.names}
        return b


def _spread(df: DataFrame, per_core: int = 4) -> DataFrame:
    """Spread small rows (paths, specs, segment lists) over many tasks
    before a heavy Python stage.

    Rows that carry ``content`` are left where the file scan put them, so
    recording bytes are never shuffled.
    """
    if "content" in df.columns:
        return df
    n = per_core * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n)


def _key_field(df: DataFrame, key: str) -> T.StructField:
    return T.StructField(key, df.schema[key].dataType, True)


# --- whole-file stages -------------------------------------------------------

def _in_ranges(recordings: DataFrame, key: str, fetch: Fetch | None
               ) -> DataFrame:
    """The recordings with a number each (``_row``), once for every stretch of
    RANGE_FRAMES frames from ``_start`` on.  Rows that carry their bytes stay
    single."""
    numbered = _spread(recordings).withColumn(
        "_row", F.monotonically_increasing_id())
    if "content" in recordings.columns:
        return numbered.withColumn("_start", F.lit(None).cast("long"))
    schema = T.StructType([*numbered.schema,
                           T.StructField("_frames", T.LongType())])

    def measure(batches):
        for batch in batches:
            frames = []
            for _k, _row, data, err in _iter_recordings([batch], key, fetch,
                                                        []):
                w = _decode(data, err)[1]
                frames.append(w.frames if w else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(frames, pa.int64())],
                [*batch.schema.names, "_frames"])

    last = F.greatest(F.col("_frames") - 1, F.lit(0))
    return _spread(numbered.mapInArrow(measure, schema).withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("long"), last,
                                       F.lit(RANGE_FRAMES).cast("long"))))
        .drop("_frames"))


_FILE_FACTS = ["status", "error", "sample_rate", "channels", "frames"]


def _measured(recordings: DataFrame, key: str, fetch: Fetch | None,
              measure: Callable, fields: str) -> DataFrame:
    """Facts of each file and ``measure(wav, start, stop)``, a dict for each
    channel, of each stretch; one row without a channel for unreadable files."""
    schema = T.StructType([
        T.StructField("_row", T.LongType()), _key_field(recordings, key),
        *T.StructType.fromDDL("status string, error string, sample_rate int, "
                              f"channels int, frames long, channel int, {fields}")])

    def run(batches):
        out = _Out(schema, rows=64)
        for k, row, data, err in _iter_recordings(batches, key, fetch, []):
            status, w, err = _decode(data, err)
            vals = {key: k, "_row": row["_row"], "status": status, "error": err}
            found = []
            if w is not None:
                vals.update(sample_rate=w.rate, channels=w.channels,
                            frames=w.frames)
                start = row["_start"]
                stop = w.frames if start is None else min(
                    start + RANGE_FRAMES, w.frames)
                found = [{"channel": c, **facts} for c, facts in
                         enumerate(measure(w, start or 0, stop))]
            for more in found or [{}]:
                b = out.add(**vals, **more)
                if b is not None:
                    yield b
        b = out.flush()
        if b is not None:
            yield b

    return _in_ranges(recordings, key, fetch).mapInArrow(run, schema)


def _levels(w: wav.Wav, start: int, stop: int) -> list[dict]:
    nonzero, total = [0] * w.channels, [0.0] * w.channels
    for block in w.blocks(start, stop, 1 << 20):
        for piece in wav.stretches(block):
            for c in range(w.channels):
                x = np.ascontiguousarray(piece[:, c])
                nonzero[c] += int(np.count_nonzero(x != 0))
                # Sums of so few integers are exact in 64-bit floats.
                total[c] += float(np.sum(x.astype(np.float64)))
    return [{"nonzero": n, "level": t} for n, t in zip(nonzero, total)]


def decode_recordings(recordings: DataFrame, key: str = "path",
                      fetch: Fetch | None = None) -> DataFrame:
    """Status, sample rate, channels, frames and non-zero samples per file.

    status is 'ok', 'empty' (no bytes) or 'undecodable', with the error; the
    numbers are NULL unless the file decoded.
    """
    return _measured(recordings, key, fetch, _levels,
                     "nonzero long, level double").groupBy(
        "_row", key, *_FILE_FACTS).agg(
        F.sum("nonzero").alias("nonzero_samples")).select(
        key, "status", "sample_rate", "channels", "frames", "nonzero_samples",
        "error")


def unreadable_recordings(decoded: DataFrame, key: str = "path") -> DataFrame:
    """(key, reason) of the files that :func:`decode_recordings` could not
    read."""
    return decoded.where(F.col("status") != "ok").select(
        key, F.concat_ws(": ", "status", "error").alias("reason"))


def split_channels(recordings: DataFrame, key: str = "path",
                   fetch: Fetch | None = None) -> DataFrame:
    """One row per decoded file and channel: frames, non-zero samples and
    the sum of its sample values."""
    return _measured(recordings, key, fetch, _levels,
                     "nonzero long, level double").where(
        F.col("channel").isNotNull()).groupBy(
        "_row", key, "channel", "frames").agg(
        F.sum("nonzero").alias("nonzero_samples"),
        F.round(F.sum("level")).cast("long").alias("level_sum")).drop("_row")


def resample_recordings(recordings: DataFrame, key: str = "path",
                        fetch: Fetch | None = None, target: int = TARGET_RATE,
                        margin_ms: float = 4.0) -> DataFrame:
    """Resample every decoded file to ``target`` Hz, channel by channel.

    Returns per file the output frame count and ``max_dev``, the largest
    deviation of an output sample from its channel's held input level at
    least ``margin_ms`` away from any level change (fraction of the peak),
    which measures passband fidelity on piecewise-constant test signals.
    """
    # Outputs whose input is read at once, and those that are computed at once,
    # few enough to stay in the processor's cache.
    block, piece = 1 << 18, 1 << 14

    def measure(w, start, stop):
        found = [{"dev": 0.0, "peak": 0.0} for _ in range(w.channels)]
        pad = max(int(w.rate * margin_ms / 1000),
                  wav.kernel_half_width(w.rate, target)) + 2
        first, last = (wav.out_frames(at, w.rate, target)
                       for at in (start, stop))
        for j0 in range(first, last, block):
            j1 = min(last, j0 + block)
            lo, hi = window(w, j0, j1, pad)
            frames = w.data[lo:hi]
            for c, facts in enumerate(found):
                x = wav.Stretch(np.ascontiguousarray(frames[:, c]), lo,
                                w.frames)
                for at in range(j0, j1, piece):
                    compare(facts, w, x, at, min(j1, at + piece), pad)
        return found

    def window(w, j0, j1, pad):
        return (max(0, (j0 * w.rate) // target - pad),
                min(w.frames, ((j1 - 1) * w.rate) // target + pad))

    def compare(facts, w, x, j0, j1, pad):
        y = wav.resample_quickly(x, w.rate, target, j0, j1)
        lo, hi = window(w, j0, j1, pad)
        seg = x[lo:hi]
        if seg.size:
            facts["peak"] = max(facts["peak"], float(seg.max()),
                                -float(seg.min()))
        facts["dev"] = max(facts["dev"], _window_deviation(
            seg, lo, y, j0, w.rate, target, margin_ms / 1000))

    found = _measured(recordings, key, fetch, measure,
                      "dev double, peak double").where(
        F.col("channel").isNotNull())
    scaled = found.groupBy("_row", key, "sample_rate", "channels", "frames",
                           "channel").agg(
        (F.max("dev") / F.greatest(F.max("peak"), F.lit(1.0))).alias("dev"))
    return scaled.groupBy("_row", key, "sample_rate", "channels", "frames").agg(
        F.max("dev").alias("max_dev")).select(
        key, "sample_rate", "channels", F.ceil(
            F.col("frames") * target / F.col("sample_rate")).alias(
            "out_frames"), "max_dev")


def _window_deviation(seg, seg_lo, y, j0, rate, target, margin_s):
    """Largest |y - held input level| over the output block y (starting at
    output sample j0) for samples at least ``margin_s`` from every level
    change of the input.  ``seg`` holds the input frames from ``seg_lo`` on,
    covering the block plus margins."""
    if y.size == 0 or seg.size == 0:
        return 0.0
    changes = (np.flatnonzero(seg[1:] != seg[:-1]) + 1 + seg_lo) / rate
    j = np.arange(j0, j0 + y.size, dtype=np.int64)
    held = seg[np.clip((j * rate) // target - seg_lo, 0, seg.size - 1)]
    off = np.abs(y - held.astype(np.float64))
    if changes.size:
        t = j / target
        # The outputs up to each change, and those after the last one.
        counts = np.diff(np.searchsorted(t, changes, "right"), prepend=0,
                         append=y.size)
        left = np.abs(t - np.repeat(np.append(changes[0], changes), counts))
        right = np.abs(np.repeat(np.append(changes, changes[-1]), counts) - t)
        off = off[np.minimum(left, right) >= margin_s]
    return float(np.max(off, initial=0.0))


# --- per-segment stages ------------------------------------------------------

def validity(n: int, all_zero: bool, rms: float | None,
            min_samples: int = MIN_SAMPLES, max_samples: int = MAX_SAMPLES,
            rms_floor: float = RMS_FLOOR) -> str:
    """Validity of a chunk; the first matching rule wins."""
    if n < min_samples:
        return "Too short"
    if n > max_samples:
        return "Too long"
    if all_zero:
        return "Silent segment"
    if rms is None or rms < rms_floor:
        return "Signal too quiet"
    return "Valid"


def _channel_for(speaker, channels: int) -> int:
    if channels == 1:
        return 0
    return 0 if speaker is not None and speaker.upper() == "LEFT" else 1


def _bounds(start, end, rate: int = TARGET_RATE):
    return int(start * rate), int(end * rate)


SEGMENT_STRUCT = T.StructType([
    T.StructField("speaker", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType())])


def slice_segments(recordings: DataFrame, key: str = "audio_filename",
                   fetch: Fetch | None = None, target: int = TARGET_RATE
                   ) -> DataFrame:
    """Cut each segment of ``segments`` (on the recording's row) out of its
    speaker's channel at ``target`` Hz.

    One row per segment with finite times: bounds, frame count, whether it
    lies inside the recording, and for in-bounds ones the chunk's length,
    non-zero samples and sum of values.  Files that do not decode give no
    rows.
    """
    schema = T.StructType([
        _key_field(recordings, key), T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
        T.StructField("speaker", T.StringType()),
        T.StructField("channel", T.IntegerType()),
        T.StructField("s", T.LongType()), T.StructField("e", T.LongType()),
        T.StructField("frames", T.LongType()),
        T.StructField("in_bounds", T.BooleanType()),
        T.StructField("samples", T.LongType()),
        T.StructField("nonzero", T.LongType()),
        T.StructField("level_sum", T.LongType())])

    def run(batches):
        out = _Out(schema, rows=4096)
        for k, row, data, err in _iter_recordings(batches, key, fetch, []):
            _status, w, _ = _decode(data, err)
            if w is None:
                continue
            frames = wav.out_frames(w.frames, w.rate, target)
            for seg in row.get("segments") or []:
                st, en = seg["start"], seg["end"]
                if st is None or en is None or not (np.isfinite(st)
                                                    and np.isfinite(en)):
                    continue
                s, e = _bounds(st, en, target)
                ch = _channel_for(seg["speaker"], w.channels)
                inb = s >= 0 and e <= frames
                vals = {key: k, "start": st, "end": en,
                        "speaker": seg["speaker"], "channel": ch, "s": s,
                        "e": e, "frames": frames, "in_bounds": inb}
                if inb:
                    chunk = wav.resample(w.channel(ch), w.rate, target, s,
                                         max(s, e))
                    vals.update(samples=int(chunk.size),
                                nonzero=int(np.count_nonzero(chunk)),
                                level_sum=int(round(float(np.sum(
                                    chunk, dtype=np.float64)))))
                b = out.add(**vals)
                if b is not None:
                    yield b
        b = out.flush()
        if b is not None:
            yield b

    return _spread(recordings).mapInArrow(run, schema)


SCORED_SCHEMA_FIELDS = [
    T.StructField("speaker", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
    T.StructField("file_status", T.StringType()),
    T.StructField("file_error", T.StringType()),
    T.StructField("frames", T.LongType()),
    T.StructField("s", T.LongType()), T.StructField("e", T.LongType()),
    T.StructField("in_bounds", T.BooleanType()),
    T.StructField("samples", T.LongType()),
    T.StructField("all_zero", T.BooleanType()),
    T.StructField("rms", T.DoubleType()),
    T.StructField("peak", T.DoubleType()),
    T.StructField("reason", T.StringType()),
    T.StructField("logits", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType())]


def score_segments(recordings: DataFrame, model_factory: Callable,
                   key: str = "audio_filename", fetch: Fetch | None = None,
                   min_samples: int = MIN_SAMPLES,
                   max_samples: int = MAX_SAMPLES,
                   rms_floor: float = RMS_FLOOR,
                   full_scale: bool = False) -> DataFrame:
    """Decode, resample to 16 kHz, slice, validate, normalize and classify.

    One output row per entry of ``segments`` with finite times: file status,
    bounds, chunk statistics, the validity reason, and for valid chunks the
    classifier's logits or the error of that one segment.  The model is
    built once per task, before the first recording is read, so a model that
    cannot load fails the job.  Chunk samples never leave the worker; only
    valid chunks are cut and sent to the model.  ``full_scale`` divides
    16-bit samples by 32768 before validation, so the RMS floor is relative
    to full scale instead of PCM units.
    """
    schema = T.StructType([_key_field(recordings, key)]
                          + SCORED_SCHEMA_FIELDS)

    def run(batches):
        model = model_factory()
        out = _Out(schema, rows=1024)
        for k, row, data, err in _iter_recordings(batches, key, fetch, []):
            status, w, ferr = _decode(data, err)
            frames = (wav.out_frames(w.frames, w.rate, TARGET_RATE)
                      if w is not None else None)
            scale = (FULL_SCALE_16BIT if full_scale and w is not None
                     and w.bits == 16 else 1.0)
            for seg in row.get("segments") or []:
                st, en = seg["start"], seg["end"]
                if st is None or en is None or not (np.isfinite(st)
                                                    and np.isfinite(en)):
                    continue
                s, e = _bounds(st, en)
                vals = {key: k, "speaker": seg["speaker"],
                        "text": seg["text"], "start": st, "end": en,
                        "file_status": status, "file_error": ferr,
                        "frames": frames, "s": s, "e": e}
                if w is not None:
                    inb = s >= 0 and e <= frames
                    vals["in_bounds"] = inb
                    n = max(e - s, 0)
                    if inb:
                        vals["samples"] = n
                        if n < min_samples or n > max_samples:
                            vals["reason"] = validity(n, False, None,
                                                     min_samples, max_samples,
                                                     rms_floor)
                        else:
                            ch = _channel_for(seg["speaker"], w.channels)
                            chunk = wav.resample(w.channel(ch), w.rate,
                                                 TARGET_RATE, s, e)
                            if scale != 1.0:
                                chunk = chunk / np.float32(scale)
                            vals.update(_score_chunk(
                                model, chunk, min_samples, max_samples,
                                rms_floor))
                b = out.add(**vals)
                if b is not None:
                    yield b
        b = out.flush()
        if b is not None:
            yield b

    return _spread(recordings).mapInArrow(run, schema)


def _score_chunk(model, chunk: np.ndarray, min_samples: int, max_samples: int,
                 rms_floor: float) -> dict:
    """Statistics and validity of a chunk, and a valid one's logits."""
    n, zero, rms, peak = wav.chunk_stats(chunk)
    reason = validity(n, zero, rms, min_samples, max_samples, rms_floor)
    found = {"samples": n, "all_zero": zero, "rms": rms, "peak": peak,
             "reason": reason}
    return found | (_classify(model, chunk, peak) if reason == "Valid" else {})


def score_waveforms(chunks: DataFrame, model_factory: Callable,
                    min_samples: int = MIN_SAMPLES,
                    max_samples: int = MAX_SAMPLES,
                    rms_floor: float = RMS_FLOOR) -> DataFrame:
    """``chunks`` with their ``waveform`` replaced by its statistics, validity
    and logits or error.  The model is built once per task."""
    keep = [c for c in chunks.columns if c != "waveform"]
    schema = T.StructType([*chunks.select(*keep).schema, *T.StructType.fromDDL(
        "samples long, all_zero boolean, rms double, peak double, "
        "reason string, logits array<double>, error string")])

    def run(batches):
        model = model_factory()
        out = _Out(schema, rows=1024)
        for row, chunk in _iter_chunks(batches, "waveform", None, keep):
            b = out.add(**row, **_score_chunk(model, chunk, min_samples,
                                              max_samples, rms_floor))
            if b is not None:
                yield b
        b = out.flush()
        if b is not None:
            yield b

    return chunks.mapInArrow(run, schema)


def normalize_chunk(chunk: np.ndarray, peak: float | None) -> np.ndarray:
    """Divide by the absolute peak when it exceeds 1; otherwise unchanged."""
    c = np.asarray(chunk, dtype=np.float32)
    if peak is not None and peak > 1.0:
        return c / np.float32(peak)
    return c


def _classify(model, chunk: np.ndarray, peak: float | None) -> dict:
    try:
        z = np.asarray(model(normalize_chunk(chunk, peak), TARGET_RATE),
                       dtype=np.float64).ravel()
        if z.size == 0 or not np.all(np.isfinite(z)):
            return {"error": "model returned no finite logits"}
        return {"logits": [float(v) for v in z]}
    except Exception as exc:  # one segment fails, not the task
        msg = str(exc).splitlines()[0] if str(exc) else ""
        return {"error": f"{type(exc).__name__}: {msg}" if msg
                else type(exc).__name__}


# --- chunk-level stages ----------------------------------------------------

ChunkSource = Callable[[dict], np.ndarray]


def _iter_chunks(batches, samples: str, make_chunk: ChunkSource | None,
                 passthrough: list[str]):
    for batch in batches:
        names = (passthrough if make_chunk is None else batch.schema.names)
        values = [batch.column(n).to_pylist() for n in names]
        for i in range(batch.num_rows):
            row = {n: v[i] for n, v in zip(names, values)}
            if make_chunk is not None:
                chunk = make_chunk(row)
                row = {n: row[n] for n in passthrough}
            else:
                v = batch.column(samples)[i]
                chunk = (np.asarray(v.values.to_numpy(zero_copy_only=False),
                                    dtype=np.float32) if v.is_valid
                         else np.zeros(0, dtype=np.float32))
            yield row, chunk


def chunk_statistics(chunks: DataFrame, keep: list[str],
                     samples: str = "samples",
                     make_chunk: ChunkSource | None = None) -> DataFrame:
    """Sample count, all-zero flag, RMS and absolute peak of every chunk.

    Chunks come from the ``samples`` array column, or from ``make_chunk``
    called on each row inside the task (for chunks cut or synthesised on the
    executor).  The ``keep`` columns pass through.  Values are computed in
    64-bit floating point; RMS and peak are NULL for an empty chunk.
    """
    schema = T.StructType([chunks.schema[c] for c in keep] + [
        T.StructField("samples", T.LongType()),
        T.StructField("all_zero", T.BooleanType()),
        T.StructField("rms", T.DoubleType()),
        T.StructField("peak", T.DoubleType())])

    def run(batches):
        out = _Out(schema, rows=1024)
        for row, chunk in _iter_chunks(batches, samples, make_chunk, keep):
            n, zero, rms, peak = wav.chunk_stats(chunk)
            b = out.add(**row, samples=n, all_zero=zero, rms=rms, peak=peak)
            if b is not None:
                yield b
        b = out.flush()
        if b is not None:
            yield b

    return _spread(chunks).mapInArrow(run, schema)


def normalized_statistics(chunks: DataFrame, keep: list[str],
                          samples: str = "samples",
                          make_chunk: ChunkSource | None = None
                          ) -> DataFrame:
    """Peak before and after peak normalization, and the mean after it."""
    schema = T.StructType([chunks.schema[c] for c in keep] + [
        T.StructField("samples", T.LongType()),
        T.StructField("peak_before", T.DoubleType()),
        T.StructField("peak_after", T.DoubleType()),
        T.StructField("mean_after", T.DoubleType())])

    def run(batches):
        out = _Out(schema, rows=1024)
        for row, chunk in _iter_chunks(batches, samples, make_chunk, keep):
            n, _z, _r, peak = wav.chunk_stats(chunk)
            after, total = [], 0.0
            for piece in wav.stretches(chunk):
                normed = normalize_chunk(piece, peak)
                after.append(wav.chunk_stats(normed)[3])
                total += float(np.sum(normed, dtype=np.float64))
            after = float(np.max(after)) if n else None
            mean = total / n if n else None
            b = out.add(**row, samples=n, peak_before=peak, peak_after=after,
                        mean_after=mean)
            if b is not None:
                yield b
        b = out.flush()
        if b is not None:
            yield b

    return _spread(chunks).mapInArrow(run, schema)


def validation_reason(n="samples", all_zero="all_zero", rms="rms",
                      min_samples: int = MIN_SAMPLES,
                      max_samples: int = MAX_SAMPLES,
                      rms_floor: float = RMS_FLOOR):
    """Catalyst form of :func:`validity`."""
    n, z, r = F.col(n), F.col(all_zero), F.col(rms)
    return (F.when(n < min_samples, "Too short")
            .when(n > max_samples, "Too long")
            .when(z, "Silent segment")
            .when(r.isNull() | (r < rms_floor), "Signal too quiet")
            .otherwise("Valid"))
