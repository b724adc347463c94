"""Emotions of segments that are too long for the classifier.

Such a segment is cut into the fewest equal pieces that the classifier takes.
Its probabilities are the mean of those of its pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.columns import EMOTION_LABELS, is_finite, sample_index
from callscope.functions.emotion import TEMPERATURE
from callscope.operators import audio
from callscope.operators import samples as sm
from callscope.plans.emotion_job import probe_model
from callscope.plans.stored_audio import named_samples
from callscope.sources import sinks

KEY = "audio_filename"
TIMING = [KEY, "speaker", "start", "end"]


@dataclass
class LongSpeech:
    rows: DataFrame       # one per long segment
    rejects: DataFrame    # audio_filename, start, end, reason


def _same(names: list[str], left: str, right: str):
    same = F.lit(True)
    for name in names:
        same = same & F.col(f"{left}.{name}").eqNullSafe(
            F.col(f"{right}.{name}"))
    return same


def score_long_segments(segments: DataFrame, stored: DataFrame,
                        model_factory: Callable,
                        limit: int = audio.MAX_SAMPLES) -> LongSpeech:
    """Label every segment of more than ``limit`` samples; repeats are kept.

    Silent and very quiet pieces don't count, nor do pieces that the
    classifier fails on.  Without any that counts, the label is neutral with
    confidence 0.
    """
    size = sample_index("end") - sample_index("start")
    long = sinks.stage(segments.where(
        is_finite("start") & is_finite("end") & (size > limit)).select(
        *TIMING, "text"), "long-segments")
    samples = named_samples(stored, long.select(KEY).distinct())
    placed = sinks.stage(sm.place(long.select(*TIMING).distinct(), samples.rows),
                         "placed-long-segments")
    n, k, i = F.col("e") - F.col("s"), F.col("pieces"), F.col("i")
    pieces = placed.where("in_bounds").withColumn(
        "pieces", F.ceil(n / limit).cast("int")).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    pieces = pieces.select(
        *TIMING, "channel", "pieces",
        (F.col("s") + F.floor(i * n / k)).alias("s"),
        (F.col("s") + F.floor((i + 1) * n / k)).alias("e"))
    scored = audio.score_waveforms(sm.cut(pieces, samples.rows), model_factory,
                                   min_samples=0, max_samples=limit)
    top = F.array_max("logits")
    powers = F.transform("logits", lambda z: F.exp((z - top) / TEMPERATURE))
    total = F.aggregate("powers", F.lit(0.0), lambda a, p: a + p)
    chances = scored.withColumn("powers", powers).withColumn(
        "chance", F.transform("powers", lambda p: p / total))
    means = [F.avg(F.get("chance", F.lit(at))) for at in
             range(len(EMOTION_LABELS))]
    found = chances.groupBy(*TIMING, "pieces").agg(F.array(*means).alias("mean"))
    best = F.array_max("mean")
    label = F.get(F.array(*map(F.lit, EMOTION_LABELS)),
                  F.array_position("mean", best).cast("int") - 1)
    found = sinks.stage_large_rows(found.select(
        *TIMING, "pieces", F.coalesce(label, F.lit("neutral"))
        .alias("emotion_label"), F.coalesce(F.round(best, 2), F.lit(0.0))
        .alias("confidence")), "long-emotions")
    rows = long.alias("l").join(found.alias("f"), _same(TIMING, "l", "f")).select(
        "l.audio_filename", "l.speaker", "l.text", "l.start", "l.end",
        "f.pieces", "f.emotion_label", "f.confidence")
    outside = placed.where("NOT in_bounds").select(
        *TIMING, F.lit("out of bounds").alias("reason"))
    unread = long.select(*TIMING).distinct().join(
        placed.select(KEY).distinct(), KEY, "left_anti").join(
        samples.rejects, KEY, "left").select(*TIMING, F.coalesce(
            "reason", F.lit("no recording")).alias("reason"))
    return LongSpeech(rows, outside.unionByName(unread).drop("speaker"))


def fill_unscored(segments: DataFrame, stored: DataFrame, target: str,
                  model_factory: Callable) -> LongSpeech:
    """Score the long segments and put their emotions into the rows of
    ``target`` that hold the unscored fallback.  No rows are added, so calls
    without emotions stay pending."""
    probe_model(model_factory)
    run = score_long_segments(segments, stored, model_factory)
    rows = sinks.stage(run.rows, "long-rows")
    names = [KEY, "speaker", "text", "start", "end"]
    new = rows.withColumns({c: F.col(c).cast("float") for c in (
        "start", "end")}).groupBy(*names).agg(F.max(F.struct(
            F.col("confidence").cast("float").alias("confidence"),
            "emotion_label")).alias("new"))
    table = sinks.read_target(rows.sparkSession, target, schemas.EMOTIONS)
    filled = table.alias("t").join(new.alias("n"), _same(names, "t", "n")
                                   & (F.col("t.confidence") == 0), "left")
    sinks.swap(filled.select(*[
        F.coalesce(f"n.new.{c}", f"t.{c}").alias(c)
        if c in ("emotion_label", "confidence") else F.col(f"t.{c}")
        for c in schemas.EMOTIONS.names]), target, schemas.EMOTIONS)
    return LongSpeech(rows, run.rejects)
