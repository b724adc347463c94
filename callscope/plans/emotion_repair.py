"""Repairing the emotion table: every segment of its calls once.

Calls that were committed twice lose their repeats, and segments that were
missed or arrived after their call was scored are scored now.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.columns import is_finite
from callscope.plans import emotion_job
from callscope.sources import sinks

KEY = "audio_filename"
#: What makes a segment; times are 32-bit floats, and NULLs are equal.
SEGMENT = [KEY, "speaker", "text", "start", "end"]


@dataclass
class Repair:
    rows: DataFrame           # the table after the repair
    report: DataFrame         # audio_filename, removed, added
    old_contents: str | None  # where a Parquet table's old contents are kept


def latest_rows(emotions: DataFrame) -> DataFrame:
    """One row per segment: the latest, then the most confident, then the one
    with the smallest label."""
    best = emotions.groupBy(*SEGMENT, "processing_timestamp", "confidence"
                            ).agg(F.min("emotion_label").alias("emotion_label"))
    row = F.struct("processing_timestamp", "confidence", "emotion_label")
    return best.groupBy(*SEGMENT).agg(F.max(row).alias("_row")).select(
        *SEGMENT, "_row.*").select(*schemas.EMOTIONS.names)


def missing_segments(segments: DataFrame, emotions: DataFrame) -> DataFrame:
    """Distinct segments with finite times that have no emotion row although
    their call has some."""
    rows = segments.where(is_finite("start") & is_finite("end")).select(
        *SEGMENT).distinct().join(emotions.select(KEY).distinct(), KEY,
                                  "left_semi")
    known = emotions.select(*[F.col(c).alias(f"_{c}") for c in SEGMENT])
    same = F.lit(True)
    for c in SEGMENT:
        own = F.col(c).cast("float") if c in ("start", "end") else F.col(c)
        same = same & own.eqNullSafe(F.col(f"_{c}"))
    return rows.join(known, same, "left_anti")


def repair_emotions(spark: SparkSession, segments: DataFrame, target: str,
                    load: emotion_job.Loader, model_factory: Callable,
                    fetch=None, clock: Callable[[], str] =
                    emotion_job.utc_timestamp, **validation) -> Repair:
    """Replace the contents of ``target`` by the repaired ones.

    Only missing segments go to the model.  Those outside their recording, or
    without a readable one, are not added.  Repairing again changes nothing.
    """
    emotion_job.probe_model(model_factory)
    current = sinks.read_target(spark, target, schemas.EMOTIONS)
    kept = sinks.stage(latest_rows(current), "repair-kept")
    missing = sinks.stage(missing_segments(segments, kept), "repair-missing")
    calls = missing.select(KEY).distinct()
    scores = emotion_job.score_calls(missing, calls, load, model_factory,
                                     fetch, **validation)
    scored = emotion_job.attach_scores(missing, calls, scores).where(
        F.col("in_bounds")).select(*SEGMENT, *emotion_job.label_columns())
    # Of segments that differ in less than a float can hold, the first stays.
    first = F.min(F.struct("start", "end", "emotion_label", "confidence"))
    added = sinks.stage(scored.groupBy(
        KEY, "speaker", "text", F.col("start").cast("float").alias("_s"),
        F.col("end").cast("float").alias("_e")).agg(first.alias("_row")).select(
        KEY, "speaker", "text", F.col("_s").alias("start"),
        F.col("_e").alias("end"), "_row.emotion_label", "_row.confidence",
        F.lit(clock()).alias("processing_timestamp")), "repair-added")

    def change(df, removed, new):
        return df.select(KEY, F.lit(removed).alias("removed"),
                         F.lit(new).alias("added"))

    report = sinks.stage(
        change(current, 1, 0).unionByName(change(kept, -1, 0))
        .unionByName(change(added, 0, 1)).groupBy(KEY)
        .agg(F.sum("removed").alias("removed"), F.sum("added").alias("added"))
        .where((F.col("removed") > 0) | (F.col("added") > 0)), "repair-report")
    old = sinks.swap(kept.unionByName(added), target, schemas.EMOTIONS)
    return Repair(sinks.read_target(spark, target, schemas.EMOTIONS), report,
                  old)
