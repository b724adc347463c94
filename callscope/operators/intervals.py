"""Speech-interval analytics: talk time, silences and crosstalk.

Intervals are cut at fixed time buckets of ``bucket_s`` seconds before any
ordering, so a call with a huge number of segments is spread over many
(call, bucket) groups and tasks.  Windows run only within a bucket, plus one
window over the per-bucket summaries of a call, which has one row per
bucket of that call's span, not one per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import speaker_role, usable_times

KEY = "audio_filename"
BUCKET_S = 30.0


def usable_intervals(segments: DataFrame) -> DataFrame:
    """Rows with finite times and 0 <= start <= end, with the speaker role."""
    return segments.where(usable_times()).select(
        KEY, "speaker", "text", "start", "end", "ingested_at",
        speaker_role().alias("role"))


def _bucketed(df: DataFrame, bucket_s: float) -> DataFrame:
    """One row per (interval, bucket it touches), clipped to the bucket."""
    w = F.lit(float(bucket_s))
    first = F.floor(F.col("start") / w)
    last = F.floor(F.col("end") / w)
    out = df.withColumn("bucket", F.explode(F.sequence(first, last)))
    lo, hi = F.col("bucket") * w, (F.col("bucket") + 1) * w
    return out.withColumn("cs", F.greatest(F.col("start"), lo)).withColumn(
        "ce", F.least(F.col("end"), hi))


def _pieces(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge clipped intervals into disjoint pieces within each key group.

    A row opens a new piece when its start lies after the largest end of
    all earlier rows of the group (touching intervals merge).
    """
    w = Window.partitionBy(*keys).orderBy("cs", "ce")
    before = F.max("ce").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = df.withColumn("_new", F.when(
        before.isNull() | (F.col("cs") > before), 1).otherwise(0))
    numbered = flagged.withColumn("_piece", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_piece").agg(
        F.min("cs").alias("ps"), F.max("ce").alias("pe"))


def talk_time(segments: DataFrame, bucket_s: float = BUCKET_S) -> DataFrame:
    """Seconds each side spoke (union of its intervals) and their overlap."""
    rows = (usable_intervals(segments)
            .where(F.col("role").isin("LEFT", "RIGHT"))
            .select(KEY, "role", "start", "end").distinct())
    pieces = _pieces(_bucketed(rows, bucket_s), [KEY, "role", "bucket"])
    length = pieces.groupBy(KEY).agg(
        F.sum(F.when(F.col("role") == "LEFT", F.col("pe") - F.col("ps"))
              .otherwise(0.0)).alias("left_seconds"),
        F.sum(F.when(F.col("role") == "RIGHT", F.col("pe") - F.col("ps"))
              .otherwise(0.0)).alias("right_seconds"))
    left = pieces.where(F.col("role") == "LEFT").select(
        KEY, "bucket", F.col("ps").alias("ls"), F.col("pe").alias("le"))
    right = pieces.where(F.col("role") == "RIGHT").select(
        F.col(KEY).alias("_call"), F.col("bucket").alias("_bucket"),
        F.col("ps").alias("rs"), F.col("pe").alias("re"))
    # Segments without a file name count as one call, here as in the sums.
    same_call = F.col(KEY).eqNullSafe(F.col("_call"))
    # Pieces of one side are disjoint, so the positive pairwise overlaps of
    # LEFT and RIGHT pieces in a bucket add up to the intersection.
    ov = F.least("le", "re") - F.greatest("ls", "rs")
    inter = (left.join(right, same_call & (F.col("bucket") == F.col("_bucket")))
             .where(F.least("le", "re") > F.greatest("ls", "rs"))
             .groupBy("_call").agg(F.sum(ov).alias("overlap_seconds")))
    return length.join(inter, same_call, "left").select(
        KEY, "left_seconds", "right_seconds",
        F.coalesce("overlap_seconds", F.lit(0.0)).alias("overlap_seconds"))


TALK_TIME_BY_SPEAKER_SQL = """
WITH u AS (SELECT DISTINCT audio_filename,
             upper(trim(speaker)) AS role, start, "end" FROM call_segments
           WHERE isfinite(start) AND isfinite("end") AND start >= 0 AND start <= "end"
             AND upper(trim(speaker)) IN ('LEFT', 'RIGHT')),
a AS (SELECT audio_filename, role AS g, start, "end" FROM u
      UNION ALL SELECT audio_filename, 'BOTH', start, "end" FROM u),
m AS (SELECT *, max("end") OVER (PARTITION BY audio_filename, g ORDER BY start, "end"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM a),
c AS (SELECT audio_filename, g, sum(greatest(0, "end" - greatest(start, coalesce(pm, start)))) AS len
      FROM m GROUP BY ALL)
SELECT audio_filename,
  coalesce(max(len) FILTER (WHERE g = 'LEFT'), 0) AS left_seconds,
  coalesce(max(len) FILTER (WHERE g = 'RIGHT'), 0) AS right_seconds,
  coalesce(max(len) FILTER (WHERE g = 'LEFT'), 0) + coalesce(max(len) FILTER (WHERE g = 'RIGHT'), 0)
    - max(len) FILTER (WHERE g = 'BOTH') AS overlap_seconds
FROM c GROUP BY audio_filename
"""


def longest_silence(segments: DataFrame, bucket_s: float = BUCKET_S,
                    long_gap_s: float = 5.0) -> DataFrame:
    """Per call: the longest stretch without speech, gaps over ``long_gap_s``
    seconds, and the span from the first start to the last end."""
    rows = usable_intervals(segments).select(KEY, "start", "end").distinct()
    pieces = _pieces(_bucketed(rows, bucket_s), [KEY, "bucket"])
    # Gaps inside a bucket: between consecutive pieces of that bucket.
    wb = Window.partitionBy(KEY, "bucket").orderBy("ps")
    inner = pieces.withColumn("_gap", F.col("ps") - F.lag("pe").over(wb))
    per_bucket = inner.groupBy(KEY, "bucket").agg(
        F.min("ps").alias("bs"), F.max("pe").alias("be"),
        F.max("_gap").alias("_g"),
        F.count_if(F.col("_gap") > long_gap_s).alias("_n"))
    # Gaps across buckets: one row per non-empty bucket of the call.
    wc = Window.partitionBy(KEY).orderBy("bucket")
    cross = per_bucket.withColumn("_x", F.col("bs") - F.lag("be").over(wc))
    xgap = F.when(F.col("_x") > 0, F.col("_x"))
    return cross.groupBy(KEY).agg(
        F.greatest(F.coalesce(F.max("_g"), F.lit(0.0)),
                   F.coalesce(F.max(xgap), F.lit(0.0))).alias("longest_gap"),
        (F.sum("_n") + F.count_if(xgap > long_gap_s)).cast("long")
        .alias("gaps_over_5s"),
        (F.max("be") - F.min("bs")).alias("speech_span"))


LONGEST_SILENCE_SQL = """
WITH u AS (SELECT DISTINCT audio_filename, start, "end" FROM call_segments
           WHERE isfinite(start) AND isfinite("end") AND start >= 0 AND start <= "end"),
m AS (SELECT *, max("end") OVER (PARTITION BY audio_filename ORDER BY start, "end"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM u),
g AS (SELECT audio_filename, start, "end", CASE WHEN start > pm THEN start - pm END AS gap FROM m)
SELECT audio_filename, coalesce(max(gap), 0) AS longest_gap,
  count(*) FILTER (WHERE gap > 5) AS gaps_over_5s, max("end") - min(start) AS speech_span
FROM g GROUP BY audio_filename
"""


def crosstalk(segments: DataFrame, bucket_s: float = BUCKET_S) -> DataFrame:
    """Every pair of a LEFT and a RIGHT segment of a call that overlap.

    Both sides are cut into time buckets and joined on (call, bucket); a
    pair is reported only in the bucket holding the start of its overlap,
    so each pair appears once.
    """
    rows = usable_intervals(segments).distinct()
    b = _bucketed(rows, bucket_s)
    left = b.where(F.col("role") == "LEFT").select(
        KEY, "bucket", F.col("start").alias("left_start"),
        F.col("end").alias("left_end"))
    right = b.where(F.col("role") == "RIGHT").select(
        KEY, "bucket", F.col("start").alias("right_start"),
        F.col("end").alias("right_end"))
    lo = F.greatest("left_start", "right_start")
    hi = F.least("left_end", "right_end")
    pairs = (left.join(right, [KEY, "bucket"])
             .where((hi > lo)
                    & (F.floor(lo / F.lit(float(bucket_s))) == F.col("bucket"))))
    return pairs.select(KEY, "left_start", "left_end", "right_start",
                        "right_end", (hi - lo).alias("overlap"))


CROSSTALK_OVERLAPS_SQL = """
WITH u AS (SELECT DISTINCT audio_filename, speaker, text, start, "end", ingested_at,
             upper(trim(speaker)) AS role FROM call_segments
           WHERE isfinite(start) AND isfinite("end") AND start >= 0 AND start <= "end")
SELECT l.audio_filename, l.start AS left_start, l."end" AS left_end,
  r.start AS right_start, r."end" AS right_end,
  least(l."end", r."end") - greatest(l.start, r.start) AS overlap
FROM u l JOIN u r ON l.audio_filename = r.audio_filename
WHERE l.role = 'LEFT' AND r.role = 'RIGHT'
  AND least(l."end", r."end") - greatest(l.start, r.start) > 0
"""
