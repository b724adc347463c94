"""Operators over diarized segments: loading, call sets, repeats, profiles.

Every function takes DataFrames and returns a DataFrame; none runs an action.
Grouping keys are the call key or the full segment identity, so hot calls
are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import (WORD_SPACE, is_finite, sample_index,
                                         speaker_channel, speaker_role,
                                         strip_ws, usable_times)
from callscope.operators.numbering import number_rows

KEY = "audio_filename"
IDENTITY = ["audio_filename", "speaker", "text", "start", "end"]


# --- loading -------------------------------------------------------------

def time_status():
    """First failing time rule of a segment row, or 'ok'."""
    s, e = F.col("start"), F.col("end")
    return (F.when(s.isNull() | e.isNull(), "null_time")
            .when(~is_finite(s) | ~is_finite(e), "non_finite_time")
            .when(s < 0, "negative_start")
            .when(e < s, "end_before_start")
            .otherwise("ok"))


def normalize_segments(raw: DataFrame) -> DataFrame:
    """Segments under the declared schema, with status, channel and role.

    A source without a speaker column reads 'PROVIDER' and one without a
    text column reads ''; NULL values themselves are kept.
    """
    cols = set(raw.columns)
    df = raw
    if "speaker" not in cols:
        df = df.withColumn("speaker", F.lit("PROVIDER"))
    if "text" not in cols:
        df = df.withColumn("text", F.lit(""))
    if "ingested_at" not in cols:
        df = df.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz"))
    return df.select(
        F.col("audio_filename").cast("string").alias("audio_filename"),
        F.col("speaker").cast("string").alias("speaker"),
        F.col("text").cast("string").alias("text"),
        F.col("start").try_cast("double").alias("start"),
        F.col("end").try_cast("double").alias("end"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    ).select("*", time_status().alias("status"),
             speaker_channel().alias("channel"),
             speaker_role().alias("role"))


LOAD_SEGMENTS_SQL = """
SELECT audio_filename, speaker, text, start, "end", ingested_at,
  CASE WHEN start IS NULL OR "end" IS NULL THEN 'null_time'
       WHEN NOT isfinite(start) OR NOT isfinite("end") THEN 'non_finite_time'
       WHEN start < 0 THEN 'negative_start'
       WHEN "end" < start THEN 'end_before_start' ELSE 'ok' END AS status,
  CAST(CASE WHEN upper(speaker) = 'LEFT' THEN 0 ELSE 1 END AS INTEGER) AS channel,
  CASE WHEN upper(trim(speaker)) IN ('LEFT', 'RIGHT') THEN upper(trim(speaker))
       ELSE 'OTHER' END AS role
FROM call_segments
"""


# --- call sets -----------------------------------------------------------

def distinct_calls(segments: DataFrame) -> DataFrame:
    """The set of call file names; names compare exactly."""
    return segments.select(KEY).distinct()


DISTINCT_CALLS_SQL = "SELECT DISTINCT audio_filename FROM call_segments"


def call_segment_counts(segments: DataFrame) -> DataFrame:
    """One row per call: its segment rows and earliest ingestion time."""
    return segments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("segments"),
        F.min("ingested_at").alias("first_ingested_at"))


def pending_calls(segments: DataFrame, done: DataFrame,
                  done_key: str = KEY) -> DataFrame:
    """Calls with segments and no row in ``done``.

    One row in the results table marks the whole call done.  Both sides are
    reduced to one row per call before the anti join, so the join reuses the
    aggregation's hash partitioning.
    """
    finished = done.select(F.col(done_key).alias(KEY)).distinct()
    return call_segment_counts(segments).join(finished, KEY, "left_anti")


PENDING_EMOTION_CALLS_SQL = """
SELECT audio_filename, count(*) AS segments, min(ingested_at) AS first_ingested_at
FROM call_segments
WHERE audio_filename NOT IN (SELECT audio_filename FROM emotion_results)
GROUP BY audio_filename
"""

PENDING_INSIGHT_CALLS_SQL = """
SELECT audio_filename, count(*) AS segments
FROM call_segments
WHERE audio_filename NOT IN (SELECT file_name FROM call_insights)
GROUP BY audio_filename
"""


def first_pending_calls(pending: DataFrame, max_calls: int) -> DataFrame:
    """The first ``max_calls`` pending calls by file name (0: all of them).

    With a limit, Spark takes the top rows per partition before merging, so
    only ``max_calls`` rows reach the final ordering step.
    """
    ordered = pending.select(KEY)
    if max_calls and max_calls > 0:
        ordered = ordered.orderBy(KEY).limit(max_calls)
        w = Window.orderBy(KEY)
        return ordered.select(F.row_number().over(w).cast("int")
                              .alias("position"), KEY)
    return number_rows(ordered, KEY, name="position").select(
        (F.col("position") + 1).cast("int").alias("position"), KEY)


PENDING_CALLS_LIMITED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY audio_filename) AS INTEGER) AS position,
       audio_filename
FROM (SELECT DISTINCT audio_filename FROM call_segments
      WHERE audio_filename NOT IN (SELECT audio_filename FROM emotion_results))
ORDER BY audio_filename LIMIT 100
"""


def commit_groups(pending: DataFrame, calls_per_commit: int = 5
                  ) -> DataFrame:
    """Number pending calls, by name, into groups of ``calls_per_commit``.

    Every group but the last is full, and a call is never split.
    """
    if calls_per_commit < 1:
        raise ValueError("calls_per_commit must be at least 1")
    idx = number_rows(pending.select(KEY, "segments"), KEY, name="_i")
    return idx.select(
        KEY, (F.col("_i") / F.lit(calls_per_commit)).cast("int")
        .alias("commit_group"), "segments")


# --- per-row derivations ---------------------------------------------------

def sample_bounds(segments: DataFrame) -> DataFrame:
    """Start and end sample indices at 16 kHz, truncated toward zero."""
    s, e = sample_index("start"), sample_index("end")
    return segments.select(KEY, "start", "end", s.alias("start_sample"),
                           e.alias("end_sample"),
                           (e - s).alias("samples"))


SAMPLE_BOUNDS_SQL = """
SELECT audio_filename, start, "end",
  CASE WHEN isfinite(start) THEN CAST(trunc(start * 16000.0) AS BIGINT) END AS start_sample,
  CASE WHEN isfinite("end") THEN CAST(trunc("end" * 16000.0) AS BIGINT) END AS end_sample,
  CASE WHEN isfinite(start) AND isfinite("end")
       THEN CAST(trunc("end" * 16000.0) AS BIGINT) - CAST(trunc(start * 16000.0) AS BIGINT) END AS samples
FROM call_segments
"""


def truncate_text(segments: DataFrame, short: int = 350, long: int = 3000
                  ) -> DataFrame:
    """Text cut to the emotion-table and prompt limits, in code points."""
    t = F.col("text")
    return segments.select(
        KEY, "start", "end", F.substring(t, 1, short).alias(f"text_{short}"),
        F.substring(t, 1, long).alias(f"text_{long}"),
        (F.char_length(t) > short).alias("was_cut"))


TRUNCATE_SEGMENT_TEXT_SQL = """
SELECT audio_filename, start, "end", substring(text, 1, 350) AS text_350,
       substring(text, 1, 3000) AS text_3000, length(text) > 350 AS was_cut
FROM call_segments
"""


def text_flags(segments: DataFrame, max_chars: int = 3000) -> DataFrame:
    """Why a segment text would not help the language model, or 'ok'."""
    t = F.col("text")
    chars = F.char_length(t).cast("int")
    flag = (F.when(t.isNull(), "null")
            .when(t.rlike(r"^\s*$"), "blank")
            .when(F.lower(strip_ws(t)) == "[inaudible]", "inaudible")
            .when(chars > max_chars, "long")
            .when(t.rlike(r"^\s") | t.rlike(r"\s$"), "padded")
            .when(t.rlike("[\\n\\r]"), "multiline")
            .otherwise("ok"))
    return segments.select(KEY, "start", "end", chars.alias("chars"),
                           flag.alias("flag"),
                           t.rlike("[^\\x00-\\x7F]").alias("non_ascii"))


SEGMENT_TEXT_FLAGS_SQL = r"""
SELECT audio_filename, start, "end", CAST(length(text) AS INTEGER) AS chars,
  CASE WHEN text IS NULL THEN 'null'
       WHEN regexp_matches(text, '^[ \t\n\r\f\v]*$') THEN 'blank'
       WHEN lower(regexp_replace(text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) = '[inaudible]' THEN 'inaudible'
       WHEN length(text) > 3000 THEN 'long'
       WHEN regexp_matches(text, '^[ \t\n\r\f\v]') OR regexp_matches(text, '[ \t\n\r\f\v]$') THEN 'padded'
       WHEN regexp_matches(text, '[\n\r]') THEN 'multiline'
       ELSE 'ok' END AS flag,
  regexp_matches(text, '[^\x00-\x7F]') AS non_ascii
FROM call_segments
"""


# --- repeats and deduplication -----------------------------------------

def segment_repeats(segments: DataFrame) -> DataFrame:
    """Segment identities delivered more than once.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (segments.groupBy(*IDENTITY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("ingested_at").alias("distinct_ingest"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("copies") > 1))


SEGMENT_REPEATS_SQL = """
SELECT audio_filename, speaker, text, start, "end", count(*) AS copies,
       count(DISTINCT ingested_at) AS distinct_ingest,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM call_segments GROUP BY ALL HAVING count(*) > 1
"""


def dedup_segments(segments: DataFrame) -> DataFrame:
    """One row per segment identity, keeping the earliest delivery time."""
    return segments.groupBy(*IDENTITY).agg(
        F.min("ingested_at").alias("ingested_at"))


DEDUP_SEGMENTS_SQL = """
SELECT audio_filename, speaker, text, start, "end", min(ingested_at) AS ingested_at
FROM call_segments GROUP BY ALL
"""


# --- profiles --------------------------------------------------------------

def call_segment_profile(segments: DataFrame) -> DataFrame:
    """Per call: rows, distinct rows, bad times, usable span, late rows.

    Rows are first reduced to distinct rows with their multiplicity, so a
    hot call is combined map-side; late rows need the call's earliest
    ingestion time, joined back from a one-row-per-call table.
    """
    cols = IDENTITY + ["ingested_at"]
    s, e = F.col("start"), F.col("end")
    bad = (~is_finite(s) | ~is_finite(e) | (s < 0) | (e < s))
    grouped = segments.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_call = grouped.groupBy(KEY).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(bad, F.col("_n")).otherwise(0)).alias("bad_time"),
        F.min(F.when(usable_times(), s)).alias("first_start"),
        F.max(F.when(usable_times(), e)).alias("last_end"),
        F.min("ingested_at").alias("first_ingested_at"))
    late = (grouped.join(per_call.select(KEY, "first_ingested_at"), KEY)
            .where(F.col("ingested_at") > F.col("first_ingested_at")
                   + F.expr("INTERVAL 24 HOURS"))
            .groupBy(KEY).agg(F.sum("_n").alias("late_rows")))
    return (per_call.join(late, KEY, "left")
            .select(KEY, "rows", "distinct_rows", "bad_time", "first_start",
                    "last_end",
                    F.coalesce("late_rows", F.lit(0)).cast("long")
                    .alias("late_rows"), "first_ingested_at"))


CALL_SEGMENT_PROFILE_SQL = """
WITH f AS (SELECT audio_filename, min(ingested_at) AS fi FROM call_segments GROUP BY 1)
SELECT s.audio_filename, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT speaker, text, start, "end", ingested_at
     FROM call_segments d WHERE d.audio_filename = s.audio_filename)) AS distinct_rows,
  count(*) FILTER (WHERE start IS NULL OR "end" IS NULL OR NOT isfinite(start)
     OR NOT isfinite("end") OR start < 0 OR "end" < start) AS bad_time,
  min(start) FILTER (WHERE isfinite(start) AND isfinite("end") AND start >= 0 AND start <= "end") AS first_start,
  max("end") FILTER (WHERE isfinite(start) AND isfinite("end") AND start >= 0 AND start <= "end") AS last_end,
  count(*) FILTER (WHERE s.ingested_at > f.fi + INTERVAL 24 HOUR) AS late_rows,
  min(ingested_at) AS first_ingested_at
FROM call_segments s JOIN f USING (audio_filename)
GROUP BY s.audio_filename
"""


def speaker_label_profile(segments: DataFrame) -> DataFrame:
    """Raw speaker labels with their row and call counts, channel and role."""
    return segments.groupBy("speaker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("calls")).select(
        "speaker", "rows", "calls", speaker_channel().alias("channel"),
        speaker_role().alias("role"))


SPEAKER_LABEL_PROFILE_SQL = """
SELECT speaker, count(*) AS rows, count(DISTINCT audio_filename) AS calls,
  CAST(CASE WHEN upper(speaker) = 'LEFT' THEN 0 ELSE 1 END AS INTEGER) AS channel,
  CASE WHEN upper(trim(speaker)) IN ('LEFT', 'RIGHT') THEN upper(trim(speaker)) ELSE 'OTHER' END AS role
FROM call_segments GROUP BY speaker
"""


def word_count(text="text"):
    """Maximal runs of non-white-space characters; NULL text has none."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.size(F.filter(F.split(t, WORD_SPACE + "+"),
                                      lambda w: w != "")), F.lit(0))


def words_per_speaker(segments: DataFrame) -> DataFrame:
    """Utterances, words and empty utterances per call and speaker role."""
    w = word_count()
    return (segments.select(KEY, speaker_role().alias("role"),
                            w.alias("_w"))
            .groupBy(KEY, "role").agg(
                F.count(F.lit(1)).alias("utterances"),
                F.sum("_w").cast("long").alias("words"),
                F.count_if(F.col("_w") == 0).alias("empty")))


WORDS_PER_SPEAKER_SQL = r"""
WITH t AS (SELECT audio_filename,
  CASE WHEN upper(trim(speaker)) IN ('LEFT', 'RIGHT') THEN upper(trim(speaker)) ELSE 'OTHER' END AS role,
  coalesce(len(list_filter(regexp_split_to_array(text, '[ \t\n\r]+'), lambda x: x <> '')), 0) AS w
  FROM call_segments)
SELECT audio_filename, role, count(*) AS utterances, CAST(sum(w) AS BIGINT) AS words,
       count(*) FILTER (WHERE w = 0) AS empty
FROM t GROUP BY ALL
"""


def duration_quantiles(segments: DataFrame, accuracy: int = 10000
                       ) -> DataFrame:
    """Approximate p50, p90 and p99 of segment duration per speaker role.

    ``percentile_approx`` keeps a bounded summary per role and merges them,
    so its rank error is at most n / accuracy.
    """
    dur = F.col("end") - F.col("start")
    rows = segments.where(is_finite("start") & is_finite("end")
                          & (F.col("end") > F.col("start"))).select(
        speaker_role().alias("role"), dur.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"),
        F.avg(F.when((F.col("d") >= 1.0) & (F.col("d") <= 7.5), 1.0)
              .otherwise(0.0)).alias("share_scorable")).select(
        "role", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"), "share_scorable")


def approx_daily_calls(segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct calls per day of ingestion.

    HyperLogLog sketches are built per partition and merged, so the distinct
    count never shuffles the call names themselves.
    """
    return (segments.groupBy(F.col("ingested_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("segments"),
                 F.approx_count_distinct(KEY, rsd).alias("approx_calls")))


def segment_manifest(segments: DataFrame, pending: DataFrame) -> DataFrame:
    """Pending calls with their segments packed in one ordered list.

    Order: start, end, speaker, text ascending with NULLs last; segment_id
    is the 1-based position and identifies a row within its call.
    """
    rows = segments.join(pending.select(KEY), KEY, "left_semi")
    item = F.struct(
        F.col("start").isNull().alias("k0"), F.col("start").alias("k1"),
        F.col("end").isNull().alias("k2"), F.col("end").alias("k3"),
        F.col("speaker").isNull().alias("k4"), F.col("speaker").alias("k5"),
        F.col("text").isNull().alias("k6"), F.col("text").alias("k7"))
    packed = rows.groupBy(KEY).agg(F.array_sort(F.collect_list(item))
                                   .alias("_items"))
    segs = F.transform(F.col("_items"), lambda x, i: F.struct(
        (i + 1).cast("int").alias("segment_id"), x["k5"].alias("speaker"),
        x["k7"].alias("text"), x["k1"].alias("start"), x["k3"].alias("end")))
    return packed.select(KEY, segs.alias("segments"))
