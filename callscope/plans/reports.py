"""Reports that combine acoustic emotions, insights, segments and registry.

Each report reduces its inputs to one row per call before joining, so every
join is between tables keyed by the call and reuses the aggregation's
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import (file_name_of, is_distress, is_finite,
                                         norm_value, speaker_role)
from callscope.operators.emotions import emotion_set, scored
from callscope.operators.insights import (call_topics, norm_value_sql,
                                          registry_providers)
from callscope.operators.segments import pending_calls

KEY = "audio_filename"
FILE = "file_name"


# --- acoustic and text signals per call ----------------------------------

def emotion_signals(emotions: DataFrame) -> DataFrame:
    """Per call: scored segments, scored patient segments, distress rows."""
    patient = scored() & (speaker_role() == "RIGHT")
    return emotion_set(emotions).groupBy(KEY).agg(
        F.count_if(scored()).alias("scored_segments"),
        F.count_if(patient).alias("patient_segments"),
        F.count_if(patient & is_distress()).alias("distress_rows"))


def unresolved_flag(col="issue_resolved"):
    """Aggregate: true if any row says no/false, else false if any says
    yes/true, else NULL."""
    v = norm_value(col)
    return (F.when(F.bool_or(v.isin("no", "false")), F.lit(True))
            .when(F.bool_or(v.isin("yes", "true")), F.lit(False)))


def insight_signals(insights: DataFrame) -> DataFrame:
    """Per call: insight rows and whether the issue was left unresolved."""
    return insights.groupBy(F.col(FILE).alias(KEY)).agg(
        F.count(F.lit(1)).alias("insight_rows"),
        unresolved_flag().alias("unresolved"))


def share(num, den):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def call_overview(emotions: DataFrame, insights: DataFrame) -> DataFrame:
    """One row per call in either table, with both signals."""
    z = F.lit(0).cast("long")
    joined = emotion_signals(emotions).join(insight_signals(insights), KEY,
                                            "full")
    return joined.select(
        KEY, F.coalesce("scored_segments", z).alias("scored_segments"),
        F.coalesce("patient_segments", z).alias("patient_segments"),
        share("distress_rows", "patient_segments").alias("distress_share"),
        F.coalesce("insight_rows", z).alias("insight_rows"), "unresolved")


_ROLE = ("CASE WHEN upper(trim(speaker)) IN ('LEFT', 'RIGHT') "
         "THEN upper(trim(speaker)) ELSE 'OTHER' END")
_NORM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

EMOTION_SIGNALS_SQL = f"""
SELECT audio_filename,
  count(*) FILTER (WHERE confidence > 0) AS scored_segments,
  count(*) FILTER (WHERE confidence > 0 AND {_ROLE} = 'RIGHT') AS patient_segments,
  count(*) FILTER (WHERE confidence > 0 AND {_ROLE} = 'RIGHT'
    AND emotion_label IN ('angry', 'upset', 'fearful', 'sad')) AS distress_rows
FROM (SELECT DISTINCT * FROM emotion_results) GROUP BY 1
"""

INSIGHT_SIGNALS_SQL = f"""
SELECT file_name AS audio_filename, count(*) AS insight_rows,
  CASE WHEN bool_or({_NORM.format(c='issue_resolved')} IN ('no', 'false')) THEN true
       WHEN bool_or({_NORM.format(c='issue_resolved')} IN ('yes', 'true')) THEN false END AS unresolved
FROM call_insights GROUP BY 1
"""

CALL_OVERVIEW_SQL = f"""
WITH e AS ({EMOTION_SIGNALS_SQL}), i AS ({INSIGHT_SIGNALS_SQL})
SELECT coalesce(e.audio_filename, i.audio_filename) AS audio_filename,
  coalesce(e.scored_segments, 0) AS scored_segments,
  coalesce(e.patient_segments, 0) AS patient_segments,
  CASE WHEN e.patient_segments > 0 THEN e.distress_rows / e.patient_segments END AS distress_share,
  coalesce(i.insight_rows, 0) AS insight_rows, i.unresolved
FROM e FULL OUTER JOIN i ON e.audio_filename = i.audio_filename
"""


def followup_priority(overview: DataFrame, k: int = 50) -> DataFrame:
    """The k calls most in need of follow-up, ranked.

    Unresolved first, then highest distress share (NULLs last), then file
    name.  ``limit`` after ``orderBy`` runs as a per-partition top-k, so only
    k rows per partition are merged.
    """
    order = [F.when(F.col("unresolved"), 0).otherwise(1),
             F.col("distress_share").desc_nulls_last(), F.col(KEY)]
    top = overview.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY,
                      "unresolved", "distress_share", "scored_segments")


FOLLOWUP_PRIORITY_SQL = f"""
WITH o AS ({CALL_OVERVIEW_SQL})
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN unresolved THEN 0 ELSE 1 END,
         distress_share DESC NULLS LAST, audio_filename) AS INTEGER) AS rank,
  audio_filename, unresolved, distress_share, scored_segments
FROM o ORDER BY rank LIMIT 50
"""


# --- providers -------------------------------------------------------------

def provider_scorecard(metadata: DataFrame, insights: DataFrame,
                       emotions: DataFrame) -> DataFrame:
    """Per provider: calls with insights, unresolved, negative patient
    sentiment and the acoustic patient distress share."""
    prov = registry_providers(metadata).withColumnRenamed("name", KEY)
    ins = insights.groupBy(F.col(FILE).alias(KEY)).agg(
        unresolved_flag().alias("unresolved"),
        F.bool_or(norm_value("patient_sentiment") == "negative")
        .alias("negative"))
    calls = prov.join(ins, KEY).join(emotion_signals(emotions), KEY, "left")
    return calls.groupBy("provider").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("unresolved")).alias("unresolved"),
        F.count_if(F.col("negative")).alias("negative_patient"),
        F.sum("distress_rows").alias("_d"),
        F.sum("patient_segments").alias("_p")).select(
        "provider", "calls", "unresolved", "negative_patient",
        share("_d", "_p").alias("distress_share"))


_PROVIDER_SQL = """
WITH r AS (SELECT name, CASE WHEN regexp_full_match(upper(trim(op_id)), '[0-9]+')
             THEN 'P' || upper(trim(op_id)) ELSE upper(trim(op_id)) END AS p FROM call_metadata),
prov AS (SELECT name, min(p) AS provider FROM r WHERE p IS NOT NULL GROUP BY name
         HAVING count(DISTINCT p) = 1)
"""

PROVIDER_SCORECARD_SQL = _PROVIDER_SQL + f""",
i AS (SELECT file_name AS audio_filename,
  CASE WHEN bool_or({_NORM.format(c='issue_resolved')} IN ('no', 'false')) THEN true
       WHEN bool_or({_NORM.format(c='issue_resolved')} IN ('yes', 'true')) THEN false END AS unresolved,
  bool_or({_NORM.format(c='patient_sentiment')} = 'negative') AS negative
  FROM call_insights GROUP BY 1),
e AS ({EMOTION_SIGNALS_SQL})
SELECT prov.provider, count(*) AS calls, count(*) FILTER (WHERE i.unresolved) AS unresolved,
  count(*) FILTER (WHERE i.negative) AS negative_patient,
  CASE WHEN sum(e.patient_segments) > 0 THEN sum(e.distress_rows) / sum(e.patient_segments) END AS distress_share
FROM prov JOIN i ON prov.name = i.audio_filename
LEFT JOIN e ON e.audio_filename = prov.name
GROUP BY prov.provider
"""


def provider_emotion_profile(metadata: DataFrame, emotions: DataFrame
                             ) -> DataFrame:
    """Distribution of emotions in each provider's own voice."""
    prov = registry_providers(metadata).withColumnRenamed("name", KEY)
    rows = (emotion_set(emotions)
            .where(scored() & (speaker_role() == "LEFT"))
            .join(prov, KEY).groupBy("provider", "emotion_label")
            .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("provider")
    return rows.select("provider", "emotion_label", "rows",
                       (F.col("rows") / F.sum("rows").over(w)).alias("share"))


PROVIDER_EMOTION_PROFILE_SQL = _PROVIDER_SQL + f""",
e AS (SELECT DISTINCT * FROM emotion_results),
x AS (SELECT prov.provider, e.emotion_label, count(*) AS rows FROM e
      JOIN prov ON prov.name = e.audio_filename
      WHERE e.confidence > 0 AND {_ROLE} = 'LEFT' GROUP BY ALL)
SELECT provider, emotion_label, rows, rows / sum(rows) OVER (PARTITION BY provider) AS share FROM x
"""


# --- topics and sentiment against distress ---------------------------------

def distress_level(share_col="distress_share", has_col="_has"):
    s = F.col(share_col)
    return (F.when(F.col(has_col).isNull() | s.isNull(), "unknown")
            .when(s == 0, "none").when(s < 0.5, "some").otherwise("high"))


def sentiment_vs_distress(insights: DataFrame, emotions: DataFrame
                          ) -> DataFrame:
    """Calls per (patient sentiment from the model, acoustic distress level)."""
    pairs = insights.select(
        F.col(FILE).alias(KEY),
        F.coalesce(norm_value("patient_sentiment"), F.lit("unknown"))
        .alias("sentiment")).distinct()
    sig = emotion_signals(emotions).select(
        KEY, share("distress_rows", "patient_segments")
        .alias("distress_share"), F.lit(True).alias("_has"))
    return (pairs.join(sig, KEY, "left")
            .select("sentiment", distress_level().alias("distress"))
            .groupBy("sentiment", "distress")
            .agg(F.count(F.lit(1)).alias("calls")))


SENTIMENT_VS_DISTRESS_SQL = f"""
WITH p AS (SELECT DISTINCT file_name, coalesce({_NORM.format(c='patient_sentiment')}, 'unknown') AS sentiment
           FROM call_insights),
e AS ({EMOTION_SIGNALS_SQL})
SELECT sentiment,
  CASE WHEN e.audio_filename IS NULL OR e.patient_segments = 0 THEN 'unknown'
       WHEN e.distress_rows = 0 THEN 'none'
       WHEN e.distress_rows / e.patient_segments < 0.5 THEN 'some' ELSE 'high' END AS distress,
  count(*) AS calls
FROM p LEFT JOIN e ON e.audio_filename = p.file_name GROUP BY ALL
"""


def distress_by_topic(insights: DataFrame, emotions: DataFrame) -> DataFrame:
    """Acoustic patient distress of the calls of each model-reported topic."""
    pairs = call_topics(insights).withColumnRenamed(FILE, KEY)
    z = F.lit(0).cast("long")
    return (pairs.join(emotion_signals(emotions), KEY, "left")
            .groupBy("topic").agg(
                F.count(F.lit(1)).alias("calls"),
                F.coalesce(F.sum("patient_segments"), z)
                .alias("patient_segments"),
                F.coalesce(F.sum("distress_rows"), z).alias("distress_rows"))
            .select("topic", "calls", "patient_segments", "distress_rows",
                    share("distress_rows", "patient_segments")
                    .alias("distress_share")))


DISTRESS_BY_TOPIC_SQL = f"""
WITH p AS (SELECT DISTINCT file_name, {_NORM.format(c='call_topic')} AS topic FROM call_insights),
q AS (SELECT * FROM p WHERE topic IS NOT NULL AND topic <> ''),
e AS ({EMOTION_SIGNALS_SQL}),
t AS (SELECT topic, count(*) AS calls, CAST(coalesce(sum(e.patient_segments), 0) AS BIGINT) AS patient_segments,
        CAST(coalesce(sum(e.distress_rows), 0) AS BIGINT) AS distress_rows
      FROM q LEFT JOIN e ON e.audio_filename = q.file_name GROUP BY topic)
SELECT topic, calls, patient_segments, distress_rows,
  CASE WHEN patient_segments > 0 THEN distress_rows / patient_segments END AS distress_share FROM t
"""


def unresolved_billing_calls(insights: DataFrame, metadata: DataFrame
                             ) -> DataFrame:
    """Calls where billing came up and the issue stayed unresolved.

    Fields are read again from the stored replies with the JSON parser.
    """
    from callscope.operators.insights import reparse_insights
    r = reparse_insights(insights)
    q = (r.groupBy(FILE).agg(
        F.bool_or(norm_value("billing_mentioned").isin("yes", "true"))
        .alias("_b"),
        F.bool_or(norm_value("issue_resolved").isin("no", "false"))
        .alias("_u")).where(F.col("_b") & F.col("_u")).select(FILE))
    reg = metadata.groupBy(F.col("name").alias(FILE)).agg(
        F.count_distinct("op_id").alias("_k"), F.min("op_id").alias("_op"),
        F.min("timestamp").alias("_ts"))
    return q.join(reg, FILE, "left").select(
        FILE, F.when(F.col("_k") == 1, F.col("_op")).alias("provider"),
        F.col("_ts").cast("date").alias("call_date"))


# --- backlog and volume ----------------------------------------------------

def pending_backlog(segments: DataFrame, emotions: DataFrame,
                    insights: DataFrame) -> DataFrame:
    """Calls still waiting for emotions and for insights, per day their first
    segment arrived."""
    calls = segments.groupBy(KEY).agg(
        F.min("ingested_at").cast("date").alias("day"))
    em = emotions.select(KEY).distinct().withColumn("_e", F.lit(True))
    ins = (insights.select(F.col(FILE).alias(KEY)).distinct()
           .withColumn("_i", F.lit(True)))
    j = calls.join(em, KEY, "left").join(ins, KEY, "left")
    ep, ip = F.col("_e").isNull(), F.col("_i").isNull()
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(ep).alias("emotion_pending"),
        F.count_if(ip).alias("insight_pending"),
        F.count_if(ep & ip).alias("both_pending"))


PENDING_BACKLOG_SQL = """
WITH c AS (SELECT audio_filename, CAST(min(ingested_at) AS DATE) AS day FROM call_segments GROUP BY 1),
f AS (SELECT day, audio_filename NOT IN (SELECT audio_filename FROM emotion_results) AS ep,
        audio_filename NOT IN (SELECT file_name FROM call_insights) AS ip FROM c)
SELECT day, count(*) AS calls, count(*) FILTER (WHERE ep) AS emotion_pending,
  count(*) FILTER (WHERE ip) AS insight_pending, count(*) FILTER (WHERE ep AND ip) AS both_pending
FROM f GROUP BY day
"""


def daily_call_volume(metadata: DataFrame, segments: DataFrame,
                      emotions: DataFrame, insights: DataFrame) -> DataFrame:
    """Registered calls per day, and how many reached each later stage."""
    names = (metadata.where(F.col("timestamp").isNotNull())
             .groupBy("name").agg(F.min("timestamp").cast("date")
                                  .alias("day")))

    def flag(df, col, name):
        return df.select(F.col(col).alias("name")).distinct().withColumn(
            name, F.lit(True))

    j = (names.join(flag(segments, KEY, "_s"), "name", "left")
         .join(flag(emotions, KEY, "_e"), "name", "left")
         .join(flag(insights, FILE, "_i"), "name", "left"))
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("registered"),
        F.count_if(F.col("_s").isNotNull()).alias("diarized"),
        F.count_if(F.col("_e").isNotNull()).alias("with_emotions"),
        F.count_if(F.col("_i").isNotNull()).alias("with_insights"))


DAILY_CALL_VOLUME_SQL = """
WITH n AS (SELECT name, CAST(min("timestamp") AS DATE) AS day FROM call_metadata
           WHERE "timestamp" IS NOT NULL GROUP BY name)
SELECT day, count(*) AS registered,
  count(*) FILTER (WHERE name IN (SELECT audio_filename FROM call_segments)) AS diarized,
  count(*) FILTER (WHERE name IN (SELECT audio_filename FROM emotion_results)) AS with_emotions,
  count(*) FILTER (WHERE name IN (SELECT file_name FROM call_insights)) AS with_insights
FROM n GROUP BY day
"""


def duration_mismatch(metadata: DataFrame, segments: DataFrame) -> DataFrame:
    """Registered duration against the end of the last diarized segment."""
    dur = (metadata.where(F.col("duration_s").isNotNull())
           .groupBy("name").agg(F.count_distinct("duration_s").alias("_k"),
                                F.min("duration_s").alias("duration_s"))
           .where(F.col("_k") == 1).drop("_k"))
    calls = segments.groupBy(F.col(KEY).alias("name")).agg(
        F.max(F.when(is_finite("end"), F.col("end"))).alias("last_end"))
    diff = F.col("duration_s") - F.col("last_end")
    flag = (F.when(F.col("last_end").isNull(), "no_segments_time")
            .when(diff < -1, "segments_past_end")
            .when(diff > 60, "long_tail").otherwise("ok"))
    return dur.join(calls, "name").select("name", "duration_s", "last_end",
                                          diff.alias("diff"),
                                          flag.alias("flag"))


DURATION_MISMATCH_SQL = """
WITH d AS (SELECT name, min(duration_s) AS duration_s FROM call_metadata
           WHERE duration_s IS NOT NULL GROUP BY name HAVING count(DISTINCT duration_s) = 1),
c AS (SELECT audio_filename AS name, max("end") FILTER (WHERE isfinite("end")) AS last_end
      FROM call_segments GROUP BY 1)
SELECT name, duration_s, last_end, duration_s - last_end AS diff,
  CASE WHEN last_end IS NULL THEN 'no_segments_time' WHEN duration_s - last_end < -1 THEN 'segments_past_end'
       WHEN duration_s - last_end > 60 THEN 'long_tail' ELSE 'ok' END AS flag
FROM d JOIN c USING (name)
"""


# --- recordings ------------------------------------------------------------

def _best_copy(listing: DataFrame) -> DataFrame:
    """Per file name: the non-empty copy with the latest modification time
    (ties: smallest path), plus the copy counts."""
    named = listing.select(file_name_of().alias("_name"), "path", "length",
                           "modificationTime")
    nonempty = F.col("length") > 0
    order = F.struct((-F.unix_micros(F.col("modificationTime")
                                     .cast("timestamp"))).alias("t"),
                     F.col("path").alias("p"))
    return named.groupBy("_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(nonempty).alias("_nonempty"),
        F.min_by(F.when(nonempty, F.struct("path", "length",
                                           "modificationTime")),
                 F.when(nonempty, order)).alias("_best"))


def recording_inventory(segments: DataFrame, listing: DataFrame
                        ) -> DataFrame:
    """Every diarized call and listed file name with its storage status."""
    calls = segments.select(F.col(KEY).alias("_name")).distinct().withColumn(
        "_seg", F.lit(True))
    j = calls.join(_best_copy(listing), "_name", "full")
    files = F.coalesce(F.col("files"), F.lit(0).cast("long"))
    status = (F.when(F.col("_seg").isNull(), "orphan_file")
              .when(files == 0, "missing")
              .when(F.col("_nonempty") == 0, "empty")
              .when(files > 1, "multiple").otherwise("present"))
    return j.select(F.col("_name").alias(KEY), files.alias("files"),
                    status.alias("status"), F.col("_best.path").alias("path"),
                    F.col("_best.length").alias("length"),
                    F.col("_best.modificationTime").alias("modified"))


_BEST_SQL = """
l AS (SELECT regexp_extract(path, '[^/]*$', 0) AS name, path, length, modificationTime FROM recording_files),
b AS (SELECT name, count(*) AS files, count(*) FILTER (WHERE length > 0) AS nonempty,
        arg_min(path, (-epoch_us(modificationTime), path)) FILTER (WHERE length > 0) AS path,
        arg_min(length, (-epoch_us(modificationTime), path)) FILTER (WHERE length > 0) AS length,
        arg_min(modificationTime, (-epoch_us(modificationTime), path)) FILTER (WHERE length > 0) AS modified
      FROM l GROUP BY name)
"""

RECORDING_INVENTORY_SQL = "WITH " + _BEST_SQL + """,
c AS (SELECT DISTINCT audio_filename AS name FROM call_segments),
n AS (SELECT name FROM c UNION SELECT name FROM b)
SELECT n.name AS audio_filename, coalesce(b.files, 0) AS files,
  CASE WHEN n.name NOT IN (SELECT name FROM c) THEN 'orphan_file'
       WHEN coalesce(b.files, 0) = 0 THEN 'missing' WHEN b.nonempty = 0 THEN 'empty'
       WHEN b.files > 1 THEN 'multiple' ELSE 'present' END AS status,
  b.path, b.length, b.modified
FROM n LEFT JOIN b USING (name)
"""


def pending_recordings(segments: DataFrame, emotions: DataFrame,
                       listing: DataFrame) -> DataFrame:
    """The file to load for each call waiting for emotions, or why none."""
    pend = pending_calls(segments, emotions).select(KEY, "segments")
    best = _best_copy(listing).withColumnRenamed("_name", KEY)
    j = pend.join(best, KEY, "left")
    path = F.col("_best.path")
    reject = (F.when(path.isNotNull(), F.lit(None).cast("string"))
              .when(F.col("files").isNull(), "missing").otherwise("empty"))
    return j.select(KEY, path.alias("path"), reject.alias("reject"),
                    "segments")


PENDING_RECORDINGS_SQL = "WITH " + _BEST_SQL + """,
p AS (SELECT audio_filename, count(*) AS segments FROM call_segments
      WHERE audio_filename NOT IN (SELECT audio_filename FROM emotion_results) GROUP BY 1)
SELECT p.audio_filename, b.path,
  CASE WHEN b.path IS NOT NULL THEN NULL WHEN b.files IS NULL THEN 'missing' ELSE 'empty' END AS reject,
  p.segments
FROM p LEFT JOIN b ON b.name = p.audio_filename
"""


def _spoken_words(text: str) -> Column:
    """The lower-case words of a text, each between spaces.  Words are runs of
    letters and digits."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def topic_evidence(insights: DataFrame, segments: DataFrame) -> DataFrame:
    """How often, by whom and when the words of each reported topic were spoken
    in its call.

    A segment mentions a topic if it holds the topic's words in order, with
    nothing but punctuation and white space between them.  Repeated segments
    count once.
    """
    topics = call_topics(insights).withColumn(
        "_topic", _spoken_words("topic")).where(F.trim("_topic") != "")
    said = segments.where(F.col("text").isNotNull()).select(
        F.col("audio_filename").alias("_call"), "speaker", "text", "start",
        "end").distinct().withColumn("_said", _spoken_words("text"))
    found = topics.join(said, (F.col("file_name") == F.col("_call"))
                        & F.contains("_said", "_topic"), "left")
    is_patient = F.trim(F.upper("speaker")) == "RIGHT"
    return found.groupBy("file_name", "topic").agg(
        F.count("_said").alias("mentions"),
        F.count_if(is_patient).alias("patient_mentions"),
        F.min(F.when(is_finite("start"), F.col("start"))).alias("first_start"))


_SPOKEN_WORDS_SQL = ("' ' || trim(regexp_replace(lower({}), "
                     "'[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g')) || ' '")

TOPIC_EVIDENCE_SQL = f"""
WITH p AS (SELECT DISTINCT file_name, {norm_value_sql('call_topic')} AS topic FROM call_insights),
t AS (SELECT *, {_SPOKEN_WORDS_SQL.format('topic')} AS words FROM p WHERE topic <> ''),
s AS (SELECT *, {_SPOKEN_WORDS_SQL.format('text')} AS said
      FROM (SELECT DISTINCT audio_filename, speaker, text, start, "end" FROM call_segments))
SELECT t.file_name, t.topic, count(said) AS mentions,
  count(*) FILTER (WHERE trim(upper(speaker), ' ') = 'RIGHT') AS patient_mentions,
  min(start) FILTER (WHERE isfinite(start)) AS first_start
FROM t LEFT JOIN s ON s.audio_filename = t.file_name AND contains(said, words)
WHERE trim(words) <> '' GROUP BY t.file_name, t.topic
"""
