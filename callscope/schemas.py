"""Declared schemas of the tables callscope reads and writes."""

from pyspark.sql import types as T

S, D, F, TS, DT, L = (T.StringType(), T.DoubleType(), T.FloatType(),
                      T.TimestampNTZType(), T.DateType(), T.LongType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Diarized utterances: one row per speaker turn of a recorded call.
SEGMENTS = _struct(("audio_filename", S), ("speaker", S), ("text", S),
                   ("start", D), ("end", D), ("ingested_at", TS))

# Call registry.
METADATA = _struct(("name", S), ("timestamp", TS), ("op_id", S),
                   ("duration_s", D))

# Listing of the audio storage folder.
LISTING = _struct(("path", S), ("modificationTime", TS), ("length", L))

# Per-segment emotion results: the fixed 8-column sink schema.
EMOTIONS = _struct(("audio_filename", S), ("speaker", S), ("text", S),
                   ("start", F), ("end", F), ("emotion_label", S),
                   ("confidence", F), ("processing_timestamp", S))

# Per-call language-model insights, including the billing column.
INSIGHTS = _struct(("file_name", S), ("overall_sentiment", S),
                   ("provider_sentiment", S), ("patient_sentiment", S),
                   ("call_topic", S), ("issue_resolved", S),
                   ("raw_llm_response", S), ("call_date", DT),
                   ("provider_id", S), ("billing_mentioned", S))

# Work that a job could not do, with the stage and reason.
REJECTS = _struct(("audio_filename", S), ("start", D), ("end", D),
                  ("stage", S), ("reason", S))

INSIGHT_FIELDS = ["overall_sentiment", "provider_sentiment",
                  "patient_sentiment", "call_topic", "issue_resolved",
                  "billing_mentioned"]
