"""Transcript lines, ordered per-call transcripts and language-model prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import speaker_line

KEY = "audio_filename"

# The analysis instruction placed before every transcript.  It names the six
# keys the reply parser reads and the values each may take.
PROMPT_INSTRUCTION = (
    "Below is the transcript of a phone call. Lines that start with LEFT are "
    "spoken by the provider, lines that start with RIGHT by the patient. "
    "Reply with one JSON object that has these six keys. "
    "overall_sentiment, provider_sentiment, patient_sentiment: positive, "
    "neutral or negative. call_topic: what the call is about, in one or two "
    "keywords. issue_resolved: yes or no. billing: yes if anyone speaks of "
    "billing or insurance, else no.")

CONVERSATION_HEADER = "\n\nCONVERSATION:\n"
PROMPT_TRAILER = "\n\nReturn JSON."

# Instruction for the per-segment billing question.
BILLING_INSTRUCTION = (
    "You are reviewing one utterance from a healthcare call. Answer with a "
    "single JSON object with one key, billing, whose value is yes when the "
    "utterance discusses billing, payment or insurance and no otherwise.")


def speaker_lines(segments: DataFrame) -> DataFrame:
    """Each segment as a 'speaker: text' line, parts exactly as stored."""
    return segments.select(KEY, "start", "end", speaker_line().alias("line"))


SPEAKER_LINES_SQL = """
SELECT audio_filename, start, "end", speaker || ': ' || text AS line FROM call_segments
"""


def _line_order_key():
    """Sort key of a line: start, end (NULL times after all others), line."""
    s, e = F.col("start"), F.col("end")
    return F.struct(s.isNull().alias("a"), s.alias("b"), e.isNull().alias("c"),
                    e.alias("d"), speaker_line().alias("line"))


def build_transcripts(segments: DataFrame) -> DataFrame:
    """One ordered transcript per call.

    Lines are ordered by start, end (NULL times last) and then the line by
    code point, joined with a newline; NULL lines are left out and a call
    whose lines are all NULL gives ''.  ``collect_list`` is a partial
    aggregate, so each partition packs its share of a call before the
    shuffle; only the final sort of one call's lines runs in a single task,
    because the transcript is one value.
    """
    item = F.when(speaker_line().isNotNull(), _line_order_key())
    packed = segments.groupBy(KEY).agg(
        F.array_sort(F.collect_list(item)).alias("_lines"))
    text = F.array_join(F.transform("_lines", lambda x: x["line"]), "\n")
    return packed.select(KEY, text.alias("transcript"),
                         F.size("_lines").cast("long").alias("line_count")
                         ).withColumn("chars",
                                      F.char_length("transcript").cast("long"))


BUILD_TRANSCRIPTS_SQL = """
SELECT audio_filename,
  coalesce(string_agg(speaker || ': ' || text, chr(10)
    ORDER BY start ASC NULLS LAST, "end" ASC NULLS LAST, speaker || ': ' || text), '') AS transcript,
  count(speaker || ': ' || text) AS line_count,
  length(coalesce(string_agg(speaker || ': ' || text, chr(10)
    ORDER BY start ASC NULLS LAST, "end" ASC NULLS LAST, speaker || ': ' || text), '')) AS chars
FROM call_segments GROUP BY audio_filename
"""


def prompt_for(transcript, instruction: str = PROMPT_INSTRUCTION):
    """Instruction, conversation header, transcript and trailer."""
    t = F.col(transcript) if isinstance(transcript, str) else transcript
    return F.concat(F.lit(instruction + CONVERSATION_HEADER), t,
                    F.lit(PROMPT_TRAILER))


def build_prompts(transcripts: DataFrame) -> DataFrame:
    """The language-model prompt of each call."""
    return transcripts.select(KEY, prompt_for("transcript").alias("prompt"))


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''").replace("\n", "' || chr(10) || '") + "'"


BUILD_PROMPTS_SQL = f"""
WITH t AS ({BUILD_TRANSCRIPTS_SQL})
SELECT audio_filename,
  {_sql_text(PROMPT_INSTRUCTION + CONVERSATION_HEADER)} || transcript || {_sql_text(PROMPT_TRAILER)} AS prompt
FROM t
"""


def billing_prompt(line):
    """Prompt asking whether one transcript line discusses billing."""
    c = F.col(line) if isinstance(line, str) else line
    return F.concat(F.lit(BILLING_INSTRUCTION + CONVERSATION_HEADER), c,
                    F.lit(PROMPT_TRAILER))
