"""Insights for calls whose transcript is too long for one model request.

The transcript is cut into parts between its lines, each part is one request,
and the answers are merged into one row per call.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import speaker_line
from callscope.operators.insights import parse_insight_fields
from callscope.operators.llm import ClientFactory, complete
from callscope.operators.transcripts import prompt_for
from callscope.plans.insights_job import InsightRun
from callscope.schemas import INSIGHT_FIELDS
from callscope.sources import sinks

KEY = "audio_filename"
# Characters of transcript that one request may hold.
PART_CHARS = 24_000


def pack_lines(lines: Iterator[tuple[str | None, str]], limit: int
               ) -> Iterator[tuple[str | None, int, str]]:
    """(call, part number, text) from the (call, line)s of one call after
    the other.

    A line opens a new part when it no longer fits the current one.  A line
    over the limit is cut into pieces that count as lines.
    """
    call, part, held, size = None, 0, [], 0
    for name, line in lines:
        if held and name != call:
            yield call, part, "\n".join(held)
            part, held = 0, []
        call = name
        for at in range(0, len(line), limit):
            piece = line[at:at + limit]
            if held and size + 1 + len(piece) > limit:
                yield call, part, "\n".join(held)
                part, held = part + 1, []
            size = size + 1 + len(piece) if held else len(piece)
            held.append(piece)
    if held:
        yield call, part, "\n".join(held)


def transcript_parts(segments: DataFrame, limit: int = PART_CHARS
                     ) -> DataFrame:
    """(audio_filename, part, text) of every call whose transcript has more
    than ``limit`` characters.

    The lines of a call pass through one task in order, which holds one part
    at a time, however long the call is.
    """
    lines = segments.select(KEY, "start", "end", speaker_line().alias("line")
                            ).where(F.col("line").isNotNull())
    sizes = lines.groupBy(F.col(KEY).alias("_call")).agg(
        F.sum(F.char_length("line") + 1).alias("_chars"))
    long = sizes.where(F.col("_chars") - 1 > limit)
    ordered = (lines.join(long, F.col(KEY).eqNullSafe(F.col("_call")),
                          "left_semi").repartition(KEY)
               .sortWithinPartitions(KEY, F.col("start").asc_nulls_last(),
                                     F.col("end").asc_nulls_last(), "line")
               .select(KEY, "line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(
            batch[KEY].to_pylist(), batch["line"].to_pylist()))
        for name, part, text in pack_lines(rows, limit):
            yield pa.RecordBatch.from_arrays(
                [pa.array([name], pa.string()), pa.array([part], pa.int64()),
                 pa.array([text], pa.string())], [KEY, "part", "text"])

    return ordered.mapInArrow(pack, f"{KEY} string, part long, text string")


def merge_answers(answers: DataFrame) -> DataFrame:
    """One row per call from its parts' fields.

    Each field takes the value that most parts gave, on a tie the one given
    last.  Billing counts as mentioned when any part says so.
    """
    votes = answers.unpivot([KEY, "part"], INSIGHT_FIELDS, "field", "value"
                            ).groupBy(KEY, "field", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("part").alias("latest"))
    billing = F.col("field") == "billing_mentioned"

    def winner(field):
        given = (F.col("field") == field) & F.col("value").isNotNull()
        return F.max_by("value", F.when(given, F.struct("n", "latest"))
                        ).alias(field)

    return votes.groupBy(F.col(KEY).alias("file_name")).agg(
        F.sum(F.when(billing, F.col("n"))).alias("parts"),
        *[winner(f) for f in INSIGHT_FIELDS if f != "billing_mentioned"],
        F.when(F.count_if(billing & (F.col("value") == "yes")) > 0, "yes")
        .otherwise("no").alias("billing_mentioned"))


def long_call_insights(segments: DataFrame, factory: ClientFactory,
                       limit: int = PART_CHARS,
                       concurrency: int | None = None) -> InsightRun:
    """Send one request per part and merge the answers.

    A call with a failed part gives no row; its failed parts are the rejects
    (audio_filename, part, reason).
    """
    parts = transcript_parts(segments, limit).select(
        KEY, "part", prompt_for("text").alias("prompt"))
    request = F.concat_ws("#", KEY, "part")
    replied = sinks.stage(complete(parts, factory, "prompt", request,
                                   concurrency).drop("prompt"), "part-replies")
    rejects = replied.where(F.col("llm_error").isNotNull()).select(
        KEY, "part", F.col("llm_error").alias("reason"))
    failed = rejects.select(F.col(KEY).alias("_call")).distinct()
    answered = replied.join(failed, F.col(KEY).eqNullSafe(F.col("_call")),
                            "left_anti")
    return InsightRun(merge_answers(parse_insight_fields(answered, "response")),
                      rejects)
