"""Asking again about calls whose stored replies yielded nothing.

Such calls have insights rows and so count as done.  Repairs are kept in a table
beside the insights table as soon as their group is answered, and put into it in
the end; a run that was stopped goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.json import parse_reply, reply_fields
from callscope.operators import insights as ins
from callscope.operators.llm import ClientFactory, complete
from callscope.operators.numbering import number_rows
from callscope.operators.transcripts import build_prompts, build_transcripts
from callscope.plans.insights_job import (CALLS_PER_COMMIT, COMMITS, FILE, KEY,
                                          OUTPUT_COLUMNS, migrate,
                                          read_insights, rows_by_wave)
from callscope.sources import sinks
from callscope.sources.tables import is_path

#: Takes transcripts (audio_filename, transcript), returns (.., response).
Ask = Callable[[DataFrame], DataFrame]


def ask_model(factory: ClientFactory) -> Ask:
    """One request for each transcript."""
    return lambda transcripts: complete(
        build_prompts(transcripts), factory, "prompt", KEY).select(
        KEY, "response")


def recorded(replies: DataFrame) -> Ask:
    """Replies (prompt_hash, reply) known by the transcript's SHA-256."""
    return lambda transcripts: transcripts.withColumn(
        "prompt_hash", F.sha2("transcript", 256)).join(
        replies, "prompt_hash").select(KEY, F.col("reply").alias("response"))


def _is_parsed(fields: list) -> Column:
    return F.coalesce(*fields).isNotNull()


def failed_calls(insights: DataFrame) -> DataFrame:
    """(file_name) of calls none of whose replies gives a field."""
    parsed = _is_parsed(reply_fields(parse_reply("raw_llm_response")))
    return insights.groupBy(FILE).agg(F.max(parsed).alias("_any")).where(
        "NOT _any").select(FILE)


@dataclass
class Retry:
    rows: DataFrame       # one per failed call, with its outcome
    rejects: DataFrame    # audio_filename, reason


def retry_failed(spark: SparkSession, segments: DataFrame, metadata: DataFrame,
                 target: str, ask: Ask, calls_per_commit: int | None = None
                 ) -> Retry:
    """Ask about every failed call once and repair the insights table.

    One new row replaces all rows of a repaired call.  Calls without segments
    are not asked about.  ``calls_per_commit`` bounds the requests that a stop can
    lose; without it, a long run has at most COMMITS commits.
    """
    migrate(spark, target)
    kept = f"{target.rstrip('/')}-retried" if is_path(target) else \
        f"{target}_retried"
    table = read_insights(spark, target)
    failed = sinks.stage(number_rows(failed_calls(table), FILE),
                         "failed-insights")
    earlier = sinks.stage(read_insights(spark, kept).join(
        failed.select(FILE), FILE, "left_semi"), "retried-insights")
    open_calls = sinks.stage(number_rows(
        failed.select(FILE).join(earlier, FILE, "left_anti"), FILE),
        "retry-calls")
    outcomes = [earlier.select(*OUTPUT_COLUMNS, F.lit("repaired")
                               .alias("outcome"))]
    total = open_calls.count()
    size = calls_per_commit or max(CALLS_PER_COMMIT, -(-total // COMMITS))
    count = -(-total // size)
    waves = open_calls.select(F.col(FILE).alias(KEY), F.floor(
        F.col("at") / size).cast("int").alias("_wave"))
    own_rows = rows_by_wave(segments, waves, count)
    for wave in range(count):
        calls = waves.where(F.col("_wave") == wave).select(
            F.col(KEY).alias(FILE))
        found = sinks.stage(_answers(own_rows(wave), metadata, calls, ask),
                            "retry-answers")
        sinks.append(found.where("outcome = 'repaired'"), kept,
                     schemas.INSIGHTS)
        outcomes.append(found)
    rows = outcomes[0]
    for more in outcomes[1:]:
        rows = rows.unionByName(more)
    rows = sinks.stage(rows, "retry-outcomes")
    repaired = rows.where("outcome = 'repaired'").drop("outcome")
    if not repaired.isEmpty():
        sinks.swap(table.join(repaired.select(FILE), FILE, "left_anti")
                   .unionByName(repaired, allowMissingColumns=True), target,
                   schemas.INSIGHTS)
    return Retry(rows, rows.where("outcome != 'repaired'").select(
        F.col(FILE).alias(KEY), F.col("outcome").alias("reason")))


def _answers(segments: DataFrame, metadata: DataFrame, calls: DataFrame,
             ask: Ask) -> DataFrame:
    mine = segments.join(calls.withColumnRenamed(FILE, KEY), KEY, "left_semi")
    replied = sinks.stage(ask(build_transcripts(mine)), "retry-replies")
    parsed = ins.parse_insight_fields(calls.join(replied.select(
        F.col(KEY).alias(FILE), F.col("response").alias("raw_llm_response")),
        FILE, "left"))
    outcome = F.when(F.col("raw_llm_response").isNull(), "no_reply").when(
        _is_parsed([F.col(c) for c in schemas.INSIGHT_FIELDS]),
        "repaired").otherwise("unparsed")
    enriched, _ambiguous = ins.enrich_with_registry(
        parsed.withColumn("outcome", outcome), metadata, FILE)
    return enriched.select(*OUTPUT_COLUMNS, "outcome")
