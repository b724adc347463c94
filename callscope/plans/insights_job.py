"""The call-insights job: transcript -> language model -> parsed fields.

One entry point, :func:`update_insights`, runs the table migration, the
analysis of every pending call and the registry enrichment, in that order,
then appends the new rows by column name, group by group.  A call counts as done
once it has any insights row, so a second run sends no request, and a restart
after a stop repeats the requests of one group only.  Model replies are staged in
the shared work folder before anything reads them twice, so each pending call
costs exactly one request per run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope import schemas
from callscope.functions.columns import speaker_line
from callscope.operators import insights as ins
from callscope.operators.llm import ClientFactory, complete
from callscope.operators.segments import (commit_groups, distinct_calls,
                                          pending_calls)
from callscope.operators.transcripts import (billing_prompt,
                                             build_prompts,
                                             build_transcripts)
from callscope.sources import sinks
from callscope.sources.tables import is_path

KEY = "audio_filename"
FILE = "file_name"
# Calls whose insights are committed together, and the commits of a long run, which
# has larger ones: each takes some Spark jobs, whatever its size.
CALLS_PER_COMMIT = 10_000
COMMITS = 8
OUTPUT_COLUMNS = ["file_name", "overall_sentiment", "provider_sentiment",
                  "patient_sentiment", "call_topic", "issue_resolved",
                  "billing_mentioned", "raw_llm_response", "call_date",
                  "provider_id"]


@dataclass
class InsightRun:
    """What one run committed, and what it could not do."""
    rows: DataFrame
    rejects: DataFrame


def read_insights(spark: SparkSession, target: str) -> DataFrame:
    """The insights table under its declared schema (missing table: empty).

    Parquet folders are read under the full schema, so files written before
    the billing column existed read NULL in it.
    """
    if not sinks.table_exists(spark, target):
        return spark.createDataFrame([], schemas.INSIGHTS)
    if is_path(target):
        return spark.read.schema(schemas.INSIGHTS).parquet(target)
    return spark.table(target)


def migrate(spark: SparkSession, target: str) -> bool:
    """Add billing_mentioned to an existing catalog table when it is absent."""
    if is_path(target) or not sinks.table_exists(spark, target):
        return False
    return sinks.ensure_column(spark, target, "billing_mentioned", "STRING")


def _rejects(df: DataFrame, stage: str, reason) -> DataFrame:
    return df.select(F.col(KEY).alias("audio_filename"),
                     F.lit(None).cast("double").alias("start"),
                     F.lit(None).cast("double").alias("end"),
                     F.lit(stage).alias("stage"),
                     (reason if not isinstance(reason, str)
                      else F.lit(reason)).alias("reason"))


def rows_by_wave(segments: DataFrame, waves: DataFrame, count: int
                 ) -> Callable[[int], DataFrame]:
    """Where the rows of a wave's calls are read.  ``waves`` has the ``_wave`` of
    each call; rows of several waves are stored by wave, so that each reads its
    own calls only."""
    if count < 2:
        return lambda wave: segments
    stored = sinks.stage(segments.join(waves, KEY), "segments-by-wave", "_wave")
    return lambda wave: stored.where(F.col("_wave") == wave).drop("_wave")


def analyse_calls(segments: DataFrame, calls: DataFrame, metadata: DataFrame,
                  factory: ClientFactory, parse_mode: str = "json",
                  concurrency: int | None = None) -> InsightRun:
    """Insights rows for ``calls`` (one column, audio_filename).

    Returns the rows of calls whose request succeeded and the rejects: failed
    requests (stage 'llm') and ambiguous registry names (stage 'registry').
    """
    rows = segments.join(calls.select(KEY), KEY, "left_semi")
    prompts = build_prompts(build_transcripts(rows))
    replied = sinks.stage(complete(prompts, factory, "prompt", KEY,
                                   concurrency).drop("prompt"), "llm-replies")
    return insight_rows(replied, metadata, parse_mode)


def recorded_insights(segments: DataFrame, calls: DataFrame,
                      metadata: DataFrame, replies: DataFrame) -> InsightRun:
    """Insights rows for ``calls`` from replies recorded earlier.

    ``replies`` (prompt_hash, reply) are known by the SHA-256 of the
    transcript.  Calls without a reply are rejects.
    """
    rows = segments.join(calls.select(KEY), KEY, "left_semi")
    hashed = build_transcripts(rows).select(
        KEY, F.sha2("transcript", 256).alias("prompt_hash"))
    replied = sinks.stage(hashed.join(replies, "prompt_hash", "left").select(
        KEY, F.col("reply").alias("response"), F.when(
            F.col("reply").isNull(), "no recorded reply").alias("llm_error")),
        "recorded-replies")
    return insight_rows(replied, metadata)


def insight_rows(replied: DataFrame, metadata: DataFrame,
                 parse_mode: str = "json") -> InsightRun:
    """Insights rows and rejects from (audio_filename, response, llm_error)."""
    failed = _rejects(replied.where(F.col("llm_error").isNotNull()), "llm",
                      F.col("llm_error"))
    ok = replied.where(F.col("llm_error").isNull()).select(
        F.col(KEY).alias(FILE), F.col("response").alias("raw_llm_response"))
    parsed = ins.parse_insight_fields(ok, mode=parse_mode)
    enriched, ambiguous = ins.enrich_with_registry(parsed, metadata, FILE)
    amb = _rejects(ambiguous.withColumnRenamed(FILE, KEY), "registry",
                   "ambiguous registry name")
    return InsightRun(enriched.select(*OUTPUT_COLUMNS), failed.unionByName(amb))


def update_insights(spark: SparkSession, segments: DataFrame,
                    metadata: DataFrame, target: str, factory: ClientFactory,
                    parse_mode: str = "json", full_refresh: bool = False,
                    max_calls: int = 0, concurrency: int | None = None,
                    calls_per_commit: int | None = None) -> InsightRun:
    """Migrate, analyse every pending call, enrich, and commit.

    ``full_refresh`` treats every call as pending and replaces the table's
    contents; otherwise new rows are appended by column name.  ``max_calls``
    (0: no limit) takes the first pending calls by file name.  Without
    ``full_refresh``, ``calls_per_commit`` calls are analysed and committed at a
    time; by default CALLS_PER_COMMIT, or more in runs of over COMMITS commits.
    """
    migrate(spark, target)

    def analyse(rows: DataFrame, calls: DataFrame) -> InsightRun:
        run = analyse_calls(rows, calls, metadata, factory, parse_mode,
                            concurrency)
        return InsightRun(sinks.stage(run.rows, "insights-new"), run.rejects)

    if full_refresh:
        calls = distinct_calls(segments)
        if max_calls:
            calls = calls.orderBy(KEY).limit(max_calls)
        run = analyse(segments, calls)
        sinks.overwrite(run.rows, target, schemas.INSIGHTS)
        return run
    pending = pending_calls(segments, read_insights(spark, target), FILE)
    if max_calls:
        pending = pending.orderBy(KEY).limit(max_calls)
    groups = sinks.stage(commit_groups(
        pending, calls_per_commit or CALLS_PER_COMMIT), "insight-groups")
    last = groups.agg(F.max("commit_group")).first()[0] or 0
    size = 1 if calls_per_commit else -(-(last + 1) // COMMITS)
    count = last // size + 1
    waves = groups.select(KEY, F.floor(F.col("commit_group") / size).cast("int")
                          .alias("_wave"))
    rows = rows_by_wave(segments, waves, count)
    runs = []
    for wave in range(count):
        run = analyse(rows(wave), waves.where(F.col("_wave") == wave))
        sinks.append(run.rows, target, schemas.INSIGHTS)
        runs.append(run)
    return InsightRun(reduce(DataFrame.unionByName, [r.rows for r in runs]),
                      reduce(DataFrame.unionByName, [r.rejects for r in runs]))


def billing_segments(segments: DataFrame, factory: ClientFactory,
                     concurrency: int | None = None) -> DataFrame:
    """A billing flag for every segment row, one request per non-NULL text.

    The reply is parsed with the JSON parser; a NULL text sends nothing and
    gives NULL.  A request's id is a hash of the segment's fields.
    """
    segment_id = F.sha2(F.to_json(F.struct(KEY, "speaker", "start", "end",
                                           "text")), 256)
    line = speaker_line(F.coalesce(F.col("speaker"), F.lit("")), "text")
    base = segments.select(KEY, "speaker", "start", "end", "text").withColumn(
        "prompt", F.when(F.col("text").isNotNull(), billing_prompt(line)))
    replied = sinks.stage(complete(base, factory, "prompt", segment_id,
                                   concurrency).drop("prompt"), "billing-replies")
    parsed = ins.parse_insight_fields(
        replied.withColumnRenamed("response", "raw_llm_response"))
    return parsed.select(KEY, "speaker", "start", "end", "text",
                         "billing_mentioned")


def ensure_billing_column(spark: SparkSession, table: str) -> DataFrame:
    """Add billing_mentioned when missing (a missing table is created with
    the full schema) and return the table."""
    if not sinks.table_exists(spark, table):
        spark.createDataFrame([], schemas.INSIGHTS).write.saveAsTable(table)
    else:
        sinks.ensure_column(spark, table, "billing_mentioned", "STRING")
    return spark.table(table)


def merge_registry_into(spark: SparkSession, table: str,
                        metadata: DataFrame) -> InsightRun:
    """Update call_date and provider_id of every insights row in place.

    Ambiguous names keep their old values and are returned as rejects.
    Running it twice gives the same table.
    """
    current = read_insights(spark, table)
    merged, ambiguous = ins.merge_registry(current, metadata)
    staged = sinks.stage(merged, "merge")
    rejects = _rejects(sinks.stage(ambiguous, "merge-rejects"), "registry",
                       "ambiguous registry name")
    sinks.overwrite(staged, table, schemas.INSIGHTS)
    return InsightRun(read_insights(spark, table), rejects)


def reparse_into(spark: SparkSession, table: str) -> DataFrame:
    """Re-extract the six fields of every stored reply and write them back."""
    current = read_insights(spark, table)
    fields = schemas.INSIGHT_FIELDS
    parsed = ins.parse_insight_fields(
        current.select(*[c for c in current.columns if c not in fields]))
    sinks.overwrite(sinks.stage(parsed, "reparse"), table, schemas.INSIGHTS)
    return read_insights(spark, table).select(
        FILE, "raw_llm_response", *fields)
