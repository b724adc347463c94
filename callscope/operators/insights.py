"""Operators over the call-insights table and the call registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import norm_value, provider_code
from callscope.functions.json import (is_json_object, parse_reply,
                                      parse_reply_single_line, reply_fields,
                                      single_line_object)
from callscope.schemas import INSIGHTS

FILE = "file_name"
TABLE_COLUMNS = [f.name for f in INSIGHTS.fields]


# --- reply parsing -------------------------------------------------------

def parse_insight_fields(df: DataFrame, reply: str = "raw_llm_response",
                         mode: str = "json") -> DataFrame:
    """Add the six reply fields to ``df``.

    ``mode="json"`` reads the first complete JSON object of the reply;
    ``mode="single_line"`` keeps the original rule (first single-line
    object, first-match JSON paths).
    """
    if mode == "json":
        parsed = parse_reply(reply)
    elif mode == "single_line":
        parsed = parse_reply_single_line(reply)
    else:
        raise ValueError(f"unknown parse mode {mode!r}")
    return df.withColumn("_p", parsed).select(
        "*", *reply_fields(F.col("_p"))).drop("_p")


def extract_json_object(insights: DataFrame) -> DataFrame:
    """Distinct replies with their first single-line '{...}' and validity."""
    replies = insights.where(F.col("raw_llm_response").isNotNull()).select(
        "raw_llm_response").distinct()
    obj = single_line_object()
    return replies.select("raw_llm_response", obj.alias("json_text"),
                          is_json_object(obj).alias("is_valid"))


EXTRACT_JSON_OBJECT_SQL = r"""
WITH r AS (SELECT DISTINCT raw_llm_response FROM call_insights WHERE raw_llm_response IS NOT NULL),
j AS (SELECT raw_llm_response, coalesce(regexp_extract(raw_llm_response, '\{[^\n\r]*?\}', 0), '') AS json_text FROM r)
SELECT raw_llm_response, json_text,
  CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'OBJECT' ELSE false END AS is_valid
FROM j
"""


def reparse_insights(insights: DataFrame) -> DataFrame:
    """Every insight row with its six fields read again by the JSON parser."""
    base = insights.select(FILE, "raw_llm_response")
    return parse_insight_fields(base, mode="json")


# --- registry --------------------------------------------------------------

def registry_call_dates(metadata: DataFrame) -> DataFrame:
    """Call date (wall-clock day, no zone shift) and provider of each row."""
    return metadata.select("name",
                           F.col("timestamp").cast("date").alias("call_date"),
                           F.col("op_id").alias("provider_id"))


REGISTRY_CALL_DATES_SQL = """
SELECT name, CAST("timestamp" AS DATE) AS call_date, op_id AS provider_id FROM call_metadata
"""


def registry_entries(metadata: DataFrame) -> DataFrame:
    """Per registry name: its one distinct (date, provider), or ambiguity.

    Identical rows count once.  ``ambiguous`` is true when a name has two or
    more distinct rows; date and provider are then NULL.
    """
    distinct = metadata.select("name", "timestamp", "op_id",
                               "duration_s").distinct()
    return distinct.groupBy("name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.col("timestamp").cast("date"), ignorenulls=False)
        .alias("_date"),
        F.first("op_id", ignorenulls=False).alias("_op")).select(
        "name", (F.col("_rows") > 1).alias("ambiguous"),
        F.when(F.col("_rows") == 1, F.col("_date")).alias("call_date"),
        F.when(F.col("_rows") == 1, F.col("_op")).alias("provider_id"))


def enrich_with_registry(df: DataFrame, metadata: DataFrame,
                         key: str = FILE) -> tuple[DataFrame, DataFrame]:
    """Set call_date and provider_id from the registry's exact-name row.

    Returns (rows, ambiguous_names).  A name with no row or several
    distinct rows gives NULLs here; the ambiguous names are returned so that
    the caller can report them.
    """
    reg = registry_entries(metadata)
    joined = df.drop("call_date", "provider_id").join(
        reg.withColumnRenamed("name", key), key, "left")
    ambiguous = joined.where(F.col("ambiguous")).select(key).distinct()
    return joined.drop("ambiguous"), ambiguous


def merge_registry(insights: DataFrame, metadata: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """The insights table after merging registry dates and providers.

    A row whose file_name has exactly one distinct registry row takes its
    date and provider, NULLs included; rows with no match or an ambiguous
    match keep their old values.  Returns (table, ambiguous_names).
    """
    reg = registry_entries(metadata).withColumnRenamed("name", FILE)
    j = insights.join(reg.select(FILE, "ambiguous",
                                 F.col("call_date").alias("_d"),
                                 F.col("provider_id").alias("_p")), FILE,
                      "left")
    matched = F.col("ambiguous").isNotNull() & ~F.col("ambiguous")
    out_cols = []
    for c in insights.columns:
        if c == "call_date":
            out_cols.append(F.when(matched, F.col("_d"))
                            .otherwise(F.col("call_date")).alias(c))
        elif c == "provider_id":
            out_cols.append(F.when(matched, F.col("_p"))
                            .otherwise(F.col("provider_id")).alias(c))
        else:
            out_cols.append(F.col(c))
    ambiguous = (j.where(F.col("ambiguous")).select(
        F.col(FILE).alias("audio_filename")).distinct())
    return j.select(*out_cols), ambiguous


INSIGHTS_METADATA_MERGE_SQL = """
WITH d AS (SELECT DISTINCT name, "timestamp", op_id, duration_s FROM call_metadata),
r AS (SELECT name, count(*) AS n, any_value(CAST("timestamp" AS DATE)) AS dt, any_value(op_id) AS op
      FROM d GROUP BY name)
SELECT i.file_name, i.overall_sentiment, i.provider_sentiment, i.patient_sentiment,
  i.call_topic, i.issue_resolved, i.raw_llm_response,
  CASE WHEN r.n = 1 THEN r.dt ELSE i.call_date END AS call_date,
  CASE WHEN r.n = 1 THEN r.op ELSE i.provider_id END AS provider_id
FROM call_insights i LEFT JOIN r ON i.file_name = r.name
"""


def registry_check(metadata: DataFrame, segments: DataFrame) -> DataFrame:
    """Classify registry names as single, repeated or conflicting.

    Also says whether segments exist under the exact name or only under a
    name differing in letter case.
    """
    per_name = (metadata.groupBy("name", "timestamp", "op_id", "duration_s")
                .agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("name").agg(F.sum("_n").alias("rows"),
                                     F.count(F.lit(1)).alias("distinct_rows")))
    calls = segments.select("audio_filename").distinct()
    exact = calls.select(F.col("audio_filename").alias("name"),
                         F.lit(True).alias("has_segments"))
    lower = (calls.select(F.lower("audio_filename").alias("_l")).distinct()
             .withColumn("_case", F.lit(True)))
    status = (F.when(F.col("distinct_rows") > 1, "conflict")
              .when(F.col("rows") > 1, "repeat").otherwise("single"))
    out = (per_name.join(exact, "name", "left")
           .join(lower, F.lower(F.col("name")) == F.col("_l"), "left"))
    has = F.coalesce(F.col("has_segments"), F.lit(False))
    return out.select(
        "name", F.col("rows").cast("long"), "distinct_rows",
        status.alias("status"), has.alias("has_segments"),
        (~has & F.coalesce(F.col("_case"), F.lit(False)))
        .alias("case_only_match"))


REGISTRY_CHECK_SQL = """
WITH p AS (SELECT name, count(*) AS rows,
             count(DISTINCT ("timestamp", op_id, duration_s)) AS distinct_rows
           FROM call_metadata GROUP BY name),
c AS (SELECT DISTINCT audio_filename FROM call_segments)
SELECT name, rows, distinct_rows,
  CASE WHEN distinct_rows > 1 THEN 'conflict' WHEN rows > 1 THEN 'repeat' ELSE 'single' END AS status,
  name IN (SELECT audio_filename FROM c) AS has_segments,
  name NOT IN (SELECT audio_filename FROM c) AND lower(name) IN (SELECT lower(audio_filename) FROM c) AS case_only_match
FROM p
"""


def registry_providers(metadata: DataFrame) -> DataFrame:
    """Registry names whose non-NULL provider codes all agree."""
    return (metadata.select("name", provider_code().alias("_p"))
            .where(F.col("_p").isNotNull())
            .groupBy("name").agg(F.count_distinct("_p").alias("_k"),
                                 F.min("_p").alias("provider"))
            .where(F.col("_k") == 1).select("name", "provider"))


# --- per-field profiles ----------------------------------------------------

FIELDS4 = ["overall_sentiment", "patient_sentiment", "call_topic",
           "issue_resolved"]
FIELDS5 = ["overall_sentiment", "provider_sentiment", "patient_sentiment",
           "call_topic", "issue_resolved"]


def insight_conflicts(insights: DataFrame) -> DataFrame:
    """Calls whose repeated insight rows disagree on a normalized field."""
    normed = insights.select(FILE, *[norm_value(c).alias(c) for c in FIELDS4])
    all_null = F.lit(True)
    for c in FIELDS4:
        all_null = all_null & F.col(c).isNull()
    names = ["overall_values", "patient_values", "topic_values",
             "resolved_values"]
    agg = normed.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(c).alias(n) for c, n in zip(FIELDS4, names)],
        F.count_if(all_null).alias("null_rows"))
    any_conflict = F.lit(False)
    for n in names:
        any_conflict = any_conflict | (F.col(n) >= 2)
    return agg.where((F.col("rows") > 1) & any_conflict)


def norm_value_sql(c: str) -> str:
    return f"lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


INSIGHT_CONFLICTS_SQL = f"""
WITH n AS (SELECT file_name, {norm_value_sql('overall_sentiment')} AS o, {norm_value_sql('patient_sentiment')} AS p,
  {norm_value_sql('call_topic')} AS t, {norm_value_sql('issue_resolved')} AS r FROM call_insights),
a AS (SELECT file_name, count(*) AS rows, count(DISTINCT o) AS overall_values,
  count(DISTINCT p) AS patient_values, count(DISTINCT t) AS topic_values,
  count(DISTINCT r) AS resolved_values,
  count(*) FILTER (WHERE o IS NULL AND p IS NULL AND t IS NULL AND r IS NULL) AS null_rows
  FROM n GROUP BY file_name)
SELECT * FROM a WHERE rows > 1 AND (overall_values >= 2 OR patient_values >= 2
  OR topic_values >= 2 OR resolved_values >= 2)
"""


def insight_consensus(insights: DataFrame) -> DataFrame:
    """Per call and field, the value most runs agreed on (NULL on a tie)."""
    stacked = insights.select(
        FILE, F.explode(F.array(*[
            F.struct(F.lit(c).alias("field"), norm_value(c).alias("value"))
            for c in FIELDS5])).alias("_f")).select(FILE, "_f.field",
                                                     "_f.value")
    counted = (stacked.where(F.col("value").isNotNull()
                             & (F.col("value") != ""))
               .groupBy(FILE, "field", "value").count())
    ranked = counted.groupBy(FILE, "field").agg(F.sort_array(F.collect_list(
        F.struct("count", "value")), asc=False).alias("_v"))
    top = F.when((F.size("_v") == 1)
                 | (F.col("_v")[0]["count"] != F.col("_v")[1]["count"]),
                 F.col("_v")[0]["value"])
    winners = (ranked.select(FILE, "field", top.alias("v"))
               .groupBy(FILE).pivot("field", FIELDS5).agg(F.first("v")))
    runs = insights.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(norm_value("overall_sentiment").isNotNull()
                   & (norm_value("overall_sentiment") != ""))
        .alias("parsed_runs"))
    return runs.join(winners, FILE, "left").select(FILE, *FIELDS5, "runs",
                                                   "parsed_runs")


def insight_value_domains(insights: DataFrame) -> DataFrame:
    """Stored values of each extracted field, counted, with their vocabulary
    check."""
    fields = ["overall_sentiment", "provider_sentiment", "patient_sentiment",
              "issue_resolved"]
    stacked = insights.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))
        for c in fields])).alias("_f")).select("_f.field", "_f.value")
    n = norm_value("value")
    expected = (F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
                .when(F.col("field") == "issue_resolved", n.isin("yes", "no"))
                .otherwise(n.isin("positive", "neutral", "negative")))
    return stacked.groupBy("field", "value").count().select(
        "field", "value", F.col("count").alias("rows"), n.alias("normalized"),
        expected.alias("expected"))


INSIGHT_VALUE_DOMAINS_SQL = f"""
WITH s AS (
  SELECT 'overall_sentiment' AS field, overall_sentiment AS value FROM call_insights
  UNION ALL SELECT 'provider_sentiment', provider_sentiment FROM call_insights
  UNION ALL SELECT 'patient_sentiment', patient_sentiment FROM call_insights
  UNION ALL SELECT 'issue_resolved', issue_resolved FROM call_insights)
SELECT field, value, count(*) AS rows, {norm_value_sql('value')} AS normalized,
  CASE WHEN value IS NULL THEN NULL
       WHEN field = 'issue_resolved' THEN {norm_value_sql('value')} IN ('yes', 'no')
       ELSE {norm_value_sql('value')} IN ('positive', 'neutral', 'negative') END AS expected
FROM s GROUP BY field, value
"""


def call_topics(insights: DataFrame) -> DataFrame:
    """Distinct (file_name, topic) pairs; topic lower case, trimmed, non-empty."""
    t = norm_value("call_topic")
    return (insights.select(FILE, t.alias("topic"))
            .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
            .distinct())


def topic_counts(insights: DataFrame) -> DataFrame:
    """Calls per normalized topic and their share of all insight calls."""
    # One-row total, joined on a constant key: its size bound is one row.
    total = insights.select(F.count_distinct(FILE).alias("_all"),
                            F.lit(1).alias("_k"))
    return (call_topics(insights).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("calls")).withColumn("_k", F.lit(1))
            .join(F.broadcast(total), "_k")
            .select("topic", "calls",
                    (F.col("calls") / F.col("_all")).alias("share")))


TOPIC_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT file_name, {norm_value_sql('call_topic')} AS topic FROM call_insights),
q AS (SELECT * FROM p WHERE topic IS NOT NULL AND topic <> '')
SELECT topic, count(*) AS calls,
  count(*) / (SELECT count(DISTINCT file_name) FROM call_insights) AS share
FROM q GROUP BY topic
"""


def topic_trend_weekly(insights: DataFrame) -> DataFrame:
    """Distinct calls per normalized topic and Monday-starting week."""
    t = norm_value("call_topic")
    rows = (insights.where(F.col("call_date").isNotNull())
            .select(FILE, t.alias("topic"),
                    F.date_trunc("week", "call_date").cast("date")
                    .alias("week"))
            .where(F.col("topic").isNotNull() & (F.col("topic") != "")))
    return rows.groupBy("week", "topic").agg(
        F.count_distinct(FILE).alias("calls"))


TOPIC_TREND_WEEKLY_SQL = f"""
SELECT CAST(date_trunc('week', call_date) AS DATE) AS week, {norm_value_sql('call_topic')} AS topic,
  count(DISTINCT file_name) AS calls
FROM call_insights
WHERE call_date IS NOT NULL AND {norm_value_sql('call_topic')} IS NOT NULL AND {norm_value_sql('call_topic')} <> ''
GROUP BY ALL
"""


def approx_top_topics(insights: DataFrame, k: int = 10, rsd: float = 0.005
                      ) -> DataFrame:
    """The k most frequent topics by an approximate distinct-call count.

    One HyperLogLog sketch per topic is merged across partitions, so the
    (call, topic) pairs are never shuffled; only one row per topic reaches
    the final top-k.
    """
    t = norm_value("call_topic")
    counted = (insights.select(FILE, t.alias("topic"))
               .where(F.col("topic").isNotNull() & (F.col("topic") != ""))
               .groupBy("topic")
               .agg(F.approx_count_distinct(FILE, rsd).alias("approx_count")))
    top = counted.orderBy(F.desc("approx_count"), "topic").limit(k)
    w = Window.orderBy(F.desc("approx_count"), "topic")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "topic", "approx_count")
