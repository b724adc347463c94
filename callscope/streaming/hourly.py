"""Hourly ingest counts kept current from a stream of segments.

Per hour of ``ingested_at``: rows, distinct calls, and late rows (more than
one day after the call's first row).  Exact distinct counts and a lateness
that depends on each call's earliest row, which may itself arrive late, are
not expressible as Spark's built-in streaming aggregates without dropping
late data, so each micro-batch keeps two small state tables and recomputes
only the days it affected:

* a row store of (call, ingested_at, count), partitioned by batch and day;
* each call's earliest ``ingested_at`` per batch.

The days a batch affects are its own rows' days, plus, for a call whose
earliest row moved earlier, the days whose rows may have become late.  The
result table is partitioned by day and those days are overwritten with
counts recomputed from the store, so the result is the same for any arrival
order or batch boundaries, and a replayed batch rewrites the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callscope.sources import sinks
from callscope.streaming import state

KEY = "audio_filename"
TS = "ingested_at"
LATE_AFTER = "INTERVAL 1 DAY"

HOURLY = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                       T.StructField("segments", T.LongType()),
                       T.StructField("calls", T.LongType()),
                       T.StructField("late_segments", T.LongType())])
ROWS = T.StructType([T.StructField(KEY, T.StringType()),
                     T.StructField(TS, T.TimestampNTZType()),
                     T.StructField("n", T.LongType()),
                     T.StructField("day", T.DateType())])
FIRSTS = T.StructType([T.StructField(KEY, T.StringType()),
                       T.StructField("first_at", T.TimestampNTZType())])

# The table the stream converges to once every row has arrived.
STREAM_INGEST_HOURLY_SQL = """
WITH r AS (SELECT audio_filename, ingested_at,
             min(ingested_at) OVER (PARTITION BY audio_filename) AS f
           FROM call_segments WHERE ingested_at IS NOT NULL)
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS segments,
  count(DISTINCT audio_filename) AS calls,
  count(*) FILTER (WHERE ingested_at > f + INTERVAL 1 DAY) AS late_segments
FROM r GROUP BY 1
"""


def _firsts(df: DataFrame) -> DataFrame:
    return df.groupBy(KEY).agg(F.min("first_at").alias("first_at"))


def _of_calls(df: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows of ``df`` whose call is in ``calls`` (NULL names match)."""
    return df.join(calls, df[KEY].eqNullSafe(calls[KEY]), "left_semi")


def hourly_counts(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Hourly counts from (call, ingested_at, n) rows and each call's first
    row time.  NULL file names form one group, as in SQL grouping."""
    j = rows.join(firsts, rows[KEY].eqNullSafe(firsts[KEY]), "left").select(
        rows[KEY], rows[TS], rows["n"], firsts["first_at"])
    late = F.col(TS) > F.col("first_at") + F.expr(LATE_AFTER)
    return j.groupBy(F.date_trunc("hour", TS).alias("window_start")).agg(
        F.sum("n").cast("long").alias("segments"),
        F.countDistinct(KEY).alias("calls"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("long")
        .alias("late_segments"))


class HourlyUpdater:
    """The ``foreachBatch`` function of the hourly ingest stream."""

    def __init__(self, target: str, state_dir: str):
        self.target = target
        self.rows_dir = f"{state_dir}/rows"
        self.firsts_dir = f"{state_dir}/firsts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        agg = (batch.where(F.col(TS).isNotNull())
               .groupBy(KEY, TS).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("day", F.to_date(TS)))
        agg = sinks.stage(agg, "hourly-batch")
        state.write_batch(agg, self.rows_dir, batch_id, "day")
        state.write_batch(agg.groupBy(KEY).agg(F.min(TS).alias("first_at")),
                          self.firsts_dir, batch_id)
        # First-row times are looked up only for the calls that need them:
        # the batch's calls (to find first rows that moved earlier) and the
        # calls present in the affected days.
        store = state.read_upto(spark, self.firsts_dir, FIRSTS, batch_id)
        batch_calls = agg.select(KEY).distinct()
        firsts_now = _firsts(_of_calls(store, batch_calls))
        before = _firsts(_of_calls(state.read_upto(
            spark, self.firsts_dir, FIRSTS, batch_id - 1), batch_calls))
        # Calls whose first row moved earlier: rows in
        # (new first + 1 day, old first + 1 day] may have become late.
        moved = firsts_now.alias("n").join(
            before.alias("o"), F.col("n." + KEY).eqNullSafe(F.col("o." + KEY))
        ).where(F.col("n.first_at") < F.col("o.first_at")).select(
            F.explode(F.sequence(
                F.to_date(F.col("n.first_at") + F.expr(LATE_AFTER)),
                F.to_date(F.col("o.first_at") + F.expr(LATE_AFTER)))
            ).alias("day"))
        days = agg.select("day").union(moved).distinct()
        # The day list is bounded by the calendar span of the data.
        affected = [r.day for r in days.collect()]
        if not affected:
            return
        rows = sinks.stage(state.read_upto(
            spark, self.rows_dir, ROWS, batch_id).where(
            F.col("day").isin(affected)), "hourly-rows")
        firsts = _firsts(_of_calls(store, rows.select(KEY).distinct()))
        result = hourly_counts(rows, firsts).withColumn(
            "day", F.to_date("window_start"))
        staged = sinks.stage(result, "hourly-days")
        (staged.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(self.target))


def start_hourly_stream(segments_stream: DataFrame, target: str,
                        checkpoint: str, state_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the hourly table at ``target`` current."""
    writer = (segments_stream.select(KEY, TS).writeStream
              .foreachBatch(HourlyUpdater(target, state_dir))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_hourly(spark: SparkSession, target: str) -> DataFrame:
    return state.read_bucketed(spark, target, HOURLY)
