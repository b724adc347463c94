"""Ordered call transcripts kept current from a stream of segments.

Each micro-batch adds its rows to a row store, rebuilds the transcripts of
the calls it touched from all of their stored rows, and adds them to the
transcript table as new versions; readers take a call's newest one.  A
transcript is a pure function of the call's rows, so the result ignores
arrival order and batch boundaries, and a replayed batch rewrites the same
partitions.

Most calls arrive within one batch.  Only calls that an earlier batch brought
rows of are looked up in the row store, which is partitioned by a hash bucket
of the call key as well, and no transcript of another call is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from callscope import schemas
from callscope.operators.transcripts import build_transcripts
from callscope.sources import sinks
from callscope.streaming import state

KEY = "audio_filename"
TRANSCRIPTS = T.StructType([T.StructField(KEY, T.StringType()),
                            T.StructField("transcript", T.StringType()),
                            T.StructField("line_count", T.LongType())])
ROW_COLUMNS = ["audio_filename", "speaker", "text", "start", "end"]
ROWS = T.StructType([f for f in schemas.SEGMENTS.fields
                     if f.name in ROW_COLUMNS]
                    + [T.StructField("bucket", T.IntegerType())])
# Calls by the hash of their key, so that many of them are still a small table.
CALLS = T.StructType([T.StructField("call", T.LongType()),
                      T.StructField("bucket", T.IntegerType())])


# The table the stream converges to once every row has arrived.
STREAM_TRANSCRIPTS_SQL = """
SELECT audio_filename,
  coalesce(string_agg(speaker || ': ' || text, chr(10)
    ORDER BY start ASC NULLS LAST, "end" ASC NULLS LAST, speaker || ': ' || text), '') AS transcript,
  count(speaker || ': ' || text) AS line_count
FROM call_segments GROUP BY audio_filename
"""


class TranscriptUpdater:
    """The ``foreachBatch`` function of the transcript stream."""

    def __init__(self, target: str, state_dir: str, buckets: int = 64):
        self.target = target
        self.rows_dir = f"{state_dir}/rows"
        self.calls_dir = f"{state_dir}/calls"
        self.buckets = buckets

    def _returning(self, spark: SparkSession, own: DataFrame, batch_id: int
                   ) -> DataFrame:
        """Calls of this batch that an earlier one brought rows of."""
        state.write_batch(own.select("call", "bucket").distinct(),
                          self.calls_dir, batch_id)
        seen = state.read_upto(spark, self.calls_dir, CALLS, batch_id)
        return sinks.stage(
            seen.groupBy("call", "bucket").agg(
                F.max(state.BATCH).alias("last"), F.count(F.lit(1)).alias("n"))
            .where((F.col("last") == batch_id) & (F.col("n") > 1))
            .select("call", "bucket"), "returning-calls")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*ROW_COLUMNS).withColumn(
            "bucket", state.bucket_of(KEY, self.buckets))
        state.write_batch(rows, self.rows_dir, batch_id, "bucket")
        stored = state.read_upto(spark, self.rows_dir, ROWS, batch_id).where(
            F.col(KEY).isNotNull()).withColumn("call", F.xxhash64(KEY))
        own = stored.where(F.col(state.BATCH) == batch_id)
        returning = self._returning(spark, own, batch_id)
        buckets = [r[0] for r in returning.select("bucket").distinct()
                   .collect()]
        # Another call with the same hash comes along with all of its rows, so
        # its transcript is written once more, unchanged.
        earlier = stored.where((F.col(state.BATCH) < batch_id)
                               & F.col("bucket").isin(buckets)).join(
            returning.select("call"), "call", "left_semi")
        fresh = build_transcripts(own.unionByName(earlier))
        state.write_batch(fresh.select(*TRANSCRIPTS.names), self.target,
                          batch_id)


def start_transcript_stream(segments_stream: DataFrame, target: str,
                            checkpoint: str, state_dir: str,
                            buckets: int = 64, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Start keeping ``target`` current from a streaming segments DataFrame.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to process what is there and stop).
    """
    writer = (segments_stream.writeStream
              .foreachBatch(TranscriptUpdater(target, state_dir, buckets))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_transcripts(spark: SparkSession, target: str) -> DataFrame:
    """The newest transcript of every call."""
    versions = state.read_upto(spark, target, TRANSCRIPTS, 1 << 62)
    return versions.groupBy(KEY).agg(F.max_by(
        F.struct("transcript", "line_count"), state.BATCH).alias("newest")
        ).select(KEY, "newest.transcript", "newest.line_count")
