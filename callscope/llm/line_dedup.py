"""Removing lines that repeat across documents.

What is known about lines lives in runs: Parquet tables sorted by line hash,
one per batch of documents.  Runs are kept in levels; when a level is full,
its runs are merged into one run of the next level, so that n batches leave
only about log(n) runs to look up and each row is rewritten log(n) times.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts, read_documents
from callscope.sources.sinks import stage

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
FANOUT = 4

_BLANKS = " \t\n\x0b\x0c\r"
_LOWER = {i: i + 32 for i in range(65, 91)}


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer blanks and with A-Z lower-cased;
    None for a line that is too short to count."""
    key = line.strip(_BLANKS)
    if len(key) < min_chars:
        return None
    # bytes.lower changes A-Z only.
    return xxhash.xxh3_128_digest(
        key.encode("utf-8", "surrogatepass").lower())


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key): the distinct line hashes of each row of ``docs``."""

    def work(ids, texts):
        rows = [(i, key) for i, text in zip(ids, texts)
                for key in {line_key(x, min_chars)
                            for x in (text or "").split("\n")} - {None}]
        return [r[0] for r in rows], [r[1] for r in rows]

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"),
                     "doc_id long, key binary", work)


class LineRuns:
    """Levelled sorted runs of line hashes in the shared folder.

    Each row has the number of documents that hold the line and the largest
    doc_id among them.  ``levels`` holds the runs of each level, newest last.
    """

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Add a batch of (doc_id, key) as a run.  A document's rows must all
        be in one batch."""
        self._put(keys.distinct().groupBy("key").agg(
            F.count(F.lit(1)).alias("documents"),
            F.max("doc_id").alias("keeper")), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(stage(run.sortWithinPartitions("key"), "line-run"))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._put(_merged(runs), level + 1)

    def rows(self) -> DataFrame | None:
        """One row per known line, or None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs) if runs else None


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.union(run)
    return rows.groupBy("key").agg(F.sum("documents").alias("documents"),
                                   F.max("keeper").alias("keeper"))


def drop_lines(docs: DataFrame, dropped: DataFrame,
               min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove from each document the lines named in ``dropped`` (doc_id,
    key).  Returns ``docs`` as struct column ``row``, the remaining ``text``,
    and the counts ``n_lines`` (before) and ``n_dropped``."""
    lists = dropped.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns])
                       .alias("row"))
    joined = rows.join(lists, F.col("row.doc_id").cast("long")
                       .eqNullSafe(lists.doc_id), "left")

    def clean(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            kept, total, lost = [], [], []
            for text, keys in zip(texts, batch.column("keys").to_pylist()):
                lines = (text or "").split("\n")
                total.append(len(lines))
                if keys:
                    keys = set(keys)
                    lines = [x for x in lines
                             if line_key(x, min_chars) not in keys]
                    text = "\n".join(lines)
                kept.append(text)
                lost.append(total[-1] - len(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()),
                 pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
                names=["row", "text", "n_lines", "n_dropped"])

    # The text travels once, beside the other columns.
    others = [c for c in docs.columns if c != "text"]
    slim = joined.select(
        F.struct(*[F.col(f"row.`{c}`").alias(c) for c in others]).alias("row"),
        F.col("row.text").alias("text"), "keys")
    kind = slim.schema["row"].dataType.simpleString()
    schema = f"row {kind}, text string, n_lines long, n_dropped long"
    return slim.mapInArrow(clean, schema)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                   min_documents: int = MIN_DOCUMENTS,
                   batches: int = BATCHES) -> DataFrame:
    """(doc_id, key) of every line to drop: lines of at least ``min_chars``
    characters held by at least ``min_documents`` documents, except in the
    largest doc_id that holds them.

    The documents enter the runs in ``batches`` batches; the lines are then
    looked up in the runs in one sorted merge.  Rows with equal doc_id count
    as one document, and so do all rows without doc_id, which come first.
    """
    keys = stage(line_keys(docs, min_chars).select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "key",
        F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).drop("batch"))
    common = runs.rows().where(F.col("documents") >= min_documents)
    found = keys.select("doc_id", "key").join(common, "key").where(
        F.col("doc_id") < F.col("keeper"))
    return found.select(
        F.nullif("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "key")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS,
                        batches: int = BATCHES) -> DataFrame:
    """``docs`` as struct ``row`` with the cleaned ``text`` and the counts
    ``n_lines`` and ``n_dropped`` (see ``repeated_lines``).  A NULL text
    stays NULL and counts as one empty line."""
    return drop_lines(docs, repeated_lines(docs, min_chars, min_documents,
                                           batches), min_chars)


def drop_seen_lines(docs: DataFrame, runs: LineRuns,
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """Clean one new batch against everything seen before, then add its
    lines to ``runs``: lines that an earlier batch held are dropped, lines
    that repeat only within the batch stay."""
    keys = stage(line_keys(docs, min_chars), "lines")
    known = runs.rows()
    if known is None:
        fresh, dropped = keys, keys.limit(0)
    else:
        fresh = keys.join(known, "key", "left_anti").select(*keys.columns)
        dropped = keys.join(known, "key", "left_semi")
    cleaned = stage(drop_lines(docs, dropped, min_chars), "cleaned")
    runs.add(fresh)
    return cleaned


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once lines that three or more
    documents share are kept only in the last of them."""
    found = drop_repeated_lines(read_documents(spark, folder))
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
