"""Scoring texts with a backoff language model over words.

The model is a weighted automaton.  Every run of up to ``order - 1`` words in
the training texts is a state.  A state has an arc for each word that followed
it, and a failure arc to the state without the run's first word; the last state
knows no word before and reads any word.  A text is read from left to right.

A state seen n times is trusted with n / (n + PRIOR), and its failure arc
weighs the rest, PRIOR / (n + PRIOR).  An arc adds its own share to what the
way over the failure arc gives, so each state's probabilities sum to one.

All weights follow from the counts of runs, so only counts are moved.  Each
batch of texts sends its distinct runs to ranges of their hashes, where the
counts of all batches are added up, and gets the sums back: that part of the
automaton which its texts can reach.  No task holds the whole model, whose size
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import read_documents, stage_lean
from callscope.llm.words import FOLDED, mix, slices, split_words

# Words in the longest runs that are counted.
ORDER = 3
# Added to every word's count.
ADDED = 0.1
# How often a state must be seen to be trusted by half.
PRIOR = 4.0
# Characters of text in a batch, and for each range of hashes.
TEXT_CHARS = 4_000_000
#: Stands for the end of a text, and for what comes before its start.
END = np.uint64(1)
_ONE = np.uint64(1)
_KEY_BITS = 63


def token_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes of all texts, each text followed by END, and where
    each text's tokens start."""
    words = split_words(texts, FOLDED)
    return np.insert(words.code, words.first[1:], END), \
        words.first + np.arange(len(words.first))


def runs(codes: np.ndarray, first: np.ndarray, order: int) -> np.ndarray:
    """63-bit hashes of the runs of 1 to ``order`` tokens (rows) that end at
    each token (columns).  Hashes of single tokens are odd, all others even."""
    found = np.empty((order, len(codes)), np.uint64)
    found[0] = codes >> _ONE | _ONE
    start = END
    for k in range(1, order):
        before = np.empty_like(codes)
        before[1:] = found[k - 1, :-1]
        before[first[:-1]] = start
        found[k] = mix(mix(before) + codes) >> np.uint64(2) << _ONE
        start = mix(start + END)
    return found


def log_chances(counts: np.ndarray, first: np.ndarray, tokens: int,
                distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each token without and with the words before it,
    from the training counts of its runs (as in :func:`runs`)."""
    chance = (counts[0] + ADDED) / (tokens + ADDED * (distinct + 1))
    base = np.log10(chance)
    texts = counts[0, -1] if counts.size else 0  # each text has one end
    for k in range(1, len(counts)):
        seen = np.empty(counts.shape[1])
        seen[1:] = counts[k - 1, :-1]
        seen[first[:-1]] = texts
        chance = (counts[k] + PRIOR * chance) / (seen + PRIOR)
    return base, np.log10(chance)


def _pack(values: np.ndarray) -> bytes:
    """Compressed, with bytes of equal weight side by side, since the high ones
    are mostly zero."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T))


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data),
                           np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _numbered(batches: Iterator[pa.RecordBatch]
              ) -> Iterator[tuple[int, pa.RecordBatch, list[str | None]]]:
    """Batches of bounded text (last column) and their texts, each with a
    number of its own that is the same whenever the table is read."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.columns[-1].to_pylist()
        for part in slices(texts, TEXT_CHARS):
            yield (number, batch.slice(part.start, part.stop - part.start),
                   texts[part])
            number += 1


def _count(texts: DataFrame, order: int, ranges: int) -> DataFrame:
    """(batch, range, counts, check, tokens, distinct): how often each distinct
    run of a batch stands in the training texts, in the order of their hashes.

    ``tokens`` and ``distinct`` are the range's own, in one of its rows.
    """
    step = (1 << _KEY_BITS) // ranges + 1
    starts = np.arange(ranges + 1, dtype=object) * step
    starts = np.minimum(starts, (1 << _KEY_BITS) - 1).astype(np.uint64)

    def send(batches):
        for number, batch, text in _numbered(batches):
            codes, first = token_codes(text)
            other = ~np.array(batch.column("trained").to_pylist(), bool)
            # The lowest bit tells runs that don't count.
            keys = runs(codes, first, order)
            keys <<= _ONE
            keys |= np.repeat(other.astype(np.uint64), np.diff(first))
            keys = keys.ravel()
            keys.sort()
            new = np.flatnonzero(np.append(
                True, keys[1:] >> _ONE != keys[:-1] >> _ONE))
            n = np.diff(np.append(new, len(keys))) - np.add.reduceat(
                keys & _ONE, new).astype(np.int64)
            keys = keys[new] >> _ONE
            cuts = np.searchsorted(keys, starts)
            cuts[-1] = len(keys)
            used = np.flatnonzero(np.diff(cuts))
            for at in range(0, len(used), 64):
                some = used[at:at + 64]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(some, pa.int32()),
                    "batch": pa.array([number] * len(some), pa.int64()),
                    "keys": [_pack(np.diff(keys[cuts[r]:cuts[r + 1]],
                                           prepend=starts[r])) for r in some],
                    "n": [_pack(n[cuts[r]:cuts[r + 1]]) for r in some]})

    def add(table: pa.Table) -> pa.Table:
        of = int(table["range"][0].as_py())
        keys = [np.cumsum(_unpack(k)) + starts[of]
                for k in table["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate(
            [_unpack(n) for n in table["n"].to_pylist()])).astype(np.int64)
        words = total[(found & _ONE).astype(bool)]
        rest = [0] * (len(keys) - 1)
        return pa.table({
            "batch": table["batch"], "range": table["range"],
            "counts": pa.array(map(_pack, np.split(total[at], cuts)),
                               pa.binary()),
            "check": pa.array([int(k.sum().view(np.int64)) for k in keys]),
            "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((words > 0).sum()), *rest],
                                 pa.int64())})

    sent = texts.select("trained", "text").mapInArrow(
        send, "range int, batch long, keys binary, n binary")
    return sent.groupBy("range").applyInArrow(
        add, "batch long, range int, counts binary, check long, tokens long, "
        "distinct long")


def score(docs: DataFrame, trained: Column | bool = True,
          order: int = ORDER) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``trained`` is true
    and score all of them.

    Returns doc_id, trained, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability of the words alone) and score
    (with up to ``order - 1`` words before each).

    NULL, empty and blank texts consist of their end alone.  Rows with equal or
    NULL doc_id are scored apart.  Where ``trained`` is NULL, a row is scored
    only.  ``docs`` is read twice and must give its rows in the same order, as
    stored tables do; otherwise the job fails.
    """
    trained = trained if isinstance(trained, Column) else F.lit(trained)
    texts = docs.select("doc_id", F.coalesce(trained, F.lit(False)).alias(
        "trained"), F.col("text").cast("string"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = stage_lean(_count(texts, order, chars // TEXT_CHARS + 1),
                        "run-counts")
    tokens, distinct = (n or 0 for n in counts.agg(
        F.sum("tokens"), F.sum("distinct")).first())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches):
        for at, batch, _ in _numbered(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([at] * batch.num_rows, pa.int64()), *batch.columns],
                ["batch", *batch.schema.names])

    def read(batch: pa.Table, sums: pa.Table) -> pa.Table:
        codes, first = token_codes(batch["text"].to_pylist())
        keys, at = np.unique(runs(codes, first, order), return_inverse=True)
        sums = sums.sort_by("range")
        n = np.concatenate([np.zeros(0, np.uint64), *map(
            _unpack, sums["counts"].to_pylist())]).astype(float)
        check = sums["check"].to_numpy().astype(np.int64).sum()
        if len(n) != len(keys) or check != keys.sum().view(np.int64):
            raise ValueError("the texts changed between two reads; store them "
                             "in a table first")
        n = n[at].reshape(order, -1)
        starts = first[:-1]
        base, full = log_chances(n, first, tokens, distinct)
        return pa.table({
            "doc_id": batch["doc_id"], "trained": batch["trained"],
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((n[0] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), tokens),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(full, starts)})

    numbered = texts.mapInArrow(
        number, f"batch long, doc_id {kind}, trained boolean, text string")
    return stage_lean(
        numbered.groupBy("batch").cogroup(counts.groupBy("batch")).applyInArrow(
            read, f"doc_id {kind}, trained boolean, n_tokens long, n_known "
            "long, train_tokens long, base_score double, score double"),
        "scores")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model of nine tenths of them.  A row without
    doc_id belongs to neither part: it is scored, but not learned from."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score(read_documents(spark, folder), part != 0).select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), ~F.col("trained"))
        .alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")
