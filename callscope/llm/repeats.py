"""Removing long word sequences that an earlier document already holds.

Long repeats are found by recompression.  The words of a text are its first
symbols.  A run of one word becomes a symbol; then, round after round, a pair
of neighbours becomes a symbol where a coin that belongs to the left one's name
shows heads and the right one's tails.  A new symbol's name is a hash of its
parts, so equal sequences get equal names in all tasks without a dictionary,
and all symbols but those near the ends of a repeated passage are the same in
each of its copies.

For each symbol we know its context: the words that were looked at to make it.
A window of words around a symbol's whole context can only repeat where the
symbol repeats.  One Spark round therefore counts symbols, and only windows
without a symbol that is unique to one text are hashed and compared themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts, read_documents
from callscope.llm.words import PLAIN, mix, powers, slices, split_words
from callscope.sources.sinks import stage

WINDOW_WORDS = 50
ROUNDS = 7
#: Stands between texts; belongs to no symbol and no window.
GAP = np.uint64(0)


class Symbols(NamedTuple):
    """Names of the symbols and the range of words each depends on."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray


def word_line(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' word hashes with a gap before and after each text, and the
    place of each text's first word."""
    words = split_words(texts, PLAIN)
    line = np.append(np.insert(words.code, words.first[:-1], GAP), GAP)
    return line, words.first[:-1] + np.arange(1, len(words.first))


def recompress(line: np.ndarray, rounds: int) -> Symbols:
    """Name runs of equal words, then pairs of neighbours ``rounds`` times."""
    start = np.flatnonzero(np.append(True, (line[1:] != line[:-1])
                                     | (line[1:] == GAP)))
    end = np.append(start[1:], len(line))
    name = line[start]
    size = end - start
    name = np.where(size > 1, mix(name + size.astype(np.uint64)), name)
    # That a run ends is known from the words beside it.
    low, high = start - 1, end + 1
    for turn in range(rounds):
        coin = (mix(name + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        text = name != GAP
        heads, tails = coin & text, ~coin & text
        pair = np.append(heads[:-1] & tails[1:], False)
        second = np.append(False, pair[:-1])
        # A symbol that stays alone depends on the neighbour that it might
        # have joined.
        right = heads
        left = tails & ~second
        new_low, new_high = low.copy(), high.copy()
        at = np.flatnonzero(right)
        new_low[at] = np.minimum(low[at], low[at + 1])
        new_high[at] = np.maximum(high[at], high[at + 1])
        at = np.flatnonzero(left)
        new_low[at] = np.minimum(low[at], low[at - 1])
        new_high[at] = np.maximum(high[at], high[at - 1])
        at = np.flatnonzero(pair)
        name = name.copy()
        name[at] = mix(name[at] * np.uint64(3) + mix(name[at + 1]))
        keep = ~second
        name, low, high = name[keep], new_low[keep], new_high[keep]
    return Symbols(name, low, high)


def telling(line: np.ndarray, symbols: Symbols, window: int) -> Symbols:
    """The symbols whose context lies within a text and fits a window."""
    gaps = np.cumsum(line == GAP)
    low = np.maximum(symbols.low, 0)
    high = np.minimum(symbols.high, len(line))
    inside = gaps[high - 1] == gaps[low] - (line[low] == GAP)
    keep = (inside & (symbols.name != GAP)
            & (symbols.high - symbols.low <= window))
    return Symbols(*(x[keep] for x in symbols))


def open_windows(line: np.ndarray, unique: Symbols,
                 window: int) -> np.ndarray:
    """Starts of the windows within one text that hold no unique symbol's
    whole context."""
    if len(line) <= window:
        return np.zeros(0, np.int64)
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, np.maximum(unique.high - window, 0), 1)
    np.add.at(change, unique.low + 1, -1)
    gaps = np.append(0, np.cumsum(line == GAP))
    starts = np.arange(len(line) - window + 1)
    whole = gaps[window:] == gaps[:-window]
    return starts[whole & (np.cumsum(change)[:len(starts)] == 0)]


def window_hashes(line: np.ndarray, starts: np.ndarray,
                  window: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit and another 32-bit hash of the windows at ``starts``."""
    up, down = powers(len(line))
    found = []
    for codes in (line, mix(line + np.uint64(7))):
        total = np.append(np.uint64(0), np.cumsum(codes * up[:len(line)]))
        found.append(mix((total[starts + window] - total[starts])
                         * down[starts]))
    return found[0].view(np.int64), (found[1] >> np.uint64(33)).astype(np.int32)


def _symbol_table(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """(name, text_key, doc_id) of every telling symbol."""

    def work(ids, keys, texts):
        line, first = word_line(texts)
        found = telling(line, recompress(line, rounds), window)
        text = np.searchsorted(first, found.low + 1, "right") - 1
        text = text.clip(min=0)
        has_id = np.array([i is not None for i in ids])[text]
        number = np.array([i or 0 for i in ids], np.int64)
        return (found.name.view(np.int64), np.array(keys, np.int64)[text],
                pa.array(number[text], mask=~has_id))

    return map_texts(docs.select("doc_id", "text_key", "text"),
                     "name long, text_key long, doc_id long", work)


def _windows(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """(hash, check, doc_id, text_key, start) of the windows of ``docs`` that
    may repeat; ``shared`` has the names that other texts have too."""

    def run(batches):
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:3]]
            names = batch.column(3)
            for part in slices(columns[2]):
                ids, keys, texts = (c[part] for c in columns)
                shared = names.slice(part.start, part.stop - part.start)
                line, first = word_line(texts)
                found = telling(line, recompress(line, rounds), window)
                known = shared.flatten().to_numpy(zero_copy_only=False)
                alone = ~np.isin(found.name.view(np.int64), known)
                starts = open_windows(line, Symbols(*(x[alone] for x in found)),
                                      window)
                text = np.searchsorted(first, starts, "right") - 1
                code, check = window_hashes(line, starts, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), pa.array(check),
                     pa.array(np.array(ids, np.int64)[text]),
                     pa.array(np.array(keys, np.int64)[text]),
                     pa.array((starts - first[text]).astype(np.int32))],
                    names=["hash", "check", "doc_id", "text_key", "start"])

    return docs.select("doc_id", "text_key", "text", "shared").mapInArrow(
        run, "hash long, check int, doc_id long, text_key long, start int")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS,
                   rounds: int = ROUNDS) -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts in a
    document with a smaller doc_id.

    Returns the other columns of ``docs`` as struct ``row``, the kept words
    joined by one space as ``text``, ``n_words`` (before) and ``n_removed``.
    NULL and blank texts have no words.  A row without doc_id keeps its words
    and takes none from others; rows with equal doc_id don't affect each other.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"),
                       F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key"), "text")
    # Whole copies: all windows of the later ones are in the first one.
    same = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64("text").alias("text_key"),
                       F.md5(F.col("text").cast("binary")).alias("content"))
    same = stage(same.where(F.col("doc_id").isNotNull()).distinct(), "texts")
    first = same.groupBy("content").agg(F.min("doc_id").alias("least"))
    copies = same.join(first, "content").where(
        F.col("doc_id") > F.col("least")).select("doc_id", "text_key",
                                                 F.lit(True).alias("copy"))
    # Symbols that at least two different texts have, listed by document.
    symbols = stage(_symbol_table(rows, window, rounds), "symbols")
    # Staged, so that the join below can split names that very many have.
    shared = stage(symbols.groupBy("name").agg(
        F.min("text_key").alias("a"), F.max("text_key").alias("b")).where(
        F.col("a") != F.col("b")).select("name"), "shared")
    listed = symbols.join(shared, "name").groupBy("doc_id", "text_key").agg(
        F.collect_set("name").alias("shared"))
    known = stage(listed.join(copies, ["doc_id", "text_key"], "full"), "known")
    open_rows = rows.join(known.where("copy IS NULL"),
                          ["doc_id", "text_key"], "left").where(
        F.col("doc_id").isNotNull())
    windows = stage(_windows(open_rows, window, rounds), "windows")
    least = stage(windows.groupBy("hash", "check").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where(
        F.col("least") < F.col("most")).drop("most"), "least")
    found = windows.join(least, ["hash", "check"]).where(
        F.col("doc_id") > F.col("least"))
    removed = found.groupBy("doc_id", "text_key").agg(
        F.collect_list("start").alias("starts"))
    removed = removed.join(known.where("copy").select(
        "doc_id", "text_key", "copy"), ["doc_id", "text_key"], "full")
    joined = rows.join(removed, ["doc_id", "text_key"], "left").select(
        "row", "text", "starts", "copy")

    def cut(batches):
        for batch in batches:
            kept, total, lost = [], [], []
            for text, starts, copy in zip(*(c.to_pylist()
                                            for c in batch.columns[1:])):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                if copy and len(words) >= window:
                    words = []
                elif starts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.array(starts) + window, -1)
                    words = [w for w, n in zip(words, np.cumsum(change))
                             if not n]
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                lost.append(total[-1] - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()),
                 pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
                names=["row", "text", "n_words", "n_removed"])

    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(
        cut, f"row {kind}, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 50 or more words
    that a document with a smaller id holds."""
    found = remove_repeats(read_documents(spark, folder))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words",
                        "n_removed", F.sha2("text", 256).alias("kept_sha256"))
