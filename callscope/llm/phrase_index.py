"""A positional inverted index of a corpus, and phrase search in it.

The index is cut into shards of consecutive documents.  A shard stores, for
each term, the sorted positions at which it occurs.  A phrase is looked up by
taking the positions of its rarest term and keeping those at which the next
rarer terms occur at their own distance, until every term has been matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts, read_documents
from callscope.llm.words import ALNUM, split_words
from callscope.sources.sinks import stage
from callscope.sources.tables import read_table, table_path

WINDOW_WORDS = 10
# Characters of text in a shard, and empty positions between its documents.
SHARD_CHARS = 3_000_000
GAP = 64
# Item words sent to the tasks at once, and candidate positions held there.
BLOCK_WORDS = 1_000_000
CANDIDATES = 1 << 20

_INDEX = ("shard long, doc_ids array<long>, first array<long>, terms binary, "
          "starts binary, positions binary")
_MATCH = "shard long, row int, item_id string, start long, end long"


def build_index(docs: DataFrame) -> DataFrame:
    """Store the postings of all words of ``docs`` in the shared folder, one
    row per shard: the documents' ids and first words, the term hashes in
    order, where each term's postings start, and the positions."""

    def work(ids, texts):
        words = split_words(texts, ALNUM)
        size = np.diff(words.first)
        position = (np.arange(len(words.code))
                    + GAP * np.repeat(np.arange(len(size)), size))
        order = np.argsort(words.code, kind="stable")
        terms, starts = np.unique(words.code[order], return_index=True)
        task = TaskContext.get()
        work.shards += 1
        return ([(task.partitionId() << 32) + work.shards], [ids],
                [words.first], [terms.tobytes()],
                [starts.astype(np.int32).tobytes()],
                [position[order].astype(np.int32).tobytes()])

    work.shards = 0
    return stage(map_texts(docs.select(F.col("doc_id").cast("long"), "text"),
                           _INDEX, work, SHARD_CHARS), "phrase-index")


class Windows(NamedTuple):
    """Phrases to look for: term hashes (0 beyond ``size``) and item."""

    terms: np.ndarray
    size: np.ndarray
    item: np.ndarray


def item_windows(texts: list[str | None], words: int) -> Windows:
    """All runs of ``words`` consecutive words of each text; a shorter text,
    unless it has no words, is one run."""
    found = split_words(texts, ALNUM)
    terms, size, item = [], [], []
    for i, (a, b) in enumerate(zip(found.first, found.first[1:])):
        for at in range(a, max(b - words, a) + 1 if b > a else a):
            run = found.code[at:min(at + words, b)]
            terms.append(np.pad(run, (0, words - len(run))))
            size.append(len(run))
            item.append(i)
    return Windows(np.array(terms, np.uint64).reshape(-1, words),
                   np.array(size, np.int64), np.array(item, np.int64))


class Postings:
    """The postings of one shard, ready for search."""

    def __init__(self, terms: bytes, starts: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        at = np.frombuffer(positions, np.int32).astype(np.int64)
        self.starts = np.append(np.frombuffer(starts, np.int32), len(at))
        self.counts = np.diff(self.starts)
        self.positions = at
        # Term number and position in one value, in ascending order.
        self.keys = (np.repeat(np.arange(len(self.terms)), self.counts)
                     << 32) + at

    def search(self, windows: Windows,
               reach: int | None = None) -> Iterator[tuple]:
        """(window number, position) of every occurrence.

        Without ``reach`` the words must follow each other exactly.  With it,
        every word must occur at most ``reach`` positions from the rarest
        one, in any order, and the position is the rarest word's.
        """
        if not len(self.terms) or not len(windows.size):
            return
        slot = np.searchsorted(self.terms, windows.terms).clip(
            max=len(self.terms) - 1)
        used = np.arange(slot.shape[1]) < windows.size[:, None]
        known = self.terms[slot] == windows.terms
        full = np.flatnonzero((known | ~used).all(axis=1))
        often = np.where(used[full], self.counts[slot[full]], 1 << 40)
        by_rarity = np.argsort(often, axis=1, kind="stable")
        rarest = slot[full, by_rarity[:, 0]]
        # Positions of the rarest terms, in blocks of bounded size.
        total = np.cumsum(self.counts[rarest])
        at = 0
        while at < len(full):
            done = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, done + CANDIDATES)))
            yield from self._intersect(
                windows, full[at:to], slot[full[at:to]], by_rarity[at:to],
                reach)
            at = to

    def _intersect(self, windows, number, slot, by_rarity, reach):
        rarest = slot[np.arange(len(number)), by_rarity[:, 0]]
        counts = self.counts[rarest]
        owner = np.repeat(np.arange(len(number)), counts)
        inner = np.arange(len(owner)) - np.repeat(
            np.cumsum(counts) - counts, counts)
        place = self.positions[self.starts[rarest][owner] + inner]
        if reach is None:
            place = place - by_rarity[owner, 0]
        for k in range(1, slot.shape[1]):
            open_ = windows.size[number[owner]] > k
            offset = by_rarity[owner, k]
            key = (slot[owner, offset] << 32) + place
            if reach is None:
                low = np.searchsorted(self.keys, key + offset)
                hit = self.keys[low.clip(max=len(self.keys) - 1)] \
                    == key + offset
            else:
                low = np.searchsorted(self.keys, key - reach)
                hit = low < np.searchsorted(self.keys, key + reach, "right")
            keep = hit | ~open_
            owner, place = owner[keep], place[keep]
        yield number[owner], place


def _matches(index: DataFrame, ids: list[str | None], windows: Windows,
             reach: int | None) -> DataFrame:
    """Search every shard; overlapping finds of an item in a document come
    back as one range of words."""
    shared = index.sparkSession.sparkContext.broadcast((ids, windows))

    def run(batches):
        ids, wanted = shared.value
        for batch in batches:
            for i in range(batch.num_rows):  # one shard at a time
                shard, first, *postings = (c[i].as_py()
                                           for c in batch.columns)
                first = np.array(first)
                start_of = first[:-1] + GAP * np.arange(len(first) - 1)
                found = list(Postings(*postings).search(wanted, reach))
                if not found:
                    continue
                number, place = map(np.concatenate, zip(*found))
                # Documents without words share their start with the next.
                row = np.searchsorted(start_of, place, "right") - 1
                start = place - start_of[row]
                end = start + (wanted.size[number] if reach is None else 1)
                item = wanted.item[number]
                order = np.lexsort((start, item, row))
                row, item, start, end = (
                    x[order] for x in (row, item, start, end))
                new = np.ones(len(row), bool)
                new[1:] = ((row[1:] != row[:-1]) | (item[1:] != item[:-1])
                           | (start[1:] > end[:-1]))
                cut = np.flatnonzero(new)
                if len(cut):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(cut), shard)),
                        pa.array(row[cut].astype(np.int32)),
                        pa.array([ids[i] for i in item[cut]], pa.string()),
                        pa.array(start[cut]),
                        pa.array(np.maximum.reduceat(end, cut))],
                        names=["shard", "row", "item_id", "start", "end"])

    return index.select("shard", "first", "terms", "starts",
                        "positions").mapInArrow(run, _MATCH)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The items in blocks of bounded size, through the driver."""
    ids, texts, size = [], [], 0
    for item, text in items.select(F.col("item_id").cast("string"),
                                   "text").toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text or "") // 2 + 1
        if size > BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_items(index: DataFrame, items: DataFrame,
               window_words: int = WINDOW_WORDS,
               reach: int | None = None) -> DataFrame:
    """(shard, row, item_id, start, end): the ranges of words at which parts
    of ``items`` (item_id, text) occur.  ``reach`` (below the gap between
    documents) asks for proximity instead of exact phrases."""
    if reach is not None and not 0 <= reach < GAP:
        raise ValueError(f"reach must lie in 0..{GAP - 1}")
    out = index.sparkSession.createDataFrame([], _MATCH)
    for ids, texts in _blocks(items):
        out = out.union(_matches(index, ids, item_windows(texts, window_words),
                                 reach))
    return out


def contamination(docs: DataFrame, items: DataFrame,
                  window_words: int = WINDOW_WORDS) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit (words inside any
    occurrence of a window of an item), items (sorted ids of those items).

    NULL and empty texts have no words.  Items with equal ids count as one,
    and an item without id counts in n_hit only.
    """
    index = build_index(docs)
    found = find_items(index, items, window_words)
    ranges = F.array_sort(F.collect_list(F.struct("start", "end")))
    covered = F.aggregate(
        ranges, F.struct(F.lit(0).cast("long").alias("n"),
                         F.lit(0).cast("long").alias("to")),
        lambda s, r: F.struct(
            (s.n + F.greatest(r.end - F.greatest(r.start, s.to),
                              F.lit(0))).alias("n"),
            F.greatest(s.to, r.end).alias("to"))).n
    hits = found.groupBy("shard", "row").agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    rows = index.select("shard", "doc_ids", "first").select(
        "shard", F.posexplode("doc_ids").alias("row", "doc_id"), "first")
    rows = rows.select("shard", "row", "doc_id", (
        F.element_at("first", F.col("row") + 2)
        - F.element_at("first", F.col("row") + 1)).alias("n_words"))
    return rows.join(hits, ["shard", "row"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much."""
    items = read_table(spark, table_path(folder, "benchmark"))
    found = contamination(read_documents(spark, folder), items)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
