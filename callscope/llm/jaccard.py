"""Documents whose sets of word shingles are alike, as groups.

Two documents are linked when the Jaccard similarity of their sets reaches a
bound.  Then each lacks only a few of the other's shingles, so under any order
of all shingles, they share one among slightly more than that many first ones.
Candidates have to pass this test under several orders:

1. By hash.  A document drops out when too many of its first shingles stand in
   no other set.  This costs one count of a part of all shingles.
2. By frequency, the rarest first, equal frequencies in two different orders.
   A pair is verified only if it shares one of the first shingles in both.

Equal sets count as one.  The sets that the second test could join are gathered
in regions and compared there; large regions are cut into blocks, and each two
blocks are compared in a task of their own.  Only links that connect something
new are returned, so many near copies don't become all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.components import components
from callscope.llm.rows import map_texts, read_documents
from callscope.llm.words import FOLDED, mix, split_words
from callscope.sources.sinks import stage

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Percentage of a set's shingles that the first test looks at.
SAMPLED_PERCENT = 30
#: Sets and shingles of one block.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
#: Bits, as a power of two, that tell tasks which texts are worth a shuffle.
MARK_BITS = 26


def shingle_sets(texts: list[str | None],
                 size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.  A text with fewer
    words has one, of all its words; one without words has none."""
    words = split_words(texts, FOLDED)
    code = mix(words.code)
    for step in range(1, size):
        code[:-step] = mix(code[:-step]) + words.code[step:]
    found = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found.append(np.unique(code[a:b - size + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for word in words.code[a:b]:
                whole = mix(whole + word)
            found.append(whole)
    return found


def _lacking(n, percent: int):
    """How many of its n shingles a set's partner can lack."""
    if isinstance(n, Column):
        return n - F.ceil(n * percent / F.lit(100))
    return n - -(-n * percent // 100)


def _set_code(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _marked(docs: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text_code could be among ``codes``, for a join
    that doesn't have to shuffle the other texts.

    One bit is set for each code.  There are 2 ** MARK_BITS bits in rows of 64,
    so at most 16 MB are broadcast; the more codes, the more other texts pass.
    """
    slot = F.col("text_code").bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          slot.bitwiseAND(F.lit(63)).cast("int"))
    marks = codes.groupBy(F.shiftright(slot, 6).alias("_row")).agg(
        F.bit_or(bit).alias("_bits"))
    return docs.join(F.broadcast(marks), (F.shiftright(slot, 6) == F.col(
        "_row")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def _candidate_sets(docs: DataFrame, percent: int
                    ) -> tuple[DataFrame, DataFrame]:
    """All documents with the code of their set (doc_id, n, code), and the sets
    (code, n, shingles) that pass the first test."""
    text_code = F.xxhash64("text").alias("text_code")

    def sample(ids, codes, texts):
        sets = shingle_sets(texts)
        return (ids, codes, [len(s) for s in sets], [_set_code(s) for s in sets],
                [s[:max(_lacking(len(s), percent) + 1, -(-len(s)
                 * SAMPLED_PERCENT // 100))].view(np.int64) for s in sets])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sampled = stage(map_texts(
        docs.select("doc_id", text_code, "text"),
        f"doc_id {kind}, text_code long, n long, code long, "
        "sample array<long>", sample), "shingle-samples")
    lone = sampled.select("code", F.explode("sample").alias("shingle")).groupBy(
        "shingle").agg(F.min("code").alias("code"), F.max("code").alias("last")
                       ).where("code = last").groupBy("code").agg(
        F.count("*").alias("lone"))
    passed = sampled.where("n > 0").groupBy("code", "n").agg(
        F.min(F.struct("doc_id", "text_code")).alias("first")).join(
        lone, "code", "left").where(
        F.coalesce("lone", F.lit(0)) <= _lacking(F.col("n"), percent))
    passed = stage(passed.select("first.*"), "shared-sets")

    def whole(texts):
        sets = shingle_sets(texts)
        return ([_set_code(s) for s in sets], [len(s) for s in sets],
                [s.view(np.int64) for s in sets])

    chosen = _marked(docs.select("doc_id", text_code, "text"), passed).join(
        passed.toDF("_id", "_code"), F.col("doc_id").eqNullSafe(F.col("_id"))
        & (F.col("text_code") == F.col("_code")), "left_semi")
    return sampled.drop("sample", "text_code"), stage(map_texts(
        chosen.select("text"), "code long, n long, shingles array<long>",
        whole), "shingle-sets")


def _ordered_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The sets with those of their shingles that others share, and the first
    ones of these in both orders by frequency; sets that share too few are
    dropped."""
    each = sets.select("code", "n", F.explode("shingles").alias("shingle"))
    counts = stage(each.groupBy("shingle").agg(F.count("*").alias("count"))
                   .where("count > 1"), "shingle-counts")
    shared = each.join(counts, "shingle").groupBy("code", "n").agg(
        F.collect_set(F.struct("count", "shingle")).alias("shared"))
    # Shingles of no other set come first in either order.
    first = _lacking(F.col("n"), percent) + 1 - (F.col("n") - F.size("shared"))

    def ordered(seed):
        keyed = F.transform("shared", lambda s: F.struct(
            s["count"], F.xxhash64(s["shingle"], F.lit(seed)), s["shingle"]))
        return F.slice(F.sort_array(keyed), 1, first.cast("int"))["shingle"]

    return stage(shared.where(first > 0).select(
        "code", "n", F.col("shared.shingle").alias("shingles"),
        ordered(1).alias("first"), ordered(2).alias("second")), "ordered-sets")


class _Holders:
    """Which sets of a block hold a shingle, one bit for each set."""

    def __init__(self, lists: pa.ListArray, known: np.ndarray):
        self.cut = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.ids = np.searchsorted(known, lists.flatten().to_numpy())
        owner = np.repeat(np.arange(len(lists)), np.diff(self.cut))
        self.bits = np.zeros((len(known), -(-len(lists) // 8)), np.uint8)
        np.bitwise_or.at(self.bits, (self.ids, owner >> 3),
                         (128 >> (owner & 7)).astype(np.uint8))

    def of(self, i: int) -> np.ndarray:
        return self.ids[self.cut[i]:self.cut[i + 1]]

    def sharing(self, i: int) -> np.ndarray:
        """Bits of the sets that share a shingle with set i."""
        return np.bitwise_or.reduce(self.bits[self.of(i)], axis=0)

    def overlap(self, i: int, others: np.ndarray) -> np.ndarray:
        total = np.zeros(len(others), np.int64)
        ids = self.of(i)
        for at in range(0, len(ids), 4096):
            rows = self.bits[ids[at:at + 4096]][:, others >> 3]
            total += ((rows >> (7 - (others & 7)).astype(np.uint8)) & 1).sum(
                axis=0, dtype=np.int64)
        return total


def connecting_links(table: pa.Table, percent: int
                     ) -> Iterator[tuple[int, np.ndarray]]:
    """(i, partners) for the rows of ``table``, leaving out links between rows
    that earlier ones connect.  Rows of one side aren't compared when there
    are two sides."""
    columns = {c: table[c].combine_chunks() for c in
               ("shingles", "first", "second")}
    whole, first, second = (
        _Holders(lists, np.unique(lists.flatten().to_numpy()))
        for lists in columns.values())
    n = table["n"].to_numpy()
    side = table["side"].to_numpy()
    two_sides = side.min() != side.max()
    group = np.arange(len(n))
    for i in range(len(n) - 1):
        near = np.unpackbits(first.sharing(i) & second.sharing(i),
                             count=len(n)).view(bool)
        near[:i + 1] = False
        near &= group != group[i]
        if two_sides:
            near &= side != side[i]
        others = np.flatnonzero(near)
        if not len(others):
            continue
        both = whole.overlap(i, others)
        others = others[100 * both >= percent * (n[i] + n[others] - both)]
        if len(others):
            group[np.isin(group, group[others])] = group[i]
            yield i, others


def _links(sets: DataFrame, percent: int, block_sets: int,
           block_shingles: int) -> DataFrame:
    """Links (a, b) between the codes of ordered ``sets``."""
    regions = components(sets.select(
        F.col("code").alias("a"), F.explode("first").alias("b")))
    placed = stage(sets.select("code", F.size("shingles").alias("size")).join(
        regions.withColumnRenamed("node", "code"), "code"), "regions")
    sizes = stage(placed.groupBy("component").agg(
        F.count("*").alias("sets"), F.greatest(
            F.ceil(F.count("*") / block_sets),
            F.ceil(F.sum("size") / block_shingles)).alias("blocks")).where(
        "sets > 1"), "region-sizes")
    own = F.pmod(F.xxhash64("code"), F.col("blocks"))
    dealt = sets.join(placed.join(sizes, "component").select(
        "code", "component", "blocks", own.alias("own")), "code").withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"),
                                      F.col("blocks") - 1)))
    dealt = dealt.select(
        "component", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        (F.col("own") < F.col("other")).cast("int").alias("side"),
        "code", "n", "shingles", "first", "second")

    def compare(table: pa.Table) -> pa.Table:
        code = table["code"].to_numpy()
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, others in connecting_links(table, percent):
            a.append(np.full(len(others), code[i]))
            b.append(code[others])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.groupBy("component", "low", "high").applyInArrow(
        compare, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT,
                      block_sets: int = BLOCK_SETS,
                      block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    The component is the smallest doc_id that links lead to, the document
    itself included.  NULL, empty and blank texts have no shingles and no
    links.  A NULL doc_id is kept, and names a component only if all of its
    documents have none.  Rows with equal doc_id are documents of their own.
    """
    sampled, sets = _candidate_sets(docs, percent)
    links = _links(_ordered_sets(sets, percent), percent, block_sets,
                   block_shingles)
    groups = components(links)
    classes = sampled.where("n > 0").groupBy("code").agg(
        F.min("doc_id").alias("least")).join(
        groups.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    classes = stage(classes, "classes")
    least = stage(classes.groupBy("component").agg(
        F.min("least").alias("component_id")), "least-documents")
    named = stage(classes.join(least, "component").select(
        "code", "component_id"), "named-classes")
    return sampled.join(named, "code", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_documents(spark, folder))
