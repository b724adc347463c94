"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint of its word shingles.  Documents
whose fingerprints differ in few bits are linked, and linked documents form
components.

Links are found with deletion variants.  The 64 bits are cut into so few
segments that two fingerprints within the allowed distance have a segment
that differs in at most one bit.  Every fingerprint is indexed under each
segment with each single bit left out, so such a pair meets under at least
one equal key, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.components import components
from callscope.llm.rows import map_texts, read_documents
from callscope.sources.sinks import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Fingerprints compared in one group; larger groups get longer keys.
GROUP_LIMIT = 50_000


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's shingles: a bit is set when it is set in over half
    of the shingle hashes.  No words give zero."""
    words = text.encode("utf-8", "surrogatepass").translate(
        _LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - k].tolist(), ends[k:].tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(
            -1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view("<i8")[0])


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprints(docs: DataFrame,
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""

    def work(ids, texts):
        return ids, [text_fingerprint(t, shingle_words) for t in texts]

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"),
                     "doc_id long, fingerprint long", work)


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments for a distance: with more than
    half as many segments as bits may differ, one differs in at most one."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """(slot, value, fingerprint): for each bit, the segment around it with
    that bit left out."""
    masks = []
    for first, width in segments(max_bits):
        whole = ((1 << width) - 1) << first
        masks += [_signed(whole & ~(1 << bit))
                  for bit in range(first, first + width)]
    keys = F.transform(F.array(*map(F.lit, masks)), lambda mask, i: F.struct(
        i.alias("slot"), F.col("fingerprint").bitwiseAND(mask).alias("value")))
    return prints.select(F.explode(keys).alias("key"), "fingerprint").select(
        "key.slot", "key.value", "fingerprint")


def close_links(group: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links that connect the distinct fingerprints of a group exactly as all
    pairs within ``max_bits`` would, without listing those pairs.

    Breadth-first: each reached fingerprint is compared only with those not
    reached yet, so a dense group costs little more than one pass.
    """
    rest = group
    while len(rest) > 1:
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            node, frontier = frontier[0], frontier[1:]
            near = np.bitwise_count(rest ^ node) <= max_bits
            if near.any():
                found = rest[near]
                yield np.column_stack((np.full(len(found), node), found))
                rest = rest[~near]
                frontier = np.concatenate((frontier, found))


def _linked(keyed: DataFrame, max_bits: int, limit: int | None) -> DataFrame:
    """Compare fingerprints under equal keys (all columns but the last).

    Returns links (a, b).  Members of a group over ``limit`` come back
    unlinked as (a, NULL) with their key, for a longer key.
    """
    keys = keyed.columns[:-1]
    schema = ", ".join([*(f"{k} {keyed.schema[k].dataType.simpleString()}"
                          for k in keys), "a long", "b long"])
    arrow_keys = [pa.int32() if keyed.schema[k].dataType.simpleString()
                  == "int" else pa.int64() for k in keys]

    def batch(key_rows, a, b):
        n = len(a)
        key_columns = ([pa.nulls(n, t) for t in arrow_keys]
                       if key_rows is None else key_rows)
        return pa.RecordBatch.from_arrays(
            [*key_columns, pa.array(a.view(np.int64)),
             pa.nulls(n, pa.int64()) if b is None
             else pa.array(b.view(np.int64))],
            names=[*keys, "a", "b"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        over = None  # key of the group that is being passed on
        for part in batches:
            if not part.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in part.columns]
            change = np.zeros(part.num_rows, bool)
            change[0] = True
            for c in columns[:-1]:
                change[1:] |= c[1:] != c[:-1]
            first = tuple(c[0] for c in columns[:-1])
            if held and first == _last_key(held):
                change[0] = False
            cuts = np.flatnonzero(change)
            if held and len(cuts):
                yield from solve([*held, part.slice(0, cuts[0])]
                                 if cuts[0] else held, over)
                over = None
                held = []
            last = int(cuts[-1]) if len(cuts) else 0
            if len(cuts) > 1:
                yield from solve([part.slice(int(cuts[0]),
                                             last - int(cuts[0]))], None)
            held.append(part.slice(last))
            if limit and sum(h.num_rows for h in held) > limit:
                over = True
                yield from solve(held[:-1], over)
                held = held[-1:]
        if held:
            yield from solve(held, over)

    def solve(parts, over):
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        if not table.num_rows:
            return
        columns = [table.column(i).to_numpy() for i in range(len(keys))]
        prints = table.column(len(keys)).to_numpy().view(np.uint64)
        if over:
            yield batch([pa.array(c, t) for c, t in zip(columns, arrow_keys)],
                        prints, None)
            return
        change = np.zeros(len(prints), bool)
        change[0] = True
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cut = np.append(np.flatnonzero(change), len(prints))
        size = np.diff(cut)
        # Small groups of all sizes at once: every row with the one ``step``
        # rows below it in the same group.
        group = np.repeat(np.arange(len(size)), size)
        small = size <= 16
        for step in range(1, int(size[small].max(initial=1))):
            i = np.flatnonzero((group[step:] == group[:-step])
                               & small[group[step:]])
            i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
            if len(i):
                yield batch(None, prints[i], prints[i + step])
        for g in np.flatnonzero(~small):
            members = prints[cut[g]:cut[g + 1]]
            if limit and len(members) > limit:
                yield batch([pa.array(c[cut[g]:cut[g + 1]], t)
                             for c, t in zip(columns, arrow_keys)],
                            members, None)
                continue
            found = list(close_links(members, max_bits))
            if found:
                pairs = np.concatenate(found)
                yield batch(None, np.ascontiguousarray(pairs[:, 0]),
                            np.ascontiguousarray(pairs[:, 1]))

    return (keyed.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, schema))


def _last_key(held: list[pa.RecordBatch]) -> tuple:
    last = held[-1]
    return tuple(c[last.num_rows - 1].as_py() for c in last.columns[:-1])


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS,
                      group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints as all pairs within
    ``max_bits`` bits would.

    The members of a group with more than ``group_limit`` fingerprints are
    dealt out again: their remaining bits are cut into one more piece than
    bits may differ, so a close pair still shares one whole piece.
    """
    first = stage(_linked(variants(prints, max_bits), max_bits, group_limit),
                  "simhash")
    links = first.where(F.col("b").isNotNull()).select("a", "b")
    large = first.where(F.col("b").isNull())
    if large.isEmpty():
        return links
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    masks = [_signed(((1 << (b - a)) - 1) << a) for a, b in zip(cuts, cuts[1:])]
    pieces = F.transform(F.array(*map(F.lit, masks)), lambda mask, i: F.struct(
        i.alias("piece"), F.col("a").bitwiseAND(mask).alias("part")))
    finer = large.select("slot", "value", F.explode(pieces).alias("p"), "a")
    finer = finer.select("slot", "value", "p.piece", "p.part", "a")
    return links.union(_linked(finer, max_bits, None).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; the component is the smallest doc_id reachable over
    links, the document itself included.  NULL, empty and blank texts have
    fingerprint zero and are linked like any other.  A NULL doc_id is kept
    and never names a component unless its whole component has no id.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"))
    found = components(fingerprint_links(classes.select("fingerprint"),
                                         max_bits))
    linked = classes.join(found, classes.fingerprint == found.node, "left")
    named = linked.select(
        "fingerprint", "least",
        F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select("fingerprint",
                                                    "component_id")
    return prints.join(classes, "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, as 16 hexadecimal digits, and the
    component of near-duplicates it belongs to."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
