"""A hash tree over a dataset, with a witness for every row.

The rows of each source, in order, are the leaves of a tree in which every
three consecutive nodes have one parent; the roots of the sources, in order,
are the leaves of one more such tree.  A row's witness holds its siblings on
every level.  With the row and its witness alone anyone can compute the root,
so a changed row shows without reading the others.

Witnesses are built while nodes are appended from left to right: a new node
starts with the siblings before it, and each later sibling is added to the
witnesses under the nodes that wait for it.  Blocks of consecutive leaves that
fill a whole subtree are appended in parallel, and the roots of the blocks are
then appended in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from callscope.operators.numbering import number_rows
from callscope.sources.sinks import stage

FANOUT = 3
#: Levels of the subtree that one task builds; it has FANOUT ** 7 leaves.
BLOCK_LEVELS = 7

WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.BinaryType()),
                                    T.StructField("after", T.BinaryType())]))


def node_hash(children: bytes) -> bytes:
    """SHA-256 of the children's digests, written in hexadecimal."""
    return hashlib.sha256(children.hex().encode()).digest()


def _node_hash(children: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def row_hash(*columns: str) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and the
    value as text, or ``-`` for NULL."""
    def value(name):
        text = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"),
                                   F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(value, columns)), 256))


class Appender:
    """Builds one tree of ``height`` levels from its leaves, left to right."""

    def __init__(self, height: int):
        self.height = height
        self.witnesses: list[list[list[bytes]]] = []
        # Per level, the nodes of the last parent that isn't full yet: digest,
        # its step in the witnesses below it, and the first leaf below it.
        self.open: list[list[tuple[bytes, list[bytes], int]]] = [
            [] for _ in range(height)]
        self.root = b""

    def append(self, leaf: bytes) -> None:
        self.witnesses.append([])
        self._add(0, leaf, len(self.witnesses) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        if level == self.height:
            self.root = digest
            return
        siblings = self.open[level]
        for _, step, _ in siblings:
            step[1] += digest
        step = [b"".join(s[0] for s in siblings), b""]
        for witness in self.witnesses[first:]:
            witness.append(step)
        siblings.append((digest, step, first))
        if len(siblings) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        if siblings:
            self._add(level + 1, node_hash(b"".join(s[0] for s in siblings)),
                      siblings[0][2])

    def finish(self) -> bytes:
        """Close the parents that have fewer children; returns the root."""
        for level in range(self.height):
            self._close(level)
        return self.root


def _levels(leaves: int) -> int:
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def grow(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``nodes`` with ``root``, their tree's, and ``witness``.

    Columns of ``nodes``: tree (which tree a node is in), at (its place there,
    from 0), size (number of that tree's nodes), node (its digest), and any
    others.
    """
    block = FANOUT ** block_levels
    columns = nodes.columns
    schema = T.StructType([*nodes.schema.fields,
                           T.StructField("root", T.BinaryType()),
                           T.StructField("witness", WITNESS)])

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree = Appender(min(block_levels, _levels(table["size"][0].as_py())))
        for digest in table["node"].to_pylist():
            tree.append(digest)
        root = tree.finish()
        return table.select(columns).append_column(
            "root", pa.array([root] * table.num_rows, pa.binary())
        ).append_column("witness", pa.array(
            [[tuple(step) for step in w] for w in tree.witnesses],
            to_arrow_type(WITNESS)))

    found = stage(nodes.groupBy("tree", F.floor(F.col("at") / block))
                  .applyInArrow(append, schema), "hash-tree")
    if found.where(F.col("size") > block).isEmpty():
        return found
    above = grow(found.where(F.col("at") % block == 0).select(
        "tree", F.floor(F.col("at") / block).alias("at"),
        F.ceil(F.col("size") / block).alias("size"),
        F.col("root").alias("node")), block_levels).select(
        "tree", F.col("at").alias("_block"), "root",
        F.col("witness").alias("_above"))
    lower = found.drop("root").withColumn("_block",
                                          F.floor(F.col("at") / block))
    return lower.join(above, ["tree", "_block"]).select(
        *columns, "root",
        F.concat("witness", "_above").alias("witness"))


def build_manifest(rows: DataFrame, columns: list[str], source: str,
                   key: str, keep: Sequence[str] = (),
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(key, leaf, subroot, root, witness) for every one of ``rows``, and its
    columns ``keep``.

    A leaf is the hash of ``columns``; leaves are ordered by ``key`` within
    each ``source``, and sources by their UTF-8 bytes.  NULL keys and a NULL
    source come first, and rows with equal keys are ordered by leaf.  Columns
    other than those named play no part.  An empty table has no manifest rows.
    """
    leaves = number_rows(rows.select(
        F.col(f"`{source}`").alias("source"), F.col(f"`{key}`").alias("key"),
        row_hash(*columns).alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in (key, *keep)]).alias("kept")),
        "source", "key", "node")
    sources = number_rows(leaves.groupBy("source").agg(
        F.min("at").alias("first"), F.count("*").alias("size")), "source",
        name="tree")
    sources = stage(sources, "sources")
    nodes = leaves.join(sources.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", (F.col("at") - F.col("first")).alias("at"), "size", "node",
        "kept")
    grown = grow(nodes, block_levels)
    count = sources.count()
    top = grow(grown.where(F.col("at") == 0).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
        F.lit(count).cast("long").alias("size"), F.col("root").alias("node")),
        block_levels).select(F.col("at").alias("tree"),
                             F.col("root").alias("_root"),
                             F.col("witness").alias("_top"))
    return grown.join(top, "tree").select(
        "kept.*", F.col("node").alias("leaf"),
        F.col("root").alias("subroot"), F.col("_root").alias("root"),
        F.concat("witness", "_top").alias("witness"))


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf and a witness lead to."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: _node_hash(F.concat(
                           step["before"], node, step["after"])))


def witness_hash(witness: Column | str) -> Column:
    """SHA-256 of all siblings in a witness, for comparing witnesses."""
    siblings = F.transform(witness, lambda step: F.concat(
        F.hex(step["before"]), F.hex(step["after"])))
    return F.unhex(F.sha2(F.lower(F.array_join(siblings, "")), 256))
