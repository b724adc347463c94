"""The dataset manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from callscope.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    return sha("".join("-" if v is None else
                       f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Root, and each leaf's siblings as one text."""
    if len(leaves) == 1:
        return leaves[0], [""]
    runs = [leaves[i:i + 3] for i in range(0, len(leaves), 3)]
    root, above = plain_tree([sha("".join(run)) for run in runs])
    return root, ["".join(run[:j] + run[j + 1:]) + above[i]
                  for i, run in enumerate(runs) for j in range(len(run))]


def plain_manifest(rows):
    """(id, leaf, subroot, root, siblings) of rows (id, source, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    found, roots = [], []
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for source in order:
        part = sorted(groups[source], key=lambda r: (
            r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in part]
        root, siblings = plain_tree(leaves)
        roots.append(root)
        found.append([(r[0], leaf, root, s) for r, leaf, s in
                      zip(part, leaves, siblings)])
    root, above = plain_tree(roots)
    return [(i, leaf, sub, root, s + up) for part, up in zip(found, above)
            for i, leaf, sub, s in part]


SCHEMA = "doc_id long, source string, text string, node string, at int"


@pytest.mark.parametrize("block_levels, count", [(1, 40), (2, 40), (7, 40),
                                                 (7, 1), (1, 4)])
def test_equals_plain_tree(spark, block_levels, count):
    rng = random.Random(count)
    rows = [(i * 7 % 101, rng.choice(["a", "a", "a", "é", "z", None, ""]),
             rng.choice(["", None, "x\ny", f"text {i}"])) for i in range(count)]
    # Repeated rows and rows without an id.
    rows += [rows[0], (None, "a", "one"), (None, "a", "two")]
    # Two more columns with names that the manifest uses itself.
    docs = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)
    built = manifest.build_manifest(docs, ["doc_id", "source", "text"],
                                    "source", "doc_id", keep=["node"],
                                    block_levels=block_levels)
    found = built.select(
        "doc_id", *[F.lower(F.hex(c)) for c in ("leaf", "subroot", "root")],
        F.lower(F.hex(manifest.witness_hash("witness"))),
        manifest.fold("leaf", "witness") == F.col("root"), "node").collect()
    want = [(i, leaf, sub, root, sha(s), True, "n")
            for i, leaf, sub, root, s in plain_manifest(rows)]
    assert sorted(map(tuple, found), key=str) == sorted(
        want, key=str)


def test_changed_row_is_found(spark):
    docs = spark.createDataFrame(
        [(i, "s", f"text {i}") for i in range(10)],
        "doc_id long, source string, text string")
    built = manifest.build_manifest(docs, ["doc_id", "text"], "source",
                                    "doc_id")
    changed = docs.withColumn("text", F.when(
        F.col("doc_id") == 4, "other").otherwise(F.col("text")))
    again = changed.select("doc_id", manifest.row_hash("doc_id", "text")
                           .alias("now"))
    wrong = built.join(again, "doc_id").where(
        manifest.fold("now", "witness") != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest.build_manifest(docs, ["text"], "source",
                                   "doc_id").count() == 0
