"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from callscope.llm import jaccard

SCHEMA = "doc_id long, text string, code string, n int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain_groups(rows):
    sets = [shingles(r[1]) for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for row, group in zip(rows, label):
        if row[0] is not None:
            least[group] = min(row[0], least.get(group, row[0]))
    return sorted(((r[0], len(s), least.get(g)) for r, s, g in
                   zip(rows, sets, label)), key=str)


def made_up_rows():
    """Copies, chains of edits, common passages, and texts of few words."""
    rng = random.Random(11)
    new = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    passage = new(40)
    texts = [" ".join(new(rng.randint(6, 90))) for _ in range(20)]
    for size in (12, 60, 200):
        words = new(size)
        for _ in range(25):
            words = list(words)
            words[rng.randrange(size)] = "edit" if rng.random() < .3 else new(1)[0]
            texts.append(" ".join(words))
    texts += [" ".join(passage + new(rng.randint(1, 60))) for _ in range(25)]
    texts += [texts[0]] * 5 + [texts[30].upper(), texts[30].replace(" ", "\n")]
    texts += ["one", "one", "One two", "one two three four", "a a a a a a a a",
              "a a a a a", None, None, "", " \n", "é É", "É é", "x" * 5000]
    rng.shuffle(texts)
    # Two more columns with names that the operator uses itself.
    rows = [(7 * i + 1, t, "c", 1) for i, t in enumerate(texts)]
    return rows + [(None, texts[3], "c", 1), (8, texts[9], "c", 1), rows[5]]


@pytest.mark.parametrize("block_sets, block_shingles", [
    (jaccard.BLOCK_SETS, jaccard.BLOCK_SHINGLES), (4, 300)])
def test_equals_all_pairs(spark, block_sets, block_shingles):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = jaccard.similar_documents(docs, block_sets=block_sets,
                                      block_shingles=block_shingles)
    assert sorted(map(tuple, found.collect()), key=str) == plain_groups(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert jaccard.similar_documents(docs).count() == 0
