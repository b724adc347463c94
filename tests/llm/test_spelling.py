"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from callscope.llm import spelling


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter between two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        if top and counts[top] >= 10 * counts[word]:
            forms[word] = top
    found = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found.add((word, n, len(near[word]), form, counts.get(form), root))
    return found


def made_up_words() -> dict[str, int]:
    """Words from few syllables and letters, with edits of edits."""
    rng = random.Random(5)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "abababab", "bababab",
             "ééééééé", "éééééééé", "x" * 3000, "x" * 2999, "abcdefg"}
    for _ in range(60):
        word = "".join(rng.choice(["ab", "an", "tion", "é", "x"])
                       for _ in range(8))[:rng.randint(7, 14)].ljust(7, "z")
        words.add(word)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "é", "ab"]) + word[
                at + rng.randint(0, 1):]
            if len(word) >= 7:
                words.add(word)
    return {w: rng.choice([2, 3, 20, 300, 4000]) for w in sorted(words)}


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_equals_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling.spelling_variants(words.repartition(3)).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == plain_variants(counts)


def test_count_words(spark):
    texts = ["Letters, LETTERS and\nletters1letters", "ÀÉÎÕÜßÿ Àéîõüßÿ ÀÉÎÕÜßÿ",
             None, "", " ", "l'etters déjàvues déjàvues", "short " * 9]
    docs = spark.createDataFrame([(t, 1, "w") for t in texts],
                                 "text string, n int, word string")
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {
        (w, n) for w, n in want.items() if len(w) > 6 and n > 1}


def test_no_words(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(words).count() == 0
