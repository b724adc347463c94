"""Grouping the spelling variants of words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are found with an index of grams of variable length.  A
gram starts at every letter and is as short as possible: it grows only while it
is a frequent one, which a dictionary of the frequent grams tells.  So the lists
of words with an equal gram stay short.

A gram depends on its own letters only, so an edit of one letter affects just
the grams over that letter, and no more than the longest gram has letters.  For
each place of an edit, a word's rarest grams that the edit leaves alone are
therefore among its few rarest ones, and its near words hold the same grams there.
The lists of these grams are merged: only words that stand in all of them are
compared.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts
from callscope.llm.words import mix
from callscope.sources.sinks import stage

#: Words are runs of these letters.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its variant.
FORM_FACTOR = 10

SHORTEST, LONGEST = 2, 4
#: Lists merged for each place of an edit.
MERGED = 3
# A gram is frequent if more words than this hold it, or more than this share
# of all letters start it; the share bounds the dictionary, which every task
# holds, to a million grams of each length.
FREQUENT = 20
FREQUENT_SHARE = 1 / (1 << 20)

COUNT_CHARS = 16_000_000
WORD_CHARS = 500_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_START, _END = "\x02", "\x03"


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).decode(
        "utf-8", "surrogatepass")


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of all texts with enough letters and
    occurrences, A-Z lower-cased.  NULL and empty texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def work(texts):
        found = Counter()
        for text in texts:
            if text:
                found.update(runs(lower_ascii(text)))
        return list(found), list(found.values())

    return (map_texts(docs.select("text"), "word string, n long", work,
                      COUNT_CHARS).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class Letters(NamedTuple):
    """The words of a batch, with a mark at both ends, as one array."""

    code: np.ndarray
    first: np.ndarray     # where each word starts, and the end of the last
    left: np.ndarray      # letters from here to the end of the word


def _letters(words: list[str]) -> Letters:
    size = np.array([len(w) + 2 for w in words], np.int64)
    code = np.frombuffer("".join(_START + w + _END for w in words).encode(
        "utf-32-le"), "<u4").astype(np.uint64)
    first = np.concatenate(([0], np.cumsum(size)))
    return Letters(code, first, np.repeat(first[1:], size)
                   - np.arange(len(code)))


def _grams(letters: Letters):
    """For each length, the hash of the gram that starts at each letter."""
    code = letters.code
    padded = np.concatenate((code, np.zeros(LONGEST, np.uint64)))
    gram = mix(code)
    for size in range(2, LONGEST + 1):
        gram = mix(gram + padded[size - 1:size - 1 + len(code)])
        if size >= SHORTEST:
            yield size, gram


class Dictionary(NamedTuple):
    """The frequent grams of each length, sorted, and in how many places each
    stands."""

    grams: dict[int, np.ndarray]
    counts: dict[int, np.ndarray]

    def count(self, size: int, gram: np.ndarray) -> np.ndarray:
        """How often frequent grams occur; 0 for others."""
        known = self.grams[size]
        if not len(known):
            return np.zeros(len(gram), np.int64)
        at = np.searchsorted(known, gram).clip(max=len(known) - 1)
        return np.where(known[at] == gram, self.counts[size][at], 0)


def frequent_grams(words: DataFrame, frequent: int = FREQUENT) -> Dictionary:
    """Build the dictionary from all ``words`` (word, n)."""
    def count(batch):
        letters = _letters(batch)
        sizes, grams, counts = [], [], []
        for size, gram in _grams(letters):
            found, n = np.unique(gram[letters.left >= size],
                                 return_counts=True)
            sizes.append(np.full(len(found), size, np.int32))
            grams.append(found.view(np.int64))
            counts.append(n)
        return tuple(map(np.concatenate, (sizes, grams, counts)))

    total = words.agg(F.coalesce(F.sum(F.length("word")), F.lit(0))).first()[0]
    rows = map_texts(words.select("word"), "size int, gram long, n long",
                     count, COUNT_CHARS).groupBy("size", "gram").agg(
        F.sum("n").alias("n")).where(
        F.col("n") > max(frequent, total * FREQUENT_SHARE)).toPandas()
    grams, counts = {}, {}
    for size in range(SHORTEST, LONGEST + 1):
        part = rows[rows["size"] == size]
        gram = part.gram.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(gram)
        grams[size] = gram[order]
        counts[size] = part.n.to_numpy(np.int64)[order]
    return Dictionary(grams, counts)


def _chosen_grams(words: list[str], dictionary: Dictionary):
    """The rarest grams of words of equal length, the rarest first: start, end
    and hash, one row per word."""
    letters = _letters(words)
    n = len(letters.code)
    size, count = np.zeros((2, n), np.int64)
    gram = np.zeros(n, np.uint64)
    grows = letters.left > 1
    for q, hashed in _grams(letters):
        size[grows], gram[grows] = q, hashed[grows]
        count[grows] = dictionary.count(q, hashed[grows])
        grows = grows & (count > 0) & (letters.left > q)
    # The mark at the end starts no gram.
    size, gram, count = (x.reshape(len(words), -1)[:, :-1]
                         for x in (size, gram, count))
    start = np.lexsort((gram, count), axis=1)[:, :LONGEST + MERGED]
    return (start, start + np.take_along_axis(size, start, 1),
            np.take_along_axis(gram, start, 1))


def list_keys(words: list[str], dictionary: Dictionary
              ) -> tuple[np.ndarray, np.ndarray]:
    """(word's place in ``words``, key): for every letter that could be
    replaced or deleted and every gap that could take one more, the merged
    lists that the word and its near words by that edit stand in."""
    by_size: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_size.setdefault(len(word), []).append(i)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for size, places in by_size.items():
        start, end, gram = _chosen_grams([words[i] for i in places],
                                         dictionary)
        # An edit moves the grams behind it, so they count from the end.
        front = mix(gram + start.astype(np.uint64))
        back = mix(~gram + (size + 2 - end).astype(np.uint64))
        last = np.zeros(len(places), np.uint64)
        places = np.array(places)
        for at in range(size + 1):
            for gap in (False, True):
                if not at and not gap:
                    continue  # the mark at the start isn't edited
                spared = (start > at) | (end <= at + gap)
                rank = np.cumsum(spared, axis=1)
                part = np.where(start > at, back, front) * (
                    2 * rank + 1).astype(np.uint64)
                key = np.where(spared & (rank <= MERGED), part, 0).sum(
                    axis=1, dtype=np.uint64)
                new = key != last
                owners.append(places[new])
                keys.append(key[new])
                last = key
    return np.concatenate(owners), np.concatenate(keys)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of near ``words`` (word, n), each once."""
    dictionary = frequent_grams(words)
    shared = words.sparkSession.sparkContext.broadcast(dictionary)

    def index(counts, batch):
        owner, key = list_keys(batch, shared.value)
        return (key.view(np.int64), np.array(counts, np.int64)[owner],
                pa.array(batch).take(pa.array(owner)))

    lists = map_texts(words.select("n", "word"),
                      "key long, n long, word string", index, WORD_CHARS)
    a, b = lists.alias("a"), lists.alias("b")
    return a.join(b, (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.word") < F.col("b.word"))
                  & (F.levenshtein("a.word", "b.word", 1) == 1)).select(
        F.col("a.word").alias("a"), F.col("a.n").alias("a_n"),
        F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): follow forms (word, root) to the last one.  Each step
    doubles the way that is followed."""
    roots = stage(forms, "word-forms")
    while True:
        further = roots.select(F.col("word").alias("root"),
                               F.col("root").alias("next"))
        joined = roots.join(further, "root", "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots
        roots = stage(joined.select("word", F.coalesce("next", "root")
                                    .alias("root")), "word-forms")


def spelling_variants(words: DataFrame,
                      form_factor: int = FORM_FACTOR) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for all ``words`` (word, n).

    A word's form is the most frequent of its near words (ties: the first in
    code-point order) if it is at least ``form_factor`` times as frequent as
    the word, else NULL.  Forms have forms of their own; the last of them is
    the root, and a word without form is its own root.  Each word must have
    one row.
    """
    words = stage(words.select("word", "n"), "words")
    pairs = stage(near_words(words), "near-words")
    near = pairs.union(pairs.select("b", "b_n", "a", "a_n")).groupBy(
        F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"),
        F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("top"))
    found = words.join(near, "word", "left")
    is_form = -F.col("top.less") >= form_factor * F.col("n")
    found = stage(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long")
        .alias("n_near"), F.when(is_form, F.col("top.b")).alias("form"),
        F.when(is_form, -F.col("top.less")).alias("form_n")), "variants")
    roots = _last_forms(found.where(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn(
        "root", F.coalesce("root", "word"))
