"""Language identification by the nearest of several centroids.

A text becomes a normalised TF-IDF vector of hashed character n-grams.  Each
language has a few centroids, found by clustering labelled texts; a text gets
the language of the centroid with the largest cosine, and is rejected when
even that one is far away.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts, read_documents
from callscope.sources.sinks import stage

DIMENSIONS = 1 << 13
MAX_GRAM = 3
CENTROIDS = 4
# Labelled texts the centroids are fitted on, per language (on average).
SAMPLE_PER_LANGUAGE = 500
# A text is rejected below this share of the least cosine that labelled texts
# of similar length reach.
REJECT_SHARE = 0.4
# Texts whose vectors are in memory at once.
BLOCK_TEXTS = 256
UNKNOWN = "und"

_CLASS = np.zeros(128, np.uint32)
_CLASS[:] = 32
_CLASS[97:123] = np.arange(97, 123)


def gram_counts(text: str) -> np.ndarray:
    """Counts of the text's 1- to 3-character runs, hashed into a vector.
    Everything in ASCII but letters counts as a blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"),
                          "<u4")
    codes = np.where(codes < 128, _CLASS[np.minimum(codes, 127)], codes)
    # One blank for a run of blanks.
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    counts = np.zeros(DIMENSIONS, np.int64)
    run = np.zeros(len(codes), np.uint32)
    for n in range(1, min(MAX_GRAM, len(codes)) + 1):
        run = run[:len(codes) - n + 1] * np.uint32(0x01000193) \
            + codes[n - 1:]
        slot = (run * np.uint32(0x9E3779B1)) >> np.uint32(19)
        counts += np.bincount(slot, minlength=DIMENSIONS)
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and (text.isalpha() or any(map(str.isalpha, text)))


class Model(NamedTuple):
    """Inverse document frequencies, centroids (rows) with their languages,
    and the least cosine to accept by length class of a text."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floor: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        rows = np.empty((len(texts), DIMENSIONS), np.float32)
        for i, text in enumerate(texts):
            rows[i] = np.log1p(gram_counts(text))
        rows *= self.idf
        return _unit(rows)

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the closest centroid of each text."""
        cosine = np.vstack([
            self.vectors(texts[at:at + BLOCK_TEXTS]) @ self.centroids.T
            for at in range(0, len(texts), BLOCK_TEXTS)])
        return cosine.argmax(axis=1), cosine.max(axis=1).clip(0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True),
                             1e-12)


def length_class(text: str) -> int:
    return min(len(text).bit_length(), 31)


def cluster(rows: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means, started from vectors that
    are far from each other."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        worst = (rows @ centres.T).max(axis=1).argmin()
        centres = np.vstack((centres, rows[worst]))
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(axis=1)
        centres = np.vstack([
            rows[own == c].mean(axis=0) if (own == c).any() else centres[c]
            for c in range(len(centres))])
        centres = _unit(centres)
    return centres


def labelled_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language in ``docs`` (doc_id,
    text, lang), chosen by a hash of their id."""
    sizes = dict(docs.where(F.col("lang").isNotNull()).groupBy("lang").count()
                 .collect())
    if not sizes:
        return docs.limit(0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    # The id is tested before the text is looked at.
    return docs.where(chance < share[F.col("lang")]).where(
        F.col("text").rlike(r"\p{L}"))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
          centroids: int = CENTROIDS) -> Model:
    """Fit a model on labelled ``docs`` (doc_id, text, lang).

    The centroids come from a bounded sample; the gram frequencies and the
    least cosines from all labelled texts.  The driver receives a few vectors
    per language."""
    labelled = docs.where(F.col("lang").isNotNull()
                          & F.col("text").rlike(r"\p{L}")).select("text")
    sample = stage(labelled_sample(docs, per_language)
                   .select("lang", "text").repartition(F.col("lang")),
                   "language-sample")

    def frequencies(texts):
        seen = np.zeros(DIMENSIONS + 1, np.int64)
        for text in texts:
            seen[:-1] += gram_counts(text) > 0
        seen[-1] = len(texts)
        slot = np.flatnonzero(seen)
        return slot, seen[slot]

    seen = np.zeros(DIMENSIONS + 1, np.int64)
    for slot, n in map_texts(labelled, "slot long, n long", frequencies
                             ).groupBy("slot").agg(F.sum("n")).collect():
        seen[slot] = n
    n, seen = seen[-1], seen[:-1]
    idf = np.log((1 + n) / (1 + seen)).astype(np.float32) + 0.1
    blank = Model(idf, np.zeros((0, DIMENSIONS), np.float32), [],
                  np.zeros(32))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = blank.vectors(rows.text.tolist())
        centres = cluster(vectors, centroids)
        return pd.DataFrame({"lang": rows.lang.iloc[0],
                             "centre": list(centres)})

    found = sample.groupBy("lang").applyInPandas(
        fit, "lang string, centre array<float>").orderBy("lang").collect()
    if not found:
        return blank
    model = blank._replace(
        centroids=np.array([r.centre for r in found], np.float32),
        languages=[r.lang for r in found])

    def closeness(texts):
        return [length_class(t) for t in texts], model.nearest(texts)[1]

    least = dict(map_texts(labelled, "size int, cosine double", closeness)
                 .groupBy("size").min("cosine").collect())
    floor = np.array([min([c for size, c in least.items() if size <= k]
                          or [0.0]) for k in range(32)])
    return model._replace(floor=REJECT_SHARE * floor)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as struct ``row`` and ``text``, with ``lang_pred``, ``score``
    (the cosine) and ``rejected``.

    Texts that are NULL or have no letter get the language "und", score 0,
    and are rejected.  Any other text gets a learned language, also when it
    is rejected for its distance.  A model without languages, learned from a
    corpus without labels, gives "und" and rejects nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts):
        model = shared.value
        usable = [i for i, t in enumerate(texts)
                  if has_letter(t) and model.languages]
        language = [UNKNOWN] * len(texts)
        score = np.zeros(len(texts))
        rejected = np.full(len(texts), bool(model.languages))
        if usable:
            chosen = [texts[i] for i in usable]
            near, cosine = model.nearest(chosen)
            for i, c in zip(usable, near):
                language[i] = model.languages[c]
            score[usable] = cosine
            rejected[usable] = cosine < model.floor[
                [length_class(t) for t in chosen]]
        return language, score, rejected

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns
                                  if c != "text"]).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return map_texts(rows, f"row {kind}, text string, lang_pred string, "
                     "score double, rejected boolean",
                     lambda row, texts: (row, texts, *work(texts)))


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.  A fifth of the documents
    is held out of the training labels."""
    docs = read_documents(spark, folder)
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = train(docs.where(part != 0).select("doc_id", "text", "lang"))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0)
        .alias("held_out"), "lang_pred", "score", "rejected")
