"""Document fingerprints from the words that follow common words (SpotSigs).

Wherever a common word stands in a text, it and the next content words form a
signature.  Menus and other boilerplate hold few common words, so signatures
stem from running text.  A fingerprint is the set of a text's signatures; two
fingerprints are as alike as their sets overlap (Jaccard).

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.rows import read_documents
from callscope.sources.sinks import stage

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the "
    "this to was were with "
    "als auf aus bei das dem den der des die ein eine er es für im ist mit "
    "nicht sich sie und von zu "
    "au aux avec ce dans de des du elle en est et il la le les ne pas pour "
    "que qui sur un une "
    "al como con del el las lo los más no para por se su sus una y").split()
CHAIN_WORDS = 2
# Words looked through for the content words of a chain.
SPAN_WORDS = 8
# Distinct ids of one window partition.
ID_BUCKET = 1000


def signatures(text: Column) -> Column:
    """The sorted set of a text's signatures as array<int>.

    A text in which no common word stands has one signature for each word; a
    text without words has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))),
                             r"[\s\p{Punct}]+"), lambda w: w != "")
    content = lambda w: ~w.isin(ANCHORS)
    return F.transform(F.array(words), lambda all_words: _chains(
        all_words, content))[0]


def _chains(words: Column, content) -> Column:
    marked = F.transform(words, lambda w, i: F.when(
        content(w), F.lit(None)).otherwise(F.xxhash64(w, F.array_join(F.slice(
            F.filter(F.slice(words, i + 2, F.lit(SPAN_WORDS)), content),
            1, CHAIN_WORDS), " "))))
    found = F.array_compact(marked)
    found = F.when(F.size(found) > 0, found).otherwise(
        F.transform(words, lambda w: F.xxhash64(w)))
    # 32 bits are enough to tell the signatures of two texts apart.
    return F.array_sort(F.array_distinct(F.transform(
        found, lambda h: F.shiftright(h, 32).cast("int"))))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each."""
    return F.lower(F.array_join(F.transform(signature_set, lambda h: F.lpad(
        F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))


def likeness(a: Column, b: Column, floor: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.

    The similarity can't exceed the ratio of the sets' sizes.  Where that
    ratio is below ``floor``, the sets aren't compared and the result is 0.
    """
    larger, smaller = F.greatest(F.size(a), F.size(b)), F.least(F.size(a),
                                                                F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(larger == 0, F.lit(1.0))
            .when((smaller == 0) | (smaller < floor * larger), F.lit(0.0))
            .otherwise(shared / (larger + smaller - shared)))


def _following(ids: DataFrame, width: int, levels: int = 3) -> DataFrame:
    """(id, next_id) for distinct ``id``s in ascending order.

    Ids are dealt out in ranges of ``width``; the last id of a range gets the
    first of the next one, found in the same way among the first ids.
    """
    if not levels:
        own = Window.orderBy("id")
        return ids.select("id", F.lead("id").over(own).alias("next_id"))
    part = F.floor(F.col("id") / width)
    ranged = ids.select("id", part.alias("part"))
    firsts = ranged.groupBy("part").agg(F.min("id").alias("id"))
    after = firsts.join(_following(firsts.select("id"), width * ID_BUCKET,
                                   levels - 1), "id").select(
        "part", F.col("next_id").alias("beyond"))
    own = Window.partitionBy("part").orderBy("id")
    return ranged.withColumn("next_id", F.lead("id").over(own)).join(
        after, "part").select("id", F.coalesce("next_id", "beyond")
                              .alias("next_id"))


def with_next(docs: DataFrame, value: Column) -> DataFrame:
    """(doc_id, own, next): ``value`` of each row and of the next one by
    ascending doc_id; after the last row comes the first.

    Rows lie in ranges of ids, so each text is shuffled once.  Only the last
    row of a range takes its successor from another one.  Rows without doc_id
    follow each other.
    """
    rows = docs.select("doc_id", value.alias("own"), F.floor(
        F.col("doc_id") / ID_BUCKET).alias("_range"))
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull())
    firsts = ids.groupBy(F.floor(F.col("doc_id") / ID_BUCKET).alias("_range")
                         ).agg(F.min("doc_id").alias("id"))
    after = _following(firsts.select("id"), ID_BUCKET * ID_BUCKET, 2)
    after = after.join(firsts, "id").select(
        "_range", F.col("next_id").alias("_next_id"))
    least = firsts.agg(F.min("id").alias("_least"))
    after = stage(after.join(F.broadcast(least)).select(
        "_range", F.coalesce("_next_id", "_least").alias("_next_id")),
        "ranges")
    # The row each range goes on with.  Repeated ids give one of their rows.
    # The value is computed after the join, for these rows only.
    heads = stage(docs.join(after.select("_next_id"), F.col("doc_id")
                            == F.col("_next_id")), "range-heads")
    heads = heads.groupBy("_next_id").agg(F.min(value).alias("_beyond"))
    beyond = after.join(heads, "_next_id").drop("_next_id")
    own = Window.partitionBy("_range").orderBy("doc_id", "own")
    return rows.withColumn("next", F.lead("own").over(own)).join(
        beyond, "_range", "left").withColumn(
        "next", F.coalesce("next", "_beyond")).drop("_range", "_beyond")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, whose second half is
    replaced by the start of the next document, and measure how alike the
    fingerprints of the two texts and of the next document are."""
    docs = read_documents(spark, folder)
    rows = with_next(docs.select("doc_id", "text"), F.struct(
        F.coalesce("text", F.lit("")).alias("text"),
        signatures(F.col("text")).alias("spots")))
    half = F.floor(F.length("own.text") / 2).cast("int")
    rows = rows.select(
        "doc_id", F.length("own.text").cast("long").alias("n_chars"),
        F.concat(F.substring("own.text", 1, F.length("own.text") - half),
                 F.substring("next.text", 1, half)).alias("edited"),
        F.col("own.spots").alias("spots"), F.col("next.spots").alias("after"))
    rows = rows.withColumn("changed", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("changed")).alias("near_edited"),
        likeness(F.col("spots"), F.col("after")).alias("near_next"))
