"""The corpus operators against brute-force versions, on small tables that
hold copies, near copies, repeated passages, NULLs, empty and odd texts.  All
texts are made up for the test."""

from __future__ import annotations

import io
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm import bpe, language, line_dedup, lm, main_text
from callscope.llm import phrase_index, repeats, simhash, spots
from callscope.llm.components import components
from callscope.llm.dom import parse
from callscope.llm.words import ALNUM, FOLDED, PLAIN, split_words

DOCUMENT = "doc_id long, text string, keys string, row string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    new = lambda n: [word() for _ in range(n)]
    passage = new(80)
    base = new(200)
    texts = [" ".join(new(rng.randint(1, 150))) for _ in range(15)]
    texts += [" ".join(base)] * 3
    for k in range(12):
        edited = list(base)
        edited[15 * k] = "edit"
        texts.append(" ".join(edited))
    texts += [" ".join(new(30) + passage + new(30)) for _ in range(4)]
    texts += ["la " * 130, "x la " + "la " * 70, "lo la " * 60, "", None,
              " \n\t\x0b ", "A", "İ Σς\n\nß 1a2\x1cb", "word" * 3000]
    line = "This very line stands in many documents."
    return texts + [f"{line}\nown {k}\n  {line.upper()} \nshort"
                    for k in range(4)]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    random.Random(3).shuffle(texts)
    # Two more columns with names that the operators use themselves.
    return [(3 * i + 1, t, "k", "r") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.mark.parametrize("kind, pattern, fold", [
    (PLAIN, r"[^\x20\x09-\x0D]+", False), (FOLDED, r"[^\x20\x09-\x0D]+", True),
    (ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)])
def test_words(rows, kind, pattern, fold):
    texts = [r[1] for r in rows]
    found = split_words(texts, kind)
    codes = {}
    for i, text in enumerate(texts):
        want = re.findall(pattern, lower(text or "") if fold else text or "")
        a, b = found.first[i], found.first[i + 1]
        assert b - a == len(want)
        for word, code in zip(want, found.code[a:b].tolist()):
            assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


def brute_components(values, linked):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_simhash(docs, rows):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in
                    range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64)
                   if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    label = brute_components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for (doc, *_), c in zip(rows, label):
        least[c] = min(doc, least.get(c, doc))
    want = {r[0]: (p, least[c]) for r, p, c in zip(rows, prints, label)}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
            for r in found} == want


def test_simhash_links_in_split_groups(spark):
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 62, 4)
    values = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, 3))
                     for c in centre for _ in range(60)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    label = brute_components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    want = {}
    for value, c in zip(values, label):
        want.setdefault(c, set()).add(value)
    for limit in (10, 1000):
        links = simhash.fingerprint_links(prints, 4, group_limit=limit)
        got = {}
        for node, component in components(links).collect():
            got.setdefault(component, set()).add(node)
        assert (sorted(map(sorted, got.values()))
                == sorted(sorted(g) for g in want.values() if len(g) > 1))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)]
                                  + [(100, 101), (7, 7)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_line_dedup(docs, rows):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc)
    found = {r.row.doc_id: r for r in
             line_dedup.drop_repeated_lines(docs).collect()}
    dropped = 0
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3
                or max(holders[key(x)]) == doc]
        assert (found[doc].text or "", found[doc].n_lines,
                found[doc].n_dropped) == ("\n".join(kept), len(lines),
                                          len(lines) - len(kept))
        dropped += found[doc].n_dropped
    assert dropped


def test_new_batches_lose_lines_seen_before(spark):
    first, second = "a line of the first batch", "a line of the second batch"
    runs = line_dedup.LineRuns(fanout=2)
    for at, text, want in [(1, first, first), (2, f"{first}\n{second}", second),
                           (3, f"{second}\nnew", "new")]:
        batch = spark.createDataFrame([(at, text)], "doc_id long, text string")
        assert [r.text for r in line_dedup.drop_seen_lines(batch, runs)
                .collect()] == [want]
    assert runs.rows().count() == 2


def test_repeated_passages(docs, rows):
    first = {}
    words = {doc: (text or "").encode().split() for doc, text, *_ in rows}
    for doc in sorted(words):
        for k in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][k:k + 50]), doc)
    found = {r.row.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for doc, own in words.items():
        gone = {k + i for k in range(len(own) - 49) for i in range(50)
                if first[tuple(own[k:k + 50])] < doc}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[doc].text, found[doc].n_removed) == (kept.decode(),
                                                           len(gone))
    assert sum(r.n_removed for r in found.values())


def test_decontamination(spark, docs, rows):
    texts = [t for _, t, *_ in rows if t and len(t.split()) > 90]
    items = [(1, " ".join(texts[0].split()[5:40])), (2, "A"), (3, None),
             (10, " ".join(texts[1].upper().split()[:14])), (4, "not there")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                                 lower(t or ""))
    found = {r.doc_id: r for r in phrase_index.contamination(
        docs, benchmark).collect()}
    for doc, text, *_ in rows:
        own, hit, hits = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for k in range(max(1, len(w) - 9) if w else 0):
                run = w[k:k + 10]
                for i in range(len(own) - len(run) + 1):
                    if own[i:i + len(run)] == run:
                        hit |= set(range(i, i + len(run)))
                        hits.add(str(item))
        assert (found[doc].n_words, found[doc].n_hit, found[doc].items) == (
            len(own), len(hit), sorted(hits))


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red a b c green d blue"),
                                  (2, "red a b c d e f g h green i blue")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, "blue green red")],
                                  "item_id long, text string")
    index = phrase_index.build_index(docs)
    assert phrase_index.find_items(index, items).count() == 0
    assert phrase_index.find_items(index, items, reach=6).count() == 1


def test_bpe_equals_the_library(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(
        os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    content = bpe.read_vocabulary()
    ours = bpe.Tokenizer(content)
    special = ["a<|endoftext|>b", "it's <|startoftext|>", "Äé ﬁ中文\x85x"]
    for text in [r[1] or "" for r in rows] + special:
        ids = library.encode(text, add_special_tokens=False).ids
        got = ours.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == ids
        assert ours.decode(got) == library.decode(ids,
                                                  skip_special_tokens=False)
    encoded = bpe.encode_texts(docs, content)
    for r in bpe.decode_ids(encoded, content).collect():
        text = dict((x[0], x[1]) for x in rows)[r.row.doc_id]
        assert r.text == ours.decode(ours.encode(text))


def test_language_model_is_a_distribution():
    """After any state, the chances of all words and of an unseen one add up."""
    counts = Counter({"a": 5, "b": 3, None: 2})
    pairs = {"a": 2, "b": 1, None: 2}  # what followed "a", five in all
    chance = 0
    for word in [*counts, "unseen"]:
        n = np.array([[5, counts[word], 2], [0, pairs.get(word, 0), 0]], float)
        chance += 10 ** lm.log_chances(n, np.array([0, 3]), 10, 3)[1][1]
    assert chance == pytest.approx(1)


def expected_scores(rows, trained, order):
    """Each text's token count, known tokens, base score and score."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) + [None]
             for _, t, *_ in rows]
    runs = lambda text, k: zip(*(([None] * (k - 1) + text)[i:]
                                 for i in range(k)))
    counts = Counter(run for text, (i, *_) in zip(texts, rows) if trained(i)
                     for k in range(1, order + 1) for run in runs(text, k))
    words = {r[0]: n for r, n in counts.items() if len(r) == 1}
    total = sum(words.values())
    states = Counter()
    for run, n in counts.items():
        states[run[:-1]] += n

    def chance(run):
        if len(run) == 1:
            return (counts[run] + 0.1) / (total + 0.1 * (len(words) + 1))
        return (counts[run] + lm.PRIOR * chance(run[1:])) / (
            states[run[:-1]] + lm.PRIOR)

    return {i: (len(t), sum(w in words for w in t),
                sum(math.log10(chance((w,))) for w in t),
                sum(math.log10(chance(run)) for run in runs(t, order)))
            for (i, *_), t in zip(rows, texts)}


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_model_scores(spark, docs, rows, order, monkeypatch):
    """Several batches in one task, of different sizes, and many ranges."""
    monkeypatch.setattr(lm, "TEXT_CHARS", 3000)
    want = expected_scores(rows, lambda i: i % 4, order)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = lm.score(docs.coalesce(2), F.col("doc_id") % 4 != 0,
                         order).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(rows)
    for r in found:
        assert r[2:4] == want[r.doc_id][:2]
        assert r[5:] == pytest.approx(want[r.doc_id][2:])
    known = [r for r in found if r.trained]
    assert order == 1 or (sum(r.score for r in known)
                          > sum(r.base_score for r in known))


def test_language_model_odd_rows(spark):
    """Made-up rows with missing and repeated ids, and nothing to learn from."""
    rows = [(None, "a b"), (None, "c"), (1, "a b"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm.score(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id or 0, r.trained, r.n_tokens, r.n_known,
                   r.train_tokens) for r in found) == [
        (0, False, 2, 1, 4), (0, False, 3, 3, 4), (1, True, 1, 1, 4),
        (1, True, 3, 3, 4)]
    assert {r.score for r in lm.score(docs, False).collect()
            if r.n_tokens == 1} == {0.0}


def test_language_ids(spark):
    rng = random.Random(5)
    syllables = {"en": "the ing ou tion wh", "de": "sch ung ein cht ß",
                 "fr": "eau é que oi è"}
    text = lambda lang, n: " ".join("".join(rng.choices(
        syllables[lang].split(), k=3)) for _ in range(n))
    train = [(i, text(lang, 60), lang) for i, lang in
             enumerate(list(syllables) * 30)]
    model = language.train(spark.createDataFrame(
        train, "doc_id long, text string, lang string"))
    tests = [(lang, text(lang, 20)) for lang in syllables for _ in range(10)]
    odd = [("und", None), ("und", ""), ("und", "12 !?")]
    found = language.identify(spark.createDataFrame(
        tests + odd, "lang string, text string"), model).collect()
    assert all(r.lang_pred == r.row.lang for r in found)
    assert sum(r.rejected for r in found) == len(odd)
    assert any(r.rejected for r in language.identify(spark.createDataFrame(
        [("中文字符測試" * 90,)], "text string"), model).collect())


def test_labelled_texts_outside_the_sample_are_accepted(spark):
    """Few short texts are in the sample; the others are accepted as well."""
    rng = random.Random(3)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = [" ".join(word(5) for _ in range(80)) for _ in range(60)] + [
        word(3) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs, per_language=8))
    assert found.where("rejected").count() == 0


def test_main_text(spark):
    page = """<html><body><header>Top</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>T {0}</h1>
    <p>First &amp; <b>bold</b><br>line {0}<p>Second\n {0}<script>x</script>
    <p>Follow our channel</p><div class=share>Share</div></article>
    <div id="comments"><p>Nice!</p></div><footer>End</footer>"""
    rows = [(i, "http://a.example/x", page.format(f"n{i}")) for i in range(8)]
    rows += [(8, None, None), (9, "no url", "plain <b text"),
             (10, "http://b.example/", "<div>" * 3000 + "deep")]
    found = {r.row.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    ).collect()}
    for i in range(8):
        assert found[i] == f"T n{i}\nFirst & bold line n{i}\nSecond n{i}"
    assert (found[8], found[9], found[10]) == ("", "plain", "deep")
    assert parse("")[1] == []


@pytest.mark.parametrize("page,text", [
    ("<div class='has-sidebar'><article><p>Body</p></article></div>", "Body"),
    ("<article class='post comments-open'><p>Body</p></article>", "Body"),
    ("<article><h2 id='the-search'>Head</h2><p id=search-on>A</p></article>",
     "Head\nA"),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1"
     "</annotation></math>.</p></article>", "So x=1."),
    ("<article><p data-id='ad'>A</p><div class='ad-slot'>Buy</div>"
     "<div id=comments class='list-open'><p>Nice</p></div></article>", "A")])
def test_names_tell_what_an_element_is(page, text):
    assert "\n".join(b.text for b in main_text.text_blocks(
        parse(page)[1])) == text


def test_fingerprints(spark, rows):
    texts = [(i * 700, r[1]) for i, r in enumerate(rows)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = spots.with_next(docs, F.struct(F.coalesce("text", F.lit(""))
                                           .alias("text"))).collect()
    after = {a[0]: b[1] or "" for a, b in zip(texts, texts[1:] + texts[:1])}
    assert {r.doc_id: r.next.text for r in found} == after
    sets = spots.signatures(F.col("text"))
    by_text = {}
    for text, mark, same in docs.select("text", spots.fingerprint(sets),
                                        spots.likeness(sets, sets)).collect():
        assert by_text.setdefault(text, mark) == mark and same == 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labelled = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (simhash.near_duplicates(none),
                   line_dedup.drop_repeated_lines(none),
                   repeats.remove_repeats(none),
                   phrase_index.contamination(none, items),
                   bpe.encode_texts(none, bpe.read_vocabulary()),
                   lm.score(none),
                   language.identify(none, language.train(labelled)),
                   main_text.extract(pages)):
        assert result.count() == 0
