"""Byte-pair encoding and decoding with a public vocabulary file.

The merges of a word are found with a segment tree over its adjacent pairs.
The root holds the lowest merge rank and, among equals, the leftmost pair;
a merge changes three leaves and the nodes above them, so a word of n symbols
takes n log n steps.  The trees of many words are worked on together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.rows import map_texts, read_documents

VOCABULARY = "word_bpe_49k.json"
# Encoded text pieces kept per Python worker, about 200 bytes each.
CACHE_PIECES = 400_000
# Cells of the symbol table of words merged together.
MERGE_CELLS = 1 << 20
# Characters of text encoded in one batch.
BATCH_CHARS = 1_000_000


def byte_letters() -> str:
    """The character that stands for each byte in the vocabulary: itself
    where it is printable, else the next free one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b) if b in shown else chr(256 + hidden.index(b))
                   for b in range(256))


class Merges:
    """The merge table: ranks and results of symbol pairs."""

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]):
        codes = np.array([(a << 20) + b for a, b in pairs], np.int64)
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.merged = np.array(merged, np.int64)

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; the number of merges where it has none.
        A negative symbol has none."""
        wanted = (a << 20) + b
        at = np.searchsorted(self.codes, wanted).clip(max=len(self.codes) - 1)
        found = (self.codes[at] == wanted) & (b >= 0)
        return np.where(found, self.order[at], len(self.codes))

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge every row of ``symbols`` (-1: none) until no pair is left.

        Merged-away symbols become -1.  The width must be a power of two
        with at least one column free at the end of each row.
        """
        words, size = symbols.shape
        none = len(self.codes) * size
        ranks = self.ranks(symbols[:, :-1], symbols[:, 1:])
        tree = np.full((words, 2 * size), none, np.int64)
        tree[:, size:-1] = np.where(
            ranks < len(self.codes), ranks * size + np.arange(size - 1), none)
        for k in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
        after = np.tile(np.arange(1, size + 1), (words, 1))
        # One more column at the end, where steps left of the first go.
        before = np.tile(np.arange(-1, size), (words, 1))
        rows = np.arange(words)
        while True:
            rows = rows[tree[rows, 1] < none]
            if not len(rows):
                return symbols
            rank, i = np.divmod(tree[rows, 1], size)
            j = after[rows, i]
            right = after[rows, j]
            left = before[rows, i]
            symbols[rows, i] = self.merged[rank]
            symbols[rows, j] = -1
            after[rows, i] = right
            before[rows, right] = i
            new = self.ranks(symbols[rows, i], symbols[rows, right])
            old = self.ranks(symbols[rows, left], symbols[rows, i])
            old[left < 0] = len(self.codes)
            limit = len(self.codes)
            tree[rows, size + j] = none
            tree[rows, size + i] = np.where(new < limit, new * size + i, none)
            has_left = left >= 0
            tree[rows[has_left], size + left[has_left]] = np.where(
                old < limit, old * size + left, none)[has_left]
            everywhere = np.concatenate((rows, rows, rows[has_left]))
            node = size + np.concatenate((i, j, left[has_left]))
            while node[0] > 1:
                node >>= 1
                tree[everywhere, node] = np.minimum(
                    tree[everywhere, 2 * node],
                    tree[everywhere, 2 * node + 1])


class Tokenizer:
    """Encodes texts to token ids and back.

    Built from the content of a vocabulary file with lower-casing, white
    space dropped and word ends marked.  The strings of special tokens in a
    text give those tokens.
    """

    def __init__(self, content: str):
        data = json.loads(content)
        model = data["model"]
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.names = {i: t for t, i in {**ids, **self.special}.items()}
        pairs = [(ids[a], ids[b]) for a, b in model["merges"]]
        self.merges = Merges(pairs, [ids[a + b] for a, b in model["merges"]])
        letters = byte_letters()
        self.byte_of = {c: b for b, c in enumerate(letters)}
        suffix = model["end_of_word_suffix"]
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + suffix] for c in letters])
        # The library's own normaliser and splitter keep its Unicode rules.
        library = tokenizers.Tokenizer.from_str(content)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.cut_special = re.compile(
            "(" + "|".join(map(re.escape, self.special)) + ")").split
        self.pieces: dict[str, bytes] = {}
        self.shown: dict[bytes, str] = {}

    def words(self, piece: str) -> list[bytes]:
        """The words of a text without special tokens, in UTF-8."""
        # Most pieces are a Latin word and a point or comma, to which no
        # rule applies but lower-casing.
        word = piece.rstrip(".,")
        low = word.lower()
        if low.isalpha() and max(low) < "ɐ":
            end = piece[len(word):]
            return [low.encode(), end.encode()] if end else [low.encode()]
        return [bytes(map(self.byte_of.__getitem__, word))
                for word, _ in self.split(self.normalize(piece))]

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, 4 bytes each, little-endian."""
        by_width: dict[int, list[bytes]] = {}
        for word in words:
            by_width.setdefault(len(word).bit_length(), []).append(word)
        out = {}
        for bits, group in by_width.items():
            step = max(1, MERGE_CELLS >> bits)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                size = np.array(list(map(len, part)))
                symbols = np.full((len(part), 1 << bits), -1, np.int64)
                inside = np.arange(1 << bits) < size[:, None]
                raw = np.frombuffer(b"".join(part), np.uint8)
                symbols[inside] = self.inner[raw]
                last = raw[np.cumsum(size) - 1]
                symbols[np.arange(len(part)), size - 1] = self.final[last]
                symbols = self.merges.apply(symbols)
                left = symbols >= 0
                ids = symbols[left].astype("<u4").tobytes()
                ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
                out.update(zip(part, [ids[a:b] for a, b in
                                      zip([0, *ends], ends)]))
        return out

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces that aren't known yet, all at once."""
        new = [p for p in pieces if p not in self.pieces]
        if len(self.pieces) + len(new) > CACHE_PIECES:
            self.pieces, self.shown = {}, {}
            new = list(pieces)
        words = [self.words(p) for p in new]
        ids = self.encode_words({w for found in words for w in found})
        for piece, found in zip(new, words):
            self.pieces[piece] = (ids[found[0]] if len(found) == 1 else
                                  b"".join([ids[w] for w in found]))

    def encode_batch(self, texts: list[str | None]) -> list[list[bytes]]:
        """For each text the ids of its pieces between blanks, which no word
        crosses."""
        cut = []
        for text in texts:
            parts = (self.cut_special(text) if text and "<|" in text
                     else [text or ""])
            cut.append([p if k % 2 else p.replace("\n", " ").split(" ")
                        for k, p in enumerate(parts)])
        self.learn({x for parts in cut for p in parts[::2] for x in p})
        known = self.pieces
        out = []
        for parts in cut:
            ids = []
            for k, part in enumerate(parts):
                ids += ([array("I", [self.special[part]]).tobytes()]
                        if k % 2 else [known[x] for x in part])
            out.append(ids)
        return out

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(self.encode_batch([text])[0])

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by blanks."""
        return " ".join([self.names[i] for i in array("I", ids)])

    def decode_pieces(self, pieces: list[bytes]) -> str:
        """``decode`` of joined pieces; each distinct piece is decoded once."""
        shown = self.shown
        for ids in set(pieces).difference(shown):
            shown[ids] = self.decode(ids)
        return " ".join([shown[ids] for ids in pieces if ids])


def read_vocabulary(path: str | None = None) -> str:
    """Content of a vocabulary file, by default the 49k word vocabulary in
    the folder named by TOKENIZER_DIR.  Tasks get the content, not the path."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


_TOKENIZERS: dict[int, Tokenizer] = {}


def _tokenizer(shared) -> Tokenizer:
    """One tokenizer, with its cache, per Python worker and vocabulary."""
    key = hash(shared.value)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = Tokenizer(shared.value)
    return _TOKENIZERS[key]


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` (any columns) as struct ``row`` without text, with the
    ``ids`` of each text; NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()

    def work(row, texts):
        encoded = _tokenizer(shared).encode_batch(texts)
        return row, [np.frombuffer(b"".join(x), "<i4") for x in encoded]

    return map_texts(rows, f"row {kind}, ids array<int>", work, BATCH_CHARS)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (row, ids) back to (row, text)."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def text_of(ids):
        decode = _tokenizer(shared).decode
        return ids.map(lambda x: None if x is None
                       else decode(np.asarray(x, "<u4").tobytes()))

    return encoded.select("row", text_of("ids").alias("text"))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the number of
    tokens and the SHA-256 digests of the ids and of the decoded text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(ids, texts):
        tokenizer = _tokenizer(shared)
        counts, id_digests, text_digests = [], [], []
        for pieces in tokenizer.encode_batch(texts):
            encoded = b"".join(pieces)
            counts.append(len(encoded) // 4)
            id_digests.append(hashlib.sha256(encoded).hexdigest())
            text_digests.append(hashlib.sha256(
                tokenizer.decode_pieces(pieces).encode()).hexdigest())
        return ids, counts, id_digests, text_digests

    return map_texts(
        docs.select("doc_id", "text"),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "n_tokens long, ids_sha256 string, decoded_sha256 string", work,
        BATCH_CHARS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return token_digests(read_documents(spark, folder), read_vocabulary())
