"""Byte-pair encoding and decoding of texts with a given tokenizer file.

The merges of a word are found with a segment tree over its adjacent pairs. A
leaf holds the pair's merge rank and its place, so the root is the leftmost pair
of the lowest rank. A merge changes three leaves, and each change climbs to the
root in a logarithmic number of steps, until no pair can be merged. The trees of
many words are rows of one numpy array and take their steps together; words seen
before come from a bounded memory.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

#: How byte-level tokenizers part a text into words; L, N and S stand for letters, numbers and white space.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: Words whose encoding a worker remembers.
REMEMBERED = 400_000
#: Texts whose new words are encoded together.
TEXTS = 1024
_WIDE = re.compile("[\U00010000-\U0010ffff]")
_PLACE_BITS = 40
_NONE = np.int64(np.iinfo(np.int64).max)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def word_pattern(characters: int) -> re.Pattern[str]:
    """``WORDS`` for texts whose characters all have numbers below ``characters``.

    The classes are written out as ranges. Python's own matcher then looks
    characters of up to 16 bits up in a table, which is several times faster than
    a matcher that knows the classes by name.
    """
    every = "".join(chr(i) for i in range(characters) if not 0xD800 <= i < 0xE000)
    classes = {
        letter: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(kind, every))
        for letter, kind in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+"))
    }
    return re.compile(WORDS.format(**classes))


class BytePairCodec:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer description."""

    def __init__(self, description: dict[str, Any]) -> None:
        letters, vocabulary = byte_letters(), description["model"]["vocab"]
        added = {t["content"]: t["id"] for t in description.get("added_tokens", [])}
        size = max([*vocabulary.values(), *added.values()]) + 1
        self.texts = [b""] * size
        for token, i in vocabulary.items():
            self.texts[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        for token, i in added.items():
            self.texts[i] = token.encode()
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in description["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.added = added
        self.special = re.compile("|".join(re.escape(t) for t in sorted(added, key=len, reverse=True))) if added else None
        self.ids = list(range(size))
        self.decimals = [str(i) for i in self.ids]
        self.memory: dict[str, tuple[int, ...]] = {}

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of each pair in one number; the largest number for pairs without a merge."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (left >= 0) & (right >= 0) & (self.pairs[at] == pair)
        return np.where(known, (self.ranks[at] << _PLACE_BITS) | place, _NONE)

    def _merge(self, words: list[bytes], leaves: int) -> list[tuple[int, ...]]:
        """Token ids of words that have at most ``leaves`` adjacent pairs; ``leaves`` is a power of two."""
        n, end = len(words), leaves + 1
        sizes = np.array([len(w) for w in words])
        place = np.arange(leaves + 2)
        tokens = np.full((n, leaves + 2), -1, dtype=np.int64)
        tokens[place[None, :] < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        after = np.tile(place + 1, (n, 1))
        after[np.arange(n), sizes - 1] = end
        before = np.tile(place - 1, (n, 1))
        before[:, 0] = end
        tree = np.full((n, 2 * leaves), _NONE, dtype=np.int64)
        tree[:, leaves:] = self._leaves(tokens[:, :leaves], tokens[:, 1 : leaves + 1], place[:leaves])
        node = leaves
        while node > 1:
            tree[:, node // 2 : node] = np.minimum(tree[:, node : 2 * node : 2], tree[:, node + 1 : 2 * node : 2])
            node //= 2
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            root = tree[rows, 1]
            at = root & ((1 << _PLACE_BITS) - 1)
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            token = self.merged[root >> _PLACE_BITS]
            tokens[rows, at], tokens[rows, gone] = token, -1
            after[rows, at], before[rows, following] = following, at
            own = self._leaves(token, tokens[rows, following], at)
            earlier = self._leaves(tokens[rows, previous], token, previous)
            first, last = previous == end, gone == leaves
            nodes = np.stack([at, np.where(last, at, gone), np.where(first, at, previous)]) + leaves
            tree[rows, nodes] = np.stack([own, np.where(last, own, _NONE), np.where(first, own, earlier)])
            step = leaves
            while step > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
                step >>= 1
            rows = rows[tree[rows, 1] != _NONE]
        found = tokens >= 0
        flat = list(map(self.ids.__getitem__, tokens[found].tolist()))
        ends = np.cumsum(found.sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        encoded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(w) for w in encoded])
        order = np.argsort(sizes, kind="stable").tolist()
        words, encoded, sizes = [words[i] for i in order], [encoded[i] for i in order], sizes[order]
        start, leaves = 0, 2
        while start < len(words):
            stop = min(int(np.searchsorted(sizes, leaves + 1, side="right")), start + max(1, (1 << 19) // leaves))
            if stop > start:
                self.memory.update(zip(words[start:stop], self._merge(encoded[start:stop], leaves), strict=True))
                start = stop
            else:
                leaves *= 2

    def _pieces(self, text: str) -> list[str]:
        """The words of a text; an added token is a word of its own."""
        words = word_pattern(0x110000 if _WIDE.search(text) else 0x10000)
        if self.special is None or not self.special.search(text):
            return words.findall(text)
        pieces, start = [], 0
        for match in self.special.finditer(text):
            pieces += [*words.findall(text[start : match.start()]), match.group()]
            start = match.end()
        return pieces + words.findall(text[start:])

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The token ids of each text; null is encoded as empty."""
        for i in range(0, len(texts), TEXTS):
            pieces = [self._pieces(t) if t else [] for t in texts[i : i + TEXTS]]
            if len(self.memory) > REMEMBERED:
                self.memory.clear()
            self.memory.update({token: (number,) for token, number in self.added.items()})
            self.learn(list(set(chain.from_iterable(pieces)) - self.memory.keys()))
            for words in pieces:
                yield list(chain.from_iterable(map(self.memory.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_description(path: str | None = None) -> dict[str, Any]:
    """The tokenizer file at ``path``, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return json.load(file)


#: The codec of the last tokenizer that this worker process used, with the words it remembers.
_codecs: dict[int, BytePairCodec] = {}


def _codec(number: int, description: dict[str, Any]) -> BytePairCodec:
    if number not in _codecs:
        _codecs.clear()
        _codecs[number] = BytePairCodec(description)
    return _codecs[number]


def _with_codec(
    frame: DataFrame, description: dict[str, Any],
    work: Callable[[BytePairCodec, pa.RecordBatch], pa.RecordBatch], schema: str,
) -> DataFrame:
    """Apply ``work`` to batches; the tokenizer, whose size its file fixes, is sent to each executor once."""
    shared = frame.sparkSession.sparkContext.broadcast(description)
    number = zlib.crc32(json.dumps(description, sort_keys=True).encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(number, shared.value)
        for batch in batches:
            yield work(codec, batch)

    return frame.mapInArrow(run, schema)


def encode_texts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document; a null or empty text has no tokens."""

    def work(codec: BytePairCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array(codec.encode(batch.column("text").to_pylist()), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _with_codec(rows, tokenizer_description(tokenizer), work, "doc_id long, token_ids array<int>")


def decode_texts(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row with ``token_ids``; null ids give an empty text."""

    def work(codec: BytePairCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pa.array([codec.decode(ids or []) for ids in batch.column("token_ids").to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "token_ids")
    return _with_codec(rows, tokenizer_description(tokenizer), work, "doc_id long, text string")


def encoding_digests(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text, decode the tokens again, and return digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8).
    """

    def work(codec: BytePairCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, of_ids, of_texts = [], [], []
        for ids in codec.encode(batch.column("text").to_pylist()):
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(codec.decimals.__getitem__, ids)).encode()).hexdigest())
            of_texts.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_codec(rows, tokenizer_description(tokenizer), work, schema)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every landed document, encoded and decoded again."""
    return encoding_digests(read_table(spark, base_dir, "documents"))
