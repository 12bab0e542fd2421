"""Byte-level BPE encoding and decoding of whole texts.

Encoding speculates and verifies. Greedy longest match proposes the tokens of a word. BPE
yields exactly these tokens if, for every two neighbours, no merge would have joined text
across their border before the tokens on both sides were complete; arrays test that for all
pairs of a batch at once. Only words with a failing pair are merged step by step.

Token ids travel as one binary value per text: little-endian unsigned 32-bit integers, the
layout of token files. ``length(ids) / 4`` is the number of tokens.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from logweave.session import ship_package

#: How byte-level BPE parts a text before merging: letters, contractions, digits, other
#: characters, white space. The second form is the same for ASCII texts, and faster.
PATTERN = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ASCII = re.compile(PATTERN.replace(r"\p{L}+", "[A-Za-z]+").replace(r"\p{L}", "A-Za-z").replace(r"\p{N}+", "[0-9]+").replace(r"\p{N}", "0-9"), re.ASCII)

# The same again for texts of characters up to U+02AF, with their letters, numbers and white
# space named one by one.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ʯ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_LATIN = re.compile(
    rf" ?[{_LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_LATIN_TEXT = re.compile("[\0-ʯ]*")

# Unicode versions class the characters of these ranges alike; texts with others are parted
# by the tokenizer file's own rules.
_STABLE = regex.compile(r"[\u0000-\u0557\u2010-\u2064\u3000-\u9FA5\uAC00-\uD7A3]*")

_NEVER = np.int64(2**62)
CACHED_WORDS = 500_000
_SHORT_WORD = 100
_CHUNK_CHARS = 2_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others for the code points from 256 on."""
    letters, spare = [], 256
    for byte in range(256):
        shown = 33 <= byte <= 126 or 161 <= byte <= 255 and byte != 173
        letters.append(chr(byte if shown else spare))
        spare += not shown
    return letters


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class BytePairCodec:
    """Encodes and decodes texts under one byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        if model["type"] != "BPE" or parsed["pre_tokenizer"]["type"] != "ByteLevel" or parsed["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        if parsed["pre_tokenizer"]["add_prefix_space"] or model.get("ignore_merges"):
            raise ValueError("a prefix space and ignored merges are not supported")
        added = parsed["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in neighbouring text are not supported")

        self._spec = spec
        self._own_splitter = None
        self._pattern = regex.compile(PATTERN)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        as_bytes = lambda token: bytes(map(byte_of.__getitem__, token))
        self.special = {t["content"]: t["id"] for t in added}
        self._special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        # How long a token can be that starts with given two bytes.
        self.longest: dict[bytes, int] = {}
        for text in self.ids:
            self.longest[text[:2]] = max(len(text), self.longest.get(text[:2], 0))
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        self.texts = [b""] * size
        for text, i in self.ids.items():
            self.texts[i] = text
        for text, i in self.special.items():
            self.texts[i] = text.encode()

        # Of each token: the merge that makes it (-1: a single byte) and its two parts.
        self.made_by = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.zeros((2, size), dtype=np.int64)
        keys, self.merges, self.makes = [], {}, []
        for rank, pair in enumerate(model["merges"]):
            a, b = (as_bytes(t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            x, y, z = self.ids[a], self.ids[b], self.ids[a + b]
            if self.made_by[z] >= 0:
                raise ValueError("two merges make the same token")
            self.made_by[z], self.left[z], self.right[z] = rank, x, y
            self.merges[x, y] = rank
            self.makes.append(z)
            keys.append(x << 32 | y)
        order = np.argsort(np.array(keys, dtype=np.int64))
        self._keys, self._ranks = np.array(keys, dtype=np.int64)[order], order.astype(np.int64)
        self._cache: dict[str | int, bytes] = {}

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether BPE keeps each pair of neighbouring tokens apart.

        Walks back through the merges that built both tokens, the latest first. At each step
        the two parts that touch the border stood side by side until ``limit``; a merge of
        them with a lower rank would have come first. Of equal ranks the left one comes first.
        """
        apart = np.ones(len(left), dtype=bool)
        live, x, y = np.arange(len(left)), left.astype(np.int64), right.astype(np.int64)
        limit = np.full(len(left), _NEVER)
        while len(live):
            key = x << 32 | y
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            joined = (self._keys[at] == key) & (self._ranks[at] < limit)
            apart[live[joined]] = False
            born_x, born_y = self.made_by[x], self.made_by[y]
            go = ~joined & ((born_x >= 0) | (born_y >= 0))
            undo_x = born_x > born_y
            limit = np.where(undo_x, born_x, born_y + 1)[go]
            x, y = np.where(undo_x, self.right[x], x)[go], np.where(undo_x, y, self.left[y])[go]
            live = live[go]
        return apart

    def greedy(self, word: bytes) -> list[int]:
        """The tokens of ``word`` by longest match from the left."""
        ids, longest, out, at, n = self.ids, self.longest, [], 0, len(word)
        while at < n:
            to = min(n, at + longest.get(word[at: at + 2], 1))
            while (token := ids.get(word[at:to])) is None:
                to -= 1
            out.append(token)
            at = to
        return out

    def merge(self, word: bytes) -> list[int]:
        """The tokens of ``word`` by applying merges in rank order, leftmost first."""
        tokens = [self.ids[word[i: i + 1]] for i in range(len(word))]
        if len(word) > _SHORT_WORD:
            return self._merge_long(tokens)
        rank_of, never = self.merges.get, len(self.makes)
        ranks = [rank_of(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) < never:
            i = ranks.index(rank)
            tokens[i: i + 2] = [self.makes[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), never)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), never)
        return tokens

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """The same with a queue of merges and linked tokens, for words of any length."""
        n = len(tokens)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = [(self.merges[pair], i, pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j], after[i] = self.makes[rank], None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (pair := (tokens[a], tokens[b])) in self.merges:
                    heapq.heappush(queue, (self.merges[pair], a, pair))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed tokens of each word: proposed greedily, verified by pairs, else merged."""
        proposed = [self.greedy(w) for w in words]
        ends = np.cumsum(np.fromiter(map(len, proposed), dtype=np.int64, count=len(words)))
        flat = np.fromiter(chain.from_iterable(proposed), dtype=np.int64)
        inner = np.ones(max(len(flat) - 1, 0), dtype=bool)
        inner[ends[:-1] - 1] = False
        pairs = np.flatnonzero(inner)
        failing = pairs[~self.compatible(flat[pairs], flat[pairs + 1])]
        data, ends = flat.astype("<u4").tobytes(), (4 * ends).tolist()
        packed = [data[a:b] for a, b in zip([0, *ends], ends)]
        for i in set(np.searchsorted(ends, 4 * failing, side="right").tolist()):
            packed[i] = pack(self.merge(words[i]))
        return packed

    def split(self, text: str) -> list[str | int]:
        """The words of a text that merges never cross, and the ids of special tokens."""
        if self._special_pattern is not None and any(s in text for s in self.special):
            parts = self._special_pattern.split(text)
            return [w for i, part in enumerate(parts) for w in ([self.special[part]] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII.findall(text)
        if _LATIN_TEXT.fullmatch(text):
            return _LATIN.findall(text)
        if _STABLE.fullmatch(text):
            return self._pattern.findall(text)
        if self._own_splitter is None:
            from tokenizers import Tokenizer

            self._own_splitter = Tokenizer.from_str(self._spec).pre_tokenizer
        return [text[a:b] for _, (a, b) in self._own_splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        split = [self.split(t) for t in texts]
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        new = list(set(filterfalse(self._cache.__contains__, chain.from_iterable(split))))
        words = [w for w in new if isinstance(w, str)]
        self._cache.update((w, pack([w])) for w in new if not isinstance(w, str))
        self._cache.update(zip(words, self.encode_words([w.encode() for w in words])))
        return [b"".join(map(self._cache.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def _codec(spec: str) -> BytePairCodec:
    return BytePairCodec(spec)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, chars = [], 0
    for text in texts:
        chunk.append(text)
        chars += len(text)
        if chars >= _CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    yield chunk


class TextCodec:
    """Spark columns that encode and decode texts under a byte-level BPE tokenizer file.

    ``encode(text)`` gives packed ids; a null or empty text gives no ids. ``decode(ids)``
    gives the text back; null ids give an empty text. The file is read once on the driver
    and broadcast (a vocabulary is a few megabytes). Both work row by row, so partitions,
    repeated rows and other columns do not matter.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        ship_package(spark)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(spec.value)
            chunks = _chunks(texts.fill_null("").to_pylist())
            return pa.array([ids for chunk in chunks for ids in codec.encode(chunk)], pa.binary())

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(spec.value)
            return pa.array([codec.decode(x.as_py() or b"") for x in ids], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
