"""Tokenised corpora as wavelet matrices, one per shard.

A wavelet matrix keeps a sequence as one plane of bits per binary digit. Before each next
plane the tokens are parted by their bit, zeros first, so equal tokens move together. Counts
of ones before every 512th bit let it read any token, count a token in a range, and find its
occurrences without decoding the rest.

A shard is one row of a Parquet table: the planes, their counts and the documents it holds.
Each task writes the shards of one range of documents as one compressed file. Spark commits
the files, so a lost executor leaves no partial shard behind.
"""

from __future__ import annotations

import uuid
from codecs import charmap_decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.bpe import CACHED_WORDS, BytePairCodec, byte_letters
from logweave.llm.joins import broadcast_if_small
from logweave.session import ship_package

#: A shard is closed once it has so many tokens; a longer document fills one alone.
SHARD_TOKENS = 1 << 22
_BLOCK = 512
#: Tokens parted at a time, few enough to stay in a processor's cache; a multiple of a block.
_PART = 1 << 16
#: A byte that UTF-8 never uses, and how many words the library encodes with it between them.
_BORDER, _WORDS_TOGETHER = b"\xff", 300
#: The ones of every byte.
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1, dtype=np.uint8)
_SHARD = "shard string, first_doc long, docs array<long>, lengths array<long>, n_tokens long, planes array<binary>, ones array<binary>"


class WaveletMatrix:
    """A sequence of unsigned integers; ``planes`` hold the bits, the highest digit first, and
    ``ones`` the number of ones before each block of a plane."""

    def __init__(self, size: int, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.size, self.planes, self.ones = size, planes, ones

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        planes, ones, highest = [], [], int(tokens.max(initial=0))
        tokens = tokens.astype(np.min_scalar_type(highest))
        for digit in reversed(range(highest.bit_length())):
            bits, low, high = np.empty(len(tokens), dtype=bool), [], []
            for at in range(0, len(tokens), _PART):
                part = tokens[at: at + _PART]
                bit = np.not_equal(part & part.dtype.type(1 << digit), 0, out=bits[at: at + _PART])
                low.append(part.compress(~bit))
                high.append(part.compress(bit))
            plane = np.packbits(bits, bitorder="little")
            planes.append(plane)
            in_block = np.add.reduceat(_ONES[plane], np.arange(0, len(plane), _BLOCK // 8), dtype=np.uint32)
            ones.append(np.concatenate([[0], np.cumsum(in_block)]).astype(np.uint32))
            tokens = np.concatenate(low + high)
        return cls(len(tokens), planes, ones)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (at & 7) & 1

    def _rank(self, level: int, at: int) -> int:
        """The ones before position ``at`` of a plane."""
        block = at // _BLOCK
        rest = np.unpackbits(self.planes[level][block * _BLOCK // 8: (at + 7) // 8], bitorder="little")
        return int(self.ones[level][block]) + int(rest[: at - block * _BLOCK].sum())

    def _zeros(self, level: int) -> int:
        return self.size - int(self.ones[level][-1])

    def __getitem__(self, at: int) -> int:
        token = 0
        for level in range(len(self.planes)):
            bit, before = self._bit(level, at), self._rank(level, at)
            token = token << 1 | bit
            at = self._zeros(level) + before if bit else at - before
        return token

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, stop)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs from ``start`` to before ``stop``."""
        start, stop = self._range(token, start, self.size if stop is None else stop)
        return stop - start

    def find(self, token: int, occurrence: int) -> int:
        """The position of an occurrence of ``token``, counted from 0."""
        start, stop = self._range(token, 0, self.size)
        if not 0 <= occurrence < stop - start:
            raise IndexError(occurrence)
        at = start + occurrence
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self._zeros(level) * bit)
        return at

    def _select(self, level: int, bit: int, occurrence: int) -> int:
        ones = self.ones[level].astype(np.int64)
        before = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self.size) - ones
        block = int(np.searchsorted(before, occurrence, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8: (block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[occurrence - int(before[block])])

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the partings from the last plane to the first."""
        tokens = np.zeros(self.size, dtype=np.min_scalar_type((1 << len(self.planes)) - 1))
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.size, bitorder="little").view(bool)
            earlier, low, high = np.empty_like(tokens), 0, self._zeros(level)
            tokens[high:] |= tokens.dtype.type(1 << (len(self.planes) - 1 - level))
            for at in range(0, self.size, _PART):
                part, bit = earlier[at: at + _PART], bits[at: at + _PART]
                ones = np.flatnonzero(bit)
                zeros = np.flatnonzero(~bit)
                part[zeros], part[ones] = tokens[low: low + len(zeros)], tokens[high: high + len(ones)]
                low, high = low + len(zeros), high + len(ones)
            tokens = earlier
        return tokens.astype(np.uint32)


class _LibraryCodec(BytePairCodec):
    """Encodes many texts at once, each followed by ``end_id``.

    Every word gets a number when it is first seen, and the tokenizers library then encodes the
    new words together; merges never cross words. The tokens of all numbered words lie in one
    array, from which those of a text are gathered.
    """

    def __init__(self, spec: str, end_id: int):
        from tokenizers import Tokenizer

        super().__init__(spec)
        if any(_BORDER in text and len(text) > 1 for text in self.ids):
            raise ValueError("merges of bytes that no text holds are not supported")
        self._library, self._letters = Tokenizer(Tokenizer.from_str(spec).model), "".join(byte_letters())
        self._single = sorted({end_id, *self.special.values()})
        self._end_id = end_id
        self._numbers = defaultdict()
        self._numbers.default_factory = self._numbers.__len__
        self._start_anew()

    def _start_anew(self) -> None:
        """Forget all words; the end token and special tokens stand for themselves."""
        self._numbers.clear()
        self._numbers.update(zip(self._single, count()))
        self._tokens, self._bounds = np.array(self._single, dtype=np.uint32), np.arange(len(self._single) + 1)

    def _add(self, words: list[str]) -> None:
        """Encode ``words`` in the letters that stand for their bytes, parted by a byte that never merges."""
        found = []
        for at in range(0, len(words), _WORDS_TOGETHER):
            joined = b"".join(word.encode() + _BORDER for word in words[at: at + _WORDS_TOGETHER])
            letters = charmap_decode(joined, "strict", self._letters)[0]
            found.append(np.array(self._library.encode_batch_fast([letters], add_special_tokens=False)[0].ids, dtype=np.uint32))
        tokens = np.concatenate([self._tokens[:0], *found])
        border = tokens == self.ids[_BORDER]
        ends = np.flatnonzero(border) - np.arange(len(words))
        self._bounds = np.concatenate([self._bounds, len(self._tokens) + ends])
        self._tokens = np.concatenate([self._tokens, tokens[~border]])

    def encode_together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in a row, and where each text ends."""
        if len(self._numbers) > CACHED_WORDS:
            self._start_anew()
        split, known = [[*self.split(text), self._end_id] for text in texts], len(self._numbers)
        words = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        self._add([*islice(reversed(self._numbers), len(self._numbers) - known)][::-1])
        starts = self._bounds[words]
        sizes = self._bounds[words + 1] - starts
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self._tokens[places], ends[np.cumsum([len(x) for x in split]) - 1]


@lru_cache(maxsize=2)
def _codec(spec: str, end_id: int) -> _LibraryCodec:
    return _LibraryCodec(spec, end_id)


def _shards(spec, end_id: int, shard_tokens: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, ids, encoded, size = _codec(spec.value, end_id), [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(encoded))
            row = {
                "shard": uuid.uuid4().hex, "first_doc": ids[0], "docs": ids, "lengths": [len(x) for x in encoded], "n_tokens": matrix.size,
                "planes": [p.tobytes() for p in matrix.planes], "ones": [o.tobytes() for o in matrix.ones],
            }
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("shard", pa.string()), ("first_doc", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary())),
            ]))

        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                tokens, ends = codec.encode_together(part.column(1).fill_null("").to_pylist())
                for doc, of_doc in zip(part.column(0).to_pylist(), np.split(tokens, ends[:-1])):
                    ids.append(doc)
                    encoded.append(of_doc)
                    size += len(of_doc)
                    if size >= shard_tokens:
                        yield shard()
                        ids, encoded, size = [], [], 0
        if ids:
            yield shard()

    return build


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
    end_id: int = 0, shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode all texts and write them to the new folder ``path`` in ascending order of
    ``key``, each followed by ``end_id``. A null text is empty; rows without a key come first;
    rows with equal keys stay in one file, in any order."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    ordered = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_shards(spec, end_id, shard_tokens), _SHARD).write.parquet(path)


def _matrix(row: dict) -> WaveletMatrix:
    return WaveletMatrix(
        row["n_tokens"], [np.frombuffer(p, dtype=np.uint8) for p in row["planes"]], [np.frombuffer(o, dtype=np.uint32) for o in row["ones"]]
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            tokens, ends = _matrix(row).tokens().astype("<u4"), np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["docs"], pa.int64()), pa.array(row["start"] + starts, pa.int64()),
                pa.array(row["lengths"], pa.int64()), pa.array([tokens[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ], names=["id", "start", "n_tokens", "ids"])


def _with_start(spark: SparkSession, path: str) -> DataFrame:
    """The shards with the number of tokens before each; the window holds a row per shard."""
    shards = spark.read.schema(_SHARD).parquet(path)
    place = ("first_doc", "last_doc", "shard")
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    ordered = shards.select("first_doc", F.element_at("docs", -1).alias("last_doc"), "shard", "n_tokens")
    starts = ordered.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return shards.join(broadcast_if_small(starts), "shard")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` with the end token, and ``ids``, packed as little-endian 32-bit integers."""
    ship_package(spark)
    return _with_start(spark, path).mapInArrow(_documents, "id long, start long, n_tokens long, ids binary")


def token_counts(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, and where it does so first, without decoding."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                matrix = _matrix(row)
                n = matrix.count(token)
                yield pa.RecordBatch.from_pylist(
                    [{"first_doc": row["first_doc"], "count": n, "first": row["start"] + matrix.find(token, 0) if n else None}],
                    schema=pa.schema([("first_doc", pa.int64()), ("count", pa.int64()), ("first", pa.int64())]),
                )

    ship_package(spark)
    return _with_start(spark, path).mapInArrow(count, "first_doc long, count long, first long")
