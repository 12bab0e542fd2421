"""Words of whole texts, as Spark columns and as hash arrays inside Arrow batches.

A word is a run of characters other than space and the five control characters from tab to
carriage return. All six are single bytes in UTF-8 and never part of a longer character, so
words can be cut from the encoded bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be divided out modulo 2**64
_SLICE_BYTES = 2 << 20


def word_count(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"): ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _hash_slice(data: np.ndarray, ends: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts that lie one after another in ``data``, and each text's number
    of words. ``ends`` holds where each text ends."""
    n = len(data)
    inside = np.ones(n + 1, dtype=bool)
    inside[:n] = ~_SPACES[data]
    inside[n] = False
    starts = inside[:n].copy()
    starts[1:] &= ~inside[: n - 1]
    # A text border also parts words.
    borders = ends[:-1]
    borders = borders[borders < n]
    starts[borders] = inside[borders]
    first = np.flatnonzero(starts)
    stops = ~inside[1:]
    stops[borders[borders > 0] - 1] = True
    last = np.flatnonzero(stops & inside[:n]) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(_BASE, n), out=sums[1:])
    hashes = (sums[last] - sums[first]) * _powers(pow(_BASE, -1, 2**64), n)[first]
    counts = np.diff(np.searchsorted(first, np.concatenate([[0], ends])))
    return mix(hashes + (last - first).astype(np.uint64)), counts


def word_hashes(texts: pa.Array, fold_case: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow array of texts into slices of a few megabytes; for each, yield the index
    of its first text, the 64-bit hashes of all its words in order, and the number of words
    of each text. A null text has no words. With ``fold_case``, A-Z count as a-z."""
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return
    values = _byte_values(fold_case)
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, side="right")) - 1)
        to = min(to, len(texts))
        hashes, counts = _hash_slice(data[offsets[at]: offsets[to]], offsets[at + 1: to + 1] - offsets[at], values)
        yield at, hashes, counts
        at = to
