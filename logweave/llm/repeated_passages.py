"""Removal of word sequences that an earlier document already has, found by recompression.

Recompression shortens a text in rounds. Each round names runs of one repeated symbol, then
pairs of neighbours, where a hash of the left symbol falls in one half and that of the right
in the other. A name is a hash of its parts, so a round gives equal words equal names in all
documents without moving any text. What happens to a symbol depends on its near neighbours
only; hence equal passages get equal symbols, except at their borders.

Every window of ``WINDOW_WORDS`` words chooses two neighbouring symbols whose names depend on
nothing outside the window: its anchor. Equal windows have equal anchors. So documents are
posted under their anchors, far fewer than windows, and only windows with an anchor that two
documents share are compared in full. A window without such symbols, as inside a long run, is
its own anchor.

Both the anchors and the windows of a passage that very many documents share are first
compared within slices of a few hundred documents. Only the smallest document of a slice goes
on to meet those of other slices, so no task receives all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.joins import broadcast_if_small
from logweave.llm.words import WORD, mix, word_hashes
from logweave.session import ship_package

WINDOW_WORDS = 13
ROUNDS = 2

_FIRST, _SECOND, _RUN, _SIDE = (int(x) | 1 for x in mix(np.arange(11, 15, dtype=np.uint64)))
_WEIGHTS = mix(np.arange(21, 21 + 64, dtype=np.uint64)) | np.uint64(1)


def _runs(names: np.ndarray, doc: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
    """Name runs of equal symbols. ``near`` holds the first and last word that each symbol
    depends on; whether a run ends here depends on both its neighbours."""
    start = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])]))
    length = np.diff(np.append(start, len(names)))
    named = np.where(length > 1, mix(names[start] * np.uint64(_RUN) + length.astype(np.uint64)), names[start])
    first = near[0][np.maximum(start - 1, 0)]
    last = near[1][np.minimum(start + length, len(names) - 1)]
    return named, doc[start], np.stack([np.where(start > 0, first, -1), np.where(start + length < len(names), last, 2**62)])


def _pairs(names: np.ndarray, doc: np.ndarray, near: np.ndarray, round_: int) -> tuple[np.ndarray, ...]:
    """Name pairs of a left and a right symbol. A left symbol alone depends on the one after
    it, a right one on the one before it."""
    left = (mix(names + np.uint64(_SIDE + round_)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), dtype=bool)
    joins[:-1] = left[:-1] & ~left[1:] & (doc[1:] == doc[:-1])
    start = np.flatnonzero(~np.concatenate([[False], joins[:-1]]))
    paired = joins[start]
    after, before = np.minimum(start + 1, len(names) - 1), np.maximum(start - 1, 0)
    named = np.where(paired, mix(names[start] * np.uint64(_FIRST) + names[after] * np.uint64(_SECOND)), names[start])
    single_left, single_right = ~paired & left[start], ~paired & ~left[start]
    first = np.where(single_right, np.where(start > 0, near[0][before], -1), near[0][start])
    last = np.where(paired | single_left, np.where(start + 1 < len(names), near[1][after], 2**62), near[1][start])
    return named, doc[start], np.stack([first, last])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` words in a row."""
    sums = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        sums += words[k: k + len(sums)] * _WEIGHTS[k]
    return mix(sums)


def anchors(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts whose word hashes lie one after another: the start of every window of
    ``size`` words within one text, its anchor and its own hash."""
    doc = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(doc[: max(len(doc) - size + 1, 0)] == doc[size - 1:])
    windows = window_hashes(words, size)[starts]
    if not len(starts):
        return starts, windows, windows
    names, of, near = words, doc, np.stack([np.arange(len(words))] * 2)
    names, of, near = _runs(names, of, near)
    for k in range(ROUNDS):
        names, of, near = _pairs(names, of, near, k)
    low = np.searchsorted(near[0], starts, side="left")
    high = np.searchsorted(near[1], starts + size - 1, side="right")
    # Two symbols tell passages apart better than one; a lone symbol stands for itself.
    rank = np.append(mix(names[:-1] * np.uint64(_FIRST) + names[1:] * np.uint64(_SECOND) + np.uint64(ROUNDS)), names[-1])
    high = np.maximum(high - 1, low)
    best = np.full(len(starts), np.iinfo(np.uint64).max)
    for k in range(int((high - low).max(initial=0))):
        at = low + k
        best = np.minimum(best, np.where(at < high, rank[np.minimum(at, len(rank) - 1)], best))
    return starts, np.where(low < high, best, windows), windows


def _first_of_slice(values: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For equal values within a slice: whether a row's id is the smallest, and whether
    another id has the value too."""
    order = np.lexsort((ids, values))
    v, i = values[order], ids[order]
    start = np.flatnonzero(np.concatenate([[True], v[1:] != v[:-1]])) if len(v) else np.zeros(0, dtype=int)
    length = np.diff(np.append(start, len(v)))
    least, most = np.repeat(i[start], length), np.repeat(i[start + length - 1], length)
    first, shared = np.empty((2, len(v)), dtype=bool)
    first[order], shared[order] = i == least, least < most
    return first, shared


def _meeting_place(values: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows that are settled within their slice go anywhere, the others to their value."""
    return np.where(first, values, values ^ (ids.astype(np.uint64) << np.uint64(20))).view(np.int64)


def _posted(size: int):
    """A row per text and distinct anchor."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for at, words, counts in word_hashes(batch.column(1)):
                starts, chosen, _ = anchors(words, counts, size)
                ids = np.repeat(keys[at: at + len(counts)], counts)[starts]
                _, one = np.unique(chosen + ids.astype(np.uint64) * np.uint64(_FIRST), return_index=True)
                chosen, ids = chosen[one], ids[one]
                first, shared = _first_of_slice(chosen, ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_meeting_place(chosen, ids, first)), pa.array(ids), pa.array(first), pa.array(shared)],
                    names=["place", "id", "first", "shared"],
                )

    return post


def _compared(size: int):
    """A row per window whose anchor is in its text's list, ``at`` its place after the text's
    own offset."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for at, words, counts in word_hashes(batch.column(1)):
                starts, chosen, windows = anchors(words, counts, size)
                begin = np.concatenate([[0], np.cumsum(counts)])
                bounds = np.searchsorted(starts, begin)
                found = np.concatenate([
                    a + np.flatnonzero(np.isin(chosen[a:b], batch.column(2)[at + i].values.to_numpy().view(np.uint64)))
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]).astype(np.int64)
                text = np.searchsorted(begin, starts[found], side="right") - 1
                ids, windows = keys[at + text], windows[found]
                first, _ = _first_of_slice(windows, ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array(_meeting_place(windows, ids, first)), pa.array(ids), pa.array(first),
                    pa.array(starts[found] - begin[text] + offsets[at + text]),
                ], names=["place", "id", "first", "at"])

    return compare


def _mark(text: Column) -> Column:
    """A 31-bit hash that tells texts of one id apart."""
    return F.pmod(F.xxhash64(text), F.lit(2**31))


def _copies(texts: DataFrame) -> DataFrame:
    """The ids and marks of texts that equal the text of a smaller id."""
    hashed = texts.where(F.length("text") > 0).select("id", "mark", F.xxhash64("text").alias("h"), F.crc32(F.col("text").cast("binary")).alias("c"), F.length("text").alias("n"))
    first = hashed.groupBy("h", "c", "n").agg(F.min("id").alias("first"))
    return hashed.join(first, ["h", "c", "n"]).where("id > first").select("id", "mark").distinct()


def _repeated_ranges(texts: DataFrame, size: int) -> DataFrame:
    """Of each text, the ranges of words covered by windows that a smaller id has too."""
    met = Window.partitionBy("place")
    postings = texts.mapInArrow(_posted(size), "place long, id long, first boolean, shared boolean")
    shared = postings.withColumn("others", F.min("id").over(met) < F.max("id").over(met)).where("shared OR others")
    anchor = F.when(F.col("first"), F.col("place")).otherwise(F.col("place").bitwiseXOR(F.shiftleft("id", 20)))
    lists = shared.groupBy("id").agg(F.collect_list(anchor).alias("anchors"))
    windows = texts.join(lists, "id").select("id", "text", "anchors", F.shiftleft("mark", 32).alias("offset")).mapInArrow(
        _compared(size), "place long, id long, first boolean, at long"
    )
    repeated = windows.withColumn("least", F.min("id").over(met)).where("NOT first OR id > least").select("id", "at")
    in_order = Window.partitionBy("id").orderBy("at")
    parted = repeated.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(in_order) > size, F.lit(True)).cast("int"))
    numbered = parted.withColumn("range", F.sum("new").over(in_order))
    ranges = numbered.groupBy("id", "range").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    within = lambda at: F.col(at).bitwiseAND(F.lit(2**32 - 1)).cast("int")
    spans = ranges.select("id", F.shiftright("low", 32).alias("mark"), F.struct(within("low").alias("from"), (within("high") + size).alias("to")).alias("span"))
    return spans.groupBy("id", "mark").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``row``, with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``size`` words (64 at most) that also occurs in a
    row with a smaller ``key``. The kept words are joined by single spaces. A null text has no
    words; a row without a key keeps all its words and removes none of others'; rows with
    equal keys remove nothing from each other. Windows are equal if their 64-bit hashes are.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("mark", _mark(F.col("text")))
    copies = broadcast_if_small(_copies(texts))
    spans = broadcast_if_small(_repeated_ranges(texts.join(copies, ["id", "mark"], "left_anti").select("id", "text", "mark"), size))
    everything = F.array(F.struct(F.lit(0).alias("from"), F.lit(2**31 - 1).alias("to")))
    found = (
        docs.select(F.struct("*").alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"), _mark(F.col(text)).alias("mark"))
        .join(copies.withColumn("copy", F.lit(True)), ["id", "mark"], "left")
        .join(spans, ["id", "mark"], "left")
        .select("row", "copy", "spans", F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>")).alias("words"))
    )
    spans = F.when(F.col("copy") & (F.size("words") >= size), everything).otherwise(F.array_sort("spans"))
    # What stands before, between and after the spans, which are in order and apart.
    n = F.size("words")
    ends = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: F.least(s["to"], n)))
    starts = F.concat(F.transform("spans", lambda s: F.least(s["from"], n)), F.array(n))
    between = F.zip_with(ends, starts, lambda end, start: F.slice("words", end + 1, F.greatest(start - end, F.lit(0))))
    kept = F.when(F.col("spans").isNull(), F.col("words")).otherwise(F.flatten(between))
    return found.withColumn("spans", spans).withColumn("kept", kept).select(
        "row", F.size("words").cast("long").alias("n_words"),
        (F.size("words") - F.size("kept")).cast("long").alias("n_removed"), F.array_join("kept", " ").alias("kept_text"),
    )
