"""Near-duplicate documents by MinHash signatures and an inverted join.

A document's set holds its distinct five-word shingles. Each of the ``COORDINATES`` values of
its signature agrees with that of another document with a probability equal to the Jaccard
similarity of the two sets. Documents are posted under their values. Two documents that agree
in at least ``matches`` values share one of the rarest ``COORDINATES - matches + 1`` of
either, so the longest lists are skipped; they are only looked at when agreements are counted.
Pairs with enough agreements are confirmed on the full sets.

Copies never become pairs: equal sets are one class, and lists first link each document only
to its most similar list head. Further pairs are tried only between documents that are not
yet connected, so a large group costs about as many links as it has members. Of those with
one head, only documents that depart from it in the same places can be similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.joins import broadcast_if_small, connected_components, joined_components, written
from logweave.llm.words import mix, word_hashes
from logweave.session import materialize, ship_package

SHINGLE_WORDS = 5
COORDINATES = 48
#: How often a pair at exactly the limit may agree in too few values to be found.
MISSED = 5e-5

_WEIGHTS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SCALES = mix(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(301, 301 + COORDINATES, dtype=np.uint64))


def least_matches(percent: int) -> int:
    """In how many values a pair with a similarity of ``percent`` agrees, but for a share of
    ``MISSED`` of such pairs."""
    p, missed = percent / 100, 0.0
    for k in range(COORDINATES):
        missed += comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k)
        if missed > MISSED:
            return max(k, 1)
    return COORDINATES


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text, A-Z counted as a-z. A text of fewer
    than five words has one shingle of all its words; one without words has none."""
    for _, words, counts in word_hashes(texts, fold_case=True):
        windows = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
        for k, weight in enumerate(_WEIGHTS):
            windows += words[k: k + len(windows)] * weight
        windows = mix(windows)
        at = 0
        for n in counts.tolist():
            if n >= SHINGLE_WORDS:
                yield np.unique(windows[at: at + n - SHINGLE_WORDS + 1])
            else:
                yield mix((words[at: at + n] * _WEIGHTS[:n]).sum(keepdims=True) + np.uint64(n)) if n else words[:0]
            at += n


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text: the size of its set, a 128-bit sum that only equal sets share, and the
    signature."""
    for batch in batches:
        rows = []
        for shingles in shingle_sets(batch.column(1)):
            sums = [int(mix(shingles + _SHIFTS[i]).sum().astype(np.int64)) for i in (0, 1)]
            least = np.full(COORDINATES, np.iinfo(np.uint64).max)
            for at in range(0, len(shingles), 4096):
                part = shingles[at: at + 4096, None] * _SCALES + _SHIFTS
                least = np.minimum(least, part.min(axis=0))
            rows.append((len(shingles), *sums, least.view(np.int64)))
        n, high, low, signature = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
            pa.array(list(signature), pa.list_(pa.int64())),
        ], names=["id", "n_shingles", "high", "low", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in zip(batch.column(0), batch.column(1)):
            shingles = np.frombuffer(shingles.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), i.as_py())), pa.array(shingles)], names=["id", "shingle"])


def _departures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a document and its head has, and the sizes of both sets."""
    for batch in batches:
        rows = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.int64) for v in (x, y))
            rows.append((len(x), len(y), np.setxor1d(x, y, assume_unique=True)))
        n, n_head, away = zip(*rows) if rows else ((),) * 3
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(n_head, pa.int64()), pa.array(list(away), pa.list_(pa.int64())),
        ], names=["id", "head", "n", "n_head", "away"])


def _similar(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more,
    directly or through others.

    Returns, per row of ``docs``, its ``key``, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest key of its group) and ``kept`` (whether that is its own).
    Texts without words are linked with nothing. Rows with equal keys count as one document;
    a row without a key is kept and linked with nothing.
    """
    ship_package(docs.sparkSession)
    matches = least_matches(percent)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(texts.mapInArrow(_signed, "id long, n_shingles long, high long, low long, signature array<long>"))

    classes = signed.where("n_shingles > 0").groupBy("high", "low").agg(F.min("id").alias("head"))
    heads = signed.join(classes.where("head IS NOT NULL"), ["high", "low"]).where("id = head").select("id", "signature").distinct()
    posted = materialize(_postings(heads, matches))
    involved = broadcast_if_small(posted.select("id").distinct())
    sets = materialize(texts.join(involved, "id", "left_semi").mapInArrow(_with_sets, "id long, shingles binary"))
    signatures = heads.join(involved, "id", "left_semi")

    def agreements(pairs: DataFrame, most: bool = False) -> DataFrame:
        agree = F.size(F.array_intersect("signature_a", "signature_b"))
        return _with_columns_of(pairs, signatures, "signature", most).select("a", "b", agree.alias("agree"))

    def enough(counted: DataFrame) -> DataFrame:
        return counted.where(F.col("agree") >= matches).select("a", "b")

    def confirmed(pairs: DataFrame, most: bool = False) -> DataFrame:
        return written(_with_columns_of(pairs, sets, "shingles", most).mapInArrow(_similar(percent), "a long, b long"))[0]

    to_head = posted.where("id <> list_head").select(F.col("id").alias("a"), F.col("list_head").alias("b")).distinct()
    counted, _ = written(agreements(to_head, most=True))
    nearest = counted.groupBy("a").agg(F.max(F.struct("agree", "b")).alias("best")).select("a", "best.b", "best.agree")
    labels = connected_components(confirmed(enough(nearest), most=True))
    # Every further step looks only at what is still apart, and is left out if nothing is.
    rest, n = written(_apart(enough(counted), labels))
    if n:
        labels = joined_components(labels, confirmed(rest))
    chosen, _ = written(_common_heads(counted))
    pairs = _pairs_of_one_head(chosen, labels, sets, percent)
    if pairs is not None:
        labels = joined_components(labels, confirmed(written(enough(agreements(written(pairs)[0])))[0]))
    pairs = _pairs_apart(posted, chosen, labels, sets, signatures, percent, matches)
    if pairs is not None:
        labels = joined_components(labels, confirmed(written(pairs)[0]))

    found = signed.join(classes, ["high", "low"], "left").join(labels.withColumnRenamed("id", "head"), "head", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "head")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(key), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def _postings(heads: DataFrame, matches: int) -> DataFrame:
    """Documents under their rarest shared signature values, with the ``list_head`` of each.

    A value that no other document has is the rarest of all; it uses up one place of the
    prefix and needs no list. The head of a list is its most central document, the one whose
    values have the longest lists: of a text and its edited copies, that is the text itself,
    to which all copies are closest.
    """
    postings = heads.select("id", F.explode("signature").alias("value"))
    lists = postings.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    of_document = Window.partitionBy("id")
    shared = postings.join(lists, "value").select(
        "id", "value",
        F.row_number().over(of_document.orderBy("length", "value")).alias("rank"),
        F.count("*").over(of_document).alias("shared"),
        F.sum("length").over(of_document).alias("central"),
    )
    posted = materialize(shared.where(F.col("rank") <= F.col("shared") - matches + 1).select("id", "value", "central"))
    list_heads = posted.groupBy("value").agg(F.max_by("id", F.struct("central", "id")).alias("list_head"))
    return posted.join(list_heads, "value").select("id", "value", "list_head")


def _with_columns_of(pairs: DataFrame, records: DataFrame, column: str, most: bool = False) -> DataFrame:
    """``column`` of both records of every pair. Unless ``most`` records are in pairs, the others
    are left where they are."""
    if not most:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        records = records.join(broadcast_if_small(ends), "id", "left_semi")
    for side in ("a", "b"):
        pairs = pairs.join(records.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _label(labels: DataFrame, side: str) -> DataFrame:
    return labels.select(F.col("id").alias(side), F.col("component").alias(f"label_{side}"))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs that are not yet connected."""
    labelled = pairs.join(_label(labels, "a"), "a", "left").join(_label(labels, "b"), "b", "left")
    return labelled.where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select(pairs.columns)


def _sizes(sets: DataFrame) -> DataFrame:
    """Of each set, its size and how many of its shingles any other set has."""
    owners = sets.mapInArrow(_single_shingles, "id long, shingle long").groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    alone = owners.where("id = last").groupBy("id").agg(F.count("*").alias("alone"))
    sizes = sets.select("id", (F.octet_length("shingles") / 8).cast("long").alias("n"))
    return sizes.join(alone, "id", "left").select("id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"))


def _common_heads(counted: DataFrame) -> DataFrame:
    """Of the heads that agree with a document in half of all values or more, the one with
    most documents, so that a group of copies has one head; else the nearest."""
    near = F.col("agree") >= COORDINATES // 2
    followers = counted.where(near).groupBy("b").agg(F.count("*").alias("followers"))
    order = F.struct(F.when(near, F.col("followers")).alias("followers"), "agree", "b")
    return counted.join(followers, "b", "left").groupBy("a").agg(F.max_by("b", order).alias("b"))


def _pairs_of_one_head(heads: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Pairs of documents with the same of the chosen ``heads`` that are not yet connected and may be
    similar; None if all documents are connected with their heads.

    Let ``away`` be the shingles that only one of a document and its head has. Two documents
    differ in ``away_a + away_b - 2 * both`` shingles, where ``both`` are in either ``away``.
    Similar ones differ in at most ``slack`` times the sum of their sizes, and of two that are
    not connected, one (here a) differs from the head in more than that. So ``both`` exceeds
    ``(away_b + slack * (n_head - n_b)) / 2``, and one of the rarest of b's is in a's.
    """
    slack = (100 - percent) / (100 + percent)
    labelled = heads.join(_label(labels, "a"), "a", "left").join(_label(labels, "b"), "b", "left").select(
        "a", "b", F.coalesce("label_a", "a").alias("label"), (F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).alias("far")
    )
    split = labelled.where("far").select("b").distinct()
    members, n = written(labelled.join(split, "b", "left_semi"))
    if not n:
        return None
    away = materialize(_with_columns_of(members.select("a", "b"), sets, "shingles").mapInArrow(
        _departures, "id long, head long, n long, n_head long, away array<long>"
    ))
    single = away.select("id", "head", F.explode("away").alias("shingle"))
    lists = single.groupBy("head", "shingle").agg(F.count("*").alias("length")).where("length > 1")
    of_document = Window.partitionBy("id")
    shared = single.join(lists, ["head", "shingle"]).select(
        "id", "head", "shingle",
        F.row_number().over(of_document.orderBy("length", "shingle")).alias("rank"),
        F.count("*").over(of_document).alias("shared"),
    )
    sizes = away.select("id", "n", "n_head", F.size("away").alias("away")).join(members.select(F.col("a").alias("id"), "label", "far"), "id")
    rows = materialize(shared.join(sizes, "id"))
    least = F.floor((F.col("away") + slack * (F.col("n_head") - F.col("n"))) / 2 - 1e-6)
    rare = rows.where(F.col("rank") <= F.col("shared") - least)
    a, b = rows.where("far").alias("a"), rare.alias("b")
    both = (F.col("a.away") + F.col("b.away") - slack * (F.col("a.n") + F.col("b.n"))) / 2 - 1e-6
    same = (F.col("a.head") == F.col("b.head")) & (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
    # At the rarest shingle that both have, all others that they share are still to come.
    to_come = F.least(F.col("a.shared") - F.col("a.rank"), F.col("b.shared") - F.col("b.rank"))
    pairs = a.join(b, same & (to_come + 1 >= both))
    return pairs.select(F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct()


def _pairs_apart(
    posted: DataFrame, heads: DataFrame, labels: DataFrame, sets: DataFrame, signatures: DataFrame, percent: int, matches: int,
) -> DataFrame | None:
    """All pairs of documents that share a list but not their chosen head, are not yet
    connected, and have enough shingles in common with any others to reach the similarity; None
    if every list holds connected documents only."""
    def mixed(rows: DataFrame) -> DataFrame:
        lists = rows.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        return rows.join(lists.select("value"), "value", "left_semi")

    head = heads.select(F.col("a").alias("id"), F.col("b").alias("head"))
    labelled = posted.join(_label(labels, "id"), "id", "left").select("id", "value", F.coalesce("label_id", "id").alias("label"))
    labelled, n = written(mixed(labelled))
    if not n:
        return None
    reaching = labelled.join(head, "id", "left").join(_sizes(sets), "id").where(100 * F.col("common") >= percent * F.col("n"))
    rows = mixed(reaching.select("id", "value", "n", "common", F.coalesce("head", "id").alias("head"), "label"))
    lists = rows.groupBy("id").agg(F.collect_list("value").alias("lists"))
    rows = materialize(rows.join(lists, "id").join(signatures, "id"))
    other = rows.select("value", *[F.col(c).alias(f"{c}_b") for c in rows.columns if c != "value"])
    reachable = (100 + percent) * F.least("common", "common_b") >= percent * (F.col("n") + F.col("n_b"))
    agree = F.size(F.array_intersect("signature", "signature_b")) >= matches
    # Of all lists that two documents share, one yields the pair.
    once = F.col("value") == F.array_min(F.array_intersect("lists", "lists_b"))
    pairs = rows.join(other.withColumnRenamed("value", "value_b"), (F.col("value") == F.col("value_b")) & (F.col("label") < F.col("label_b")) & (F.col("head") != F.col("head_b")) & reachable & agree & once)
    return pairs.select(F.col("id").alias("a"), F.col("id_b").alias("b"))
