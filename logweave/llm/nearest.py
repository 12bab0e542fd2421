"""Exact nearest vectors by inner product with vector-approximation files.

Every vector is kept twice: as one byte per component, the number of its cell between the
least and the greatest value in its block, and exactly. The cells alone bound the product
with a query from both sides. Only vectors whose upper bound reaches the k-th best lower bound
are read exactly, the most promising first, until no bound left exceeds the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize, ship_package

BLOCK_ROWS = 4096
QUERY_ROWS = 512
GROUPS_PER_CORE = 4
_CELLS = 256


def _blocks(rows_per_block: int):
    """Pack vectors of equal length into blocks."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int) -> pa.RecordBatch:
            rows = waiting.pop(size)
            ids, exact = np.array([i for i, _ in rows], dtype=np.int64), np.array([v for _, v in rows], dtype=np.int64).reshape(len(rows), size)
            low, high = exact.min(axis=0, initial=2**62), exact.max(axis=0, initial=-(2**62))
            width = np.maximum(high - low, 1) / (_CELLS - 1)
            cells = np.rint((exact - low) / width).astype(np.uint8)
            return pa.RecordBatch.from_pydict({
                "size": [size], "ids": [ids.tobytes()], "cells": [cells.tobytes()], "low": [low.tobytes()],
                "width": [width.tobytes()], "exact": [exact.tobytes()],
            })

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                v = v.values.to_numpy()
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == rows_per_block:
                    yield block(len(v))
        for size in list(waiting):
            yield block(size)

    return build


_BLOCK = "size long, ids binary, cells binary, low binary, width binary, exact binary"


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors of a block for each query: query index, vector id and score."""
    ids = np.frombuffer(block["ids"], dtype=np.int64)
    shape = (len(ids), block["size"])
    low, width = np.frombuffer(block["low"], dtype=np.int64), np.frombuffer(block["width"])
    near = np.frombuffer(block["cells"], dtype=np.uint8).reshape(shape) * width + low
    product = queries.astype(float) @ near.T
    # Rounding to a cell moves a component by half its width at most.
    slack = np.abs(queries) @ (width * 0.5) + 1e-9 * (np.abs(queries) @ np.abs(near).max(axis=0, initial=0)) + 1e-6
    product[query_ids[:, None] == ids[None, :]] = -np.inf
    kth = np.partition(product, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
    query, vector = np.nonzero((product >= (kth - 2 * slack)[:, None]) & (product > -np.inf))
    order = np.lexsort((-product[query, vector], query))
    query, vector = query[order], vector[order]
    upper = product[query, vector] + slack[query]
    exact = np.frombuffer(block["exact"], dtype=np.int64).reshape(shape)
    score = np.full(len(query), np.iinfo(np.int64).min)
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    certain = np.full(len(queries), -np.inf)
    for part in (rank < k, rank >= k):
        read = np.flatnonzero(part & (upper >= certain[query]))
        score[read] = np.einsum("ij,ij->i", queries[query[read]], exact[vector[read]])
        last = read[rank[read] == k - 1]
        certain[query[last]] = np.minimum.reduceat(score[read], np.searchsorted(query[read], query[last])) if len(last) else []
    read = np.flatnonzero(score > np.iinfo(np.int64).min)
    order = read[np.lexsort((ids[vector[read]], -score[read], query[read]))]
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[rank < k]
    return query[order], ids[vector[order]], score[order]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                query_ids = np.frombuffer(row["query_ids"], dtype=np.int64)
                queries = np.frombuffer(row["queries"], dtype=np.int64).reshape(len(query_ids), row["size"])
                query, vector, score = best_in_block(queries, query_ids, row, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[query]), pa.array(vector), pa.array(score)], names=["query_id", "vec_id", "score"]
                )

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, ties to smaller ids.

    Both tables have ``id`` and ``vector``, an array of whole numbers whose products fit 64
    bits. A vector with the id of the query is left out; only vectors of equal length are
    compared; null vectors take no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``. Every block of queries meets every block of vectors, each pair as a row of its
    own, and passes on ``k`` rows a query. The blocks of vectors are dealt into a few groups per
    core and the queries are copied once for each group, so the copies grow with the queries only.
    """
    ship_package(vectors.sparkSession)
    packed = lambda df, rows: df.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL").mapInArrow(_blocks(rows), _BLOCK)
    blocks = materialize(packed(vectors, BLOCK_ROWS))
    groups = max(1, min(blocks.count(), GROUPS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism))
    numbered = blocks.withColumn("grp", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    parts = max(1, -(-queries.count() // QUERY_ROWS))
    asked = packed(queries.repartition(parts), QUERY_ROWS).select(
        "size", F.col("ids").alias("query_ids"), F.col("exact").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("grp")
    )
    # Spark judges the copied queries by the size of one copy, and would send all copies to the driver to broadcast them.
    found = numbered.join(asked.hint("merge"), ["grp", "size"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
