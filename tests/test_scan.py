"""Blocked scans equal a sequential walk, whatever the block size."""

import random

import pytest

from logweave.functions.scan import consecutive_pairs, prefix_scan, with_block
from pyspark.sql import functions as F


def _series(n_groups=3, n=200, seed=1):
    rnd = random.Random(seed)
    rows = []
    for g in range(n_groups):
        seqs = sorted(rnd.sample(range(n * 5), n))
        for s in seqs:
            rows.append((None if g == 2 else f"g{g}", s, rnd.randint(-50, 50)))
    return rows


@pytest.mark.parametrize("span", [1, 7, 64, 10_000])
def test_prefix_max_and_sum(spark, span):
    rows = _series()
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    out = prefix_scan(with_block(df, "seq", span), ["g"], ["seq"], F.col("v"), "m", op="max")
    out = prefix_scan(out, ["g"], ["seq"], F.col("v"), "s", op="sum")
    got = {(r.g, r.seq): (r.m, r.s) for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        hi, total = None, 0
        for _, s, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            hi = v if hi is None else max(hi, v)
            total += v
            want[(g, s)] = (hi, total)
    assert got == want


@pytest.mark.parametrize("span", [1, 13, 10_000])
def test_consecutive_pairs(spark, span):
    rows = _series(seed=2)
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    pairs = consecutive_pairs(with_block(df, "seq", span), ["g"], ["seq"], ["seq", "v"])
    got = sorted((r.g or "", r.prev_seq, r.next_seq) for r in pairs.collect())
    want = []
    for g in {r[0] for r in rows}:
        s = sorted(r[1] for r in rows if r[0] == g)
        want += [(g or "", a, b) for a, b in zip(s, s[1:])]
    assert got == sorted(want)
