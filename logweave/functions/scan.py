"""Ordered scans over long series that stay parallel when one series is huge.

Many fleet queries walk a series in order: running maxima, running counts, consecutive
pairs. A plain window partitioned by the series puts a whole recording into one task, and
one recording may hold a large share of all rows. Here a series is cut into *blocks* of
its leading order key (``floor(key / span)``). Each block is scanned by its own window;
a small table of per-block totals is scanned once more to carry values across block
borders, and joined back on ``(series, block)``, which the block windows already
partition by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def with_block(df: DataFrame, key: str, span: int) -> DataFrame:
    """Add the block number of each row: ``floor(key / span)``."""
    return df.withColumn(BLOCK, F.expr(f"(`{key}` - pmod(`{key}`, {int(span)}L)) div {int(span)}L"))


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "max":
        return F.when(b.isNull(), a).when(a.isNull(), b).otherwise(F.greatest(a, b))
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def _agg(op: str, c: Column) -> Column:
    return F.max(c) if op == "max" else F.sum(c)


def prefix_scan(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    op: str = "max",
) -> DataFrame:
    """Add ``out``: the running ``op`` (``max`` or ``sum``) of ``value`` up to each row.

    ``df`` must carry the block column (see :func:`with_block`) derived from ``order[0]``.
    """
    # The series key as one struct: a null field still matches itself, so the block
    # windows, the block totals and the join back all use the same plain key and share
    # one partitioning of the input.
    key = "_scan_key"
    inner = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = (
        df.withColumn(key, F.struct(*[F.col(c) for c in group]))
        .withColumn("_scan_v", value)
        .withColumn("_scan_local", _agg(op, F.col("_scan_v")).over(inner))
    )
    # Totals come from the windowed rows, which are already clustered by (series, block).
    totals = staged.groupBy(key, BLOCK).agg(_agg(op, F.col("_scan_v")).alias("_scan_tot"))
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, BLOCK, _agg(op, F.col("_scan_tot")).over(before).alias("_scan_carry"))
    joined = staged.join(carry, on=[key, BLOCK], how="left")
    return joined.withColumn(out, _combine(op, F.col("_scan_local"), F.col("_scan_carry"))).drop(
        key, "_scan_v", "_scan_local", "_scan_carry"
    )


def consecutive_pairs(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Every pair of consecutive rows of each series, in ``order``.

    Returns ``group`` columns plus ``prev_<c>`` and ``next_<c>`` for each ``c`` in
    ``carry``. ``df`` must carry the block column derived from ``order[0]``.
    """
    g = list(group)
    cols = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*[F.col(c) for c in cols])
    inner = Window.partitionBy(*g, BLOCK).orderBy(*order)
    lagged = df.select(*g, BLOCK, *cols).withColumn("_prev", F.lag(row).over(inner))
    within = lagged.where(F.col("_prev").isNotNull()).select(*g, F.col("_prev").alias("_p"), row.alias("_n"))
    # Block ends come from the same windowed rows, so the input is shuffled once.
    ends = lagged.groupBy(*g, BLOCK).agg(
        F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_first"),
        F.max_by(row, F.struct(*[F.col(c) for c in order])).alias("_last"),
    )
    blocks = Window.partitionBy(*g).orderBy(BLOCK)
    across = (
        ends.withColumn("_p", F.lag("_last").over(blocks))
        .where(F.col("_p").isNotNull())
        .select(*g, "_p", F.col("_first").alias("_n"))
    )
    pairs = within.unionByName(across)
    return pairs.select(
        *g,
        *[F.col(f"_p.{c}").alias(f"prev_{c}") for c in carry],
        *[F.col(f"_n.{c}").alias(f"next_{c}") for c in carry],
    )
