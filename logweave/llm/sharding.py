"""Weighted rendezvous sharding: every record scores each shard by a hash of its key and the
shard, and goes to the best. One more shard draws records only into itself, one less sheds
only its own; all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a record: an int from 0 to ``len(weights) - 1``.

    Shard ``i`` receives a share of keys in proportion to ``weights[i]``; a weight of 0 or
    less receives none. The key's text and the weights alone decide, so repeated keys meet in
    one shard and any key type works. Null keys share one shard.
    """
    def cost(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard"))

    costs = [cost(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.least(*costs) if len(costs) > 1 else costs[0])["shard"]


def number_rows(df: DataFrame, group: str, order: Sequence[str], out: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the column ``out``.

    The rows are written once to the checkpoint folder, which fixes their parts. Each part
    numbers its own rows in ``order``; the counts of earlier parts are added. So one group, or
    one repeated row, may hold most of the table. Pass only the columns to keep. An existing
    column named like ``out`` is replaced.
    """
    kept = [c for c in df.columns if c != out]
    placed = materialize(df.select(F.struct(*kept).alias("row"))).select("row", F.spark_partition_id().alias("part"))
    of = F.col("row")[group]
    before = Window.partitionBy("grp").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(F.struct(of).alias("grp"), "part").count()
        .select("grp", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("grp", "part").orderBy(*[F.col("row")[c] for c in order])
    numbered = placed.select("row", "part", F.struct(of).alias("grp")).withColumn("rank", F.row_number().over(within))
    return numbered.join(offsets, ["grp", "part"]).select("row.*", (F.col("offset") + F.col("rank") - 1).alias(out))
