"""Mixing the sources of a corpus to target weights.

Sizes are in words. The documents of a source fall into random blocks: ``BLOCKS`` of them, or
as many more as its size exceeds its target, so that a block is always small against the
target. A source with a target of 2.3 times its size takes all its blocks twice and random
blocks for the rest. A splitting tree then deals the drawn blocks out to the output shards: each node gives
half of its draws, chosen at random without replacement, to either side. The number of
blocks that a side gets from each source thus follows the multivariate hypergeometric
distribution, every shard ends with equally many draws, and no draw occurs twice.

Only sizes and the plan are shuffled; documents find their own entry in it. The plan has at
most ``BLOCKS`` rows for each time that a source's target fits into its size, which adds up to
a few hundred rows per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.joins import broadcast_if_small
from logweave.llm.words import word_count
from logweave.session import materialize

BLOCKS = 256
_FITTING_PASSES = 4


def place_of(key: Column, seed: int) -> Column:
    """A random number by which a document falls into one of any number of blocks."""
    return F.xxhash64(F.lit(seed), key.cast("string"))


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes by weight. No target exceeds ``most`` times its source's size; what is cut off
    is shared among the others in the same way. With the sources in the order in which they
    reach that limit, the final share per unit of weight is the largest of the shares found by
    removing the first 0, 1, 2, ... of them. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limited = sources.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)]).withColumn(
        "limit", F.col("source_size") * F.lit(float(most))
    )
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = lambda value, whole: F.sum(whole).over(everything) - F.coalesce(F.sum(value).over(earlier), F.lit(0.0))
    share = left("limit", "source_size") / left("weight", "weight")
    return limited.withColumn("share", share).select(
        "source", "source_size",
        F.least("limit", F.max("share").over(everything) * F.col("weight")).alias("target"),
    )


def _in_blocks(rows: DataFrame, cuts: DataFrame, source: str, place: str) -> DataFrame:
    """Add ``block``, given how many blocks each source has."""
    cuts = broadcast_if_small(cuts.select(F.col("source").alias("cut_source"), "n_blocks"))
    cut = rows.join(cuts, F.col(source).eqNullSafe(F.col("cut_source")))
    return cut.withColumn("block", F.pmod(place, "n_blocks")).drop("cut_source", "n_blocks")


def _draws(blocks: DataFrame, targets: DataFrame, most: float, seed: int) -> DataFrame:
    """How often each block is drawn: whole passes, then blocks in random order that fit
    into the rest of the target, then one more if that comes nearer."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1)
    plan = (
        blocks.join(targets, F.col("block_source").eqNullSafe(F.col("source")))
        .withColumn("passes", F.least(whole, F.lit(int(most))))
        .withColumn("gap", F.when(F.col("passes") < int(most), F.col("target") - F.col("passes") * F.col("source_size")).otherwise(0.0))
        .withColumn("more", F.lit(False))
        .withColumn("order", F.xxhash64(F.lit(seed + 1), "source", "block"))
    )
    of_source = Window.partitionBy("source")
    running = of_source.orderBy("order", "block").rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(_FITTING_PASSES):
        fits = ~F.col("more") & (F.col("words") <= F.col("gap"))
        plan = plan.withColumn("upto", F.sum(F.when(fits, F.col("words")).otherwise(0)).over(running))
        plan = plan.withColumn("new", fits & (F.col("upto") <= F.col("gap")))
        plan = plan.withColumn("gap", F.col("gap") - F.sum(F.when(F.col("new"), F.col("words")).otherwise(0)).over(of_source))
        plan = plan.withColumn("more", F.col("more") | F.col("new"))
    last = F.min(F.when(~F.col("more") & (F.col("words") > 0), F.struct("words", "block"))).over(of_source)
    nearer = (last["block"] == F.col("block")) & (last["words"] < 2 * F.col("gap"))
    return plan.withColumn("times", F.col("passes") + (F.col("more") | F.coalesce(nearer, F.lit(False))).cast("int"))


def mixing_plan(
    sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3, levels: int = 4, seed: int = 0
) -> DataFrame:
    """Which blocks go to which output shards.

    ``sized`` has ``source``, ``place`` (see :func:`place_of`) and ``size``; it is read twice.
    Returns, per ``source`` and ``block``, the source's number of blocks ``n_blocks``, its
    ``source_size`` and ``target``, and ``shards``: the
    output shard (of ``2 ** levels``) of each time that the block is drawn. An empty input
    gives an empty plan. A source of empty documents only is drawn once.
    """
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    excess = F.when(F.col("target") > 0, F.greatest(F.lit(1.0), F.col("source_size") / F.col("target"))).otherwise(1.0)
    targets = materialize(source_targets(sources, weights, most).withColumn("n_blocks", F.ceil(BLOCKS * excess).cast("long")))
    blocks = _in_blocks(sized.withColumnRenamed("source", "block_source"), targets, "block_source", "place")
    blocks = blocks.groupBy("block_source", "block").agg(F.sum("size").alias("words"))
    drawn = materialize(
        _draws(blocks, targets, most, seed).select("source", "n_blocks", "block", "source_size", "target", "times")
    )
    tree = drawn.where("times > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("draw"))
    tree = tree.withColumn("node", F.lit(0))
    for level in range(levels):
        chance = F.xxhash64(F.lit(seed + 2), F.lit(level), "source", "block", "draw")
        rank = F.row_number().over(Window.partitionBy("node").orderBy(chance, "source", "block", "draw"))
        half = F.count("*").over(Window.partitionBy("node")) / 2
        tree = tree.withColumn("node", 2 * F.col("node") + (rank > half).cast("int"))
    dealt = tree.groupBy(F.col("source").alias("s"), F.col("block").alias("b")).agg(F.sort_array(F.collect_list("node")).alias("shards"))
    return drawn.join(dealt, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left").select(
        "source", "n_blocks", "block", "source_size", "target", F.coalesce("shards", F.array().cast("array<int>")).alias("shards")
    )


def with_plan(df: DataFrame, plan: DataFrame, source: str, place: Column) -> DataFrame:
    """Each row of ``df`` as ``row``, with the ``plan`` entry of its source and block."""
    plan = broadcast_if_small(plan)
    rows = df.select(F.struct("*").alias("row"), F.col(source).alias("of"), place.alias("place"))
    rows = _in_blocks(rows, plan.select("source", "n_blocks").distinct(), "of", "place").withColumnRenamed("block", "in")
    return rows.join(plan, F.col("of").eqNullSafe(F.col("source")) & (F.col("in") == F.col("block")))


def mix_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (1, 2, 3), most: float = 3, seed: int = 0,
) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks, with the
    columns of ``docs``, in random order within the parts of each output shard.

    Documents without words count nothing; they are taken as often as their block. Rows with
    equal keys share a block. Reruns with the same ``seed`` choose the same documents.
    """
    place = place_of(F.col(key), seed)
    sized = materialize(docs.select(F.col(source).alias("source"), place.alias("place"), word_count(F.col(text)).alias("size")))
    drawn = with_plan(docs, mixing_plan(sized, weights, most, seed=seed), source, place).select("row", F.posexplode("shards").alias("draw", "shard"))
    chance = F.xxhash64(F.lit(seed + 3), F.col("row")[key].cast("string"), "draw")
    dealt = drawn.withColumn("chance", chance).repartition("shard", F.pmod("chance", F.lit(1024)))
    return dealt.sortWithinPartitions("shard", "chance").select("row.*")
