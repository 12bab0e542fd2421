"""The prefix trie of conversations: which ones share their first turns, and how many tokens
a cache of shared prefixes saves.

The trie is built by halves. All sequences are cut at half of the greatest length, and every
distinct first half is named by the smallest conversation that has it. The first halves make
the upper trie; the second halves under one name make a lower forest. All of them are cut again
in the same way, at once, until a piece is one turn long, so a trie of depth d takes about
log2(d) rounds. Every depth is the end of one cut, so all prefixes end up with a name.

A node's smallest conversation is also the smallest of some nodes right below it. Such a branch
is summed once, and its total is grafted onto every node above it.

Turns are rows throughout, so neither a long conversation nor a common prefix has to fit a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.scan import BLOCK, prefix_scan, with_block
from logweave.llm.sharding import number_rows
from logweave.session import materialize, ship_package

#: Depths, or conversation ids, that one task looks at together.
_SPAN = 1 << 14

_NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation in order: ``conv_id``, ``position`` from 0, ``name`` (a
    digest of role and text) and ``size`` (UTF-8 bytes of the text).

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes first;
    equal turns are ordered by role and text, and repeated rows are turns of their own. A null
    role or text is empty; rows without a ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    named = ordered.select(
        "conv_id", F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias("name"),
        F.octet_length("text").cast("long").alias("size"), F.monotonically_increasing_id().alias("place"),
    )
    return number_rows(named, "conv_id", ["place"], "position").select("conv_id", F.col("position").cast("long").alias("position"), "name", "size")


@dataclass
class PrefixTrie:
    """``nodes`` has a row per distinct prefix; ``paths`` tells which node every conversation
    passes at each depth, as ``conv_id, depth, node``; ``lengths`` has each one's turns."""

    nodes: DataFrame
    paths: DataFrame
    lengths: DataFrame

    def ends(self) -> DataFrame:
        """SHA-256 of the ids of the conversations that end at a node, ascending and joined by
        commas: ``conv_id, depth, ends_sha256``, for nodes where any ends.

        Ids are joined in blocks by all tasks; one pass over the blocks of a node hashes them.
        """
        ship_package(self.paths.sparkSession)
        last = self.paths.join(self.lengths, ["conv_id"]).where("depth = length").select("node", "depth", "conv_id")
        ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
        blocks = with_block(last, "conv_id", _SPAN).groupBy("node", "depth", BLOCK).agg(F.array_join(ids, ",").alias("ids"))
        ordered = blocks.repartition("node", "depth").sortWithinPartitions("node", "depth", BLOCK).select("node", "depth", "ids")
        return ordered.mapInArrow(_hashed, "conv_id long, depth long, ends_sha256 string")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 over all neighbouring rows of one node."""
    def batch_of(rows: list) -> pa.RecordBatch:
        node, depth, digest = zip(*rows) if rows else ((),) * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(node, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())], names=["conv_id", "depth", "ends_sha256"]
        )

    at, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if key == at:
                digest.update(b"," + ids.encode())
            else:
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest = key, hashlib.sha256(ids.encode())
        yield batch_of(done)
    if at:
        yield batch_of([(*at, digest.hexdigest())])


def _blocks(turns: DataFrame, height: int) -> list[DataFrame]:
    """Names of all full runs of 1, 2, 4, ... turns, as ``conv_id, block, name``."""
    levels = [turns.select("conv_id", F.col("position").alias("block"), "name")]
    while 2 ** len(levels) <= height:
        half = lambda odd: F.max(F.when(F.col("block") % 2 == odd, F.col("name")))
        pairs = levels[-1].groupBy("conv_id", F.expr("block div 2").alias("pair")).agg(half(0).alias("first"), half(1).alias("second"))
        levels.append(materialize(
            pairs.where("second IS NOT NULL").select("conv_id", F.col("pair").alias("block"), F.md5(F.concat("first", "second")).alias("name"))
        ))
    return levels


def _paths(turns: DataFrame, lengths: DataFrame, root: int, height: int) -> DataFrame:
    """The smallest conversation with the same first ``depth`` turns, for every conversation
    and depth. Each round cuts all pieces of the trie in half."""
    paths = lengths.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("node"))
    levels = _blocks(turns, height)
    for level in reversed(range(len(levels))):
        span = 2**level
        upper = levels[level].where("block % 2 = 0").select("conv_id", (F.col("block") * span).alias("depth"), "name")
        halves = paths.where(F.col("depth") % (2 * span) == 0).join(upper, ["conv_id", "depth"])
        names = halves.groupBy("depth", "node", "name").agg(F.min("conv_id").alias("smallest"))
        cut = halves.join(names, ["depth", "node", "name"])
        paths = paths.union(materialize(cut.select("conv_id", (F.col("depth") + span).alias("depth"), F.col("smallest").alias("node"))))
    return paths


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie of ``turns`` (see :func:`numbered_turns`).

    ``conversations`` may list further ``conv_id`` values, those without any turn. They belong
    to the root, the empty prefix at depth 0, like all others. Every node is known by its depth
    and its smallest conversation:

    * ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root)
    * ``n_convs``: conversations that start with the prefix; ``n_children``: longer by one turn
    * ``n_leaves``: nodes without children below it, or itself
    * ``saved_tokens``: the sizes of last turns that need not be processed again, in all of its
      subtree: each counts once less than it has conversations

    Without any conversation there are no nodes.
    """
    turns = materialize(turns.select("conv_id", "position", "name", "size"))
    counted = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    if conversations is not None:
        counted = counted.union(conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("long"))).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = materialize(counted)
    root, height = lengths.agg(F.min("conv_id"), F.max("length")).first()
    paths = _paths(turns, lengths, root, height or 0)
    if root is None:
        return PrefixTrie(turns.sparkSession.createDataFrame([], _NODE), paths, lengths)

    parents = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent_conv_id"))
    sizes = turns.select("conv_id", (F.col("position") + 1).alias("depth"), "size")
    prefixes = paths.groupBy(F.col("node").alias("conv_id"), "depth").agg(F.count("*").alias("n_convs"))
    # A node's smallest conversation has the last turn and the parent of the node.
    nodes = materialize(prefixes.join(parents, ["conv_id", "depth"], "left").join(sizes, ["conv_id", "depth"], "left"))
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    weighed = nodes.join(children, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.coalesce("size", F.lit(0))).alias("saved"),
    )
    weighed = materialize(weighed)
    branches = weighed.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("tokens"))
    grafted = paths.join(branches, "conv_id").groupBy(F.col("node").alias("conv_id"), "depth").agg(F.sum("leaves").alias("leaves"), F.sum("tokens").alias("tokens"))
    # Of its own branch, a node has only the part from itself on.
    above = with_block(weighed, "depth", _SPAN)
    for weight in ("leaf", "saved"):
        above = prefix_scan(above, ["conv_id"], ["depth"], F.col(weight), f"{weight}_so_far", op="sum")
    return PrefixTrie(above.join(grafted, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves") - F.col("leaf_so_far") + F.col("leaf")).alias("n_leaves"),
        (F.col("tokens") - F.col("saved_so_far") + F.col("saved")).alias("saved_tokens"),
    ), paths, lengths)
