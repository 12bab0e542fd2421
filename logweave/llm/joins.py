"""Small helpers for joins and links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from logweave.session import materialize

#: Tables of a few numbers a row are broadcast up to this many rows, some tens of megabytes.
BROADCAST_ROWS = 500_000
#: Rows of such a table that one part holds.
PART_ROWS = 250_000


def written(df: DataFrame) -> tuple[DataFrame, int]:
    """A table of a few numbers a row, written once, and its number of rows, counted on the way.

    It comes back in as many parts as its rows need. Left in hundreds of nearly empty parts, each
    later shuffle of a short table would write thousands of small files.
    """
    seen = Observation()
    df = materialize(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    rows = seen.get["rows"]
    return df.coalesce(rows // PART_ROWS + 1), rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` written once, and marked for broadcast if it is short; else Spark shuffles it."""
    df, rows = written(df)
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _pairs(df: DataFrame, *sides: tuple[str, str]) -> DataFrame:
    """Two columns of every row as ``id`` and ``component``, for each of ``sides``."""
    pairs = F.array(*[F.struct(F.col(i).alias("id"), F.col(c).alias("component")) for i, c in sides])
    return df.select(F.explode(pairs).alias("pair")).select("pair.*")


def _settled(edges: DataFrame) -> bool:
    """Whether every id has one component, which is no id itself."""
    roles = edges.select(F.explode(F.array(
        F.struct("id", F.lit(1).alias("below")), F.struct(F.col("component").alias("id"), F.lit(0).alias("below"))
    )).alias("role")).select("role.*")
    counted = roles.groupBy("id").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return counted.where("below > 1 OR (below = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``id`` and ``component`` for every id
    that is linked and not itself the smallest of its component. Alternates two steps until
    every id has one component: every larger neighbour of an id moves to the id's smallest
    neighbour, then every smaller one does. Links stay distributed and never grow in number.
    """
    edges, _ = written(
        links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component")).where("id <> component").distinct()
    )
    of_id = Window.partitionBy("id")
    while not _settled(edges):
        both = _pairs(edges, ("id", "component"), ("component", "id")).withColumn("least", F.min("component").over(of_id))
        larger = both.where("component > id").select(F.col("component").alias("id"), F.least("least", "id").alias("component"))
        # Parted by id alone, equal rows meet and the window needs no further shuffle.
        larger = larger.repartition("id").distinct().withColumn("least", F.min("component").over(of_id))
        edges, _ = written(_pairs(larger, ("component", "least"), ("id", "least")).where("id <> component").distinct())
    return edges


def joined_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` after further ``links``. Only the components that they touch are looked at
    again."""
    if links.isEmpty():
        return components
    ends = links
    for side in ("a", "b"):
        known = components.select(F.col("id").alias(side), F.col("component").alias("label"))
        ends = ends.join(known, side, "left").withColumn(side, F.coalesce("label", side)).drop("label")
    moved = connected_components(ends)
    renamed = components.join(moved.select(F.col("id").alias("component"), F.col("component").alias("label")), "component", "left")
    return written(renamed.select("id", F.coalesce("label", "component").alias("component")).union(moved.select("id", "component")))[0]
