"""The append-only point store: write batches, and compacted snapshots of them.

Every batch is appended as a folder of its own, with the order of its writes. A read keeps the
last write of each field by that order, not by arrival, so batches may come late or twice.

Compaction merges all that is there into one row per point, which keeps the order of every
value, and then names the new snapshot and the batches in it in one small file. Until that file
is there, readers see the store as it was; a compaction that stops midway changes nothing. Files
that a snapshot replaces stay where they are, for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.points import KEY, VALUES, upsert, with_order, write_fields
from logweave.sources.store import Versions

_WRITE = ("batch_id", "line", "pos", "field", "kind", *VALUES)
_TYPES = {
    "database": "string", "measurement": "string", "vehicle": "string", "time": "long", "batch_id": "long", "line": "long", "pos": "int",
    "field": "string", "kind": "string", "value_double": "double", "value_long": "long", "value_text": "string",
}
_FIELDS = ", ".join(f"{c} {t}" for c, t in _TYPES.items())
_POINTS = ", ".join(f"{c} {_TYPES[c]}" for c in KEY) + f", fields array<struct<{', '.join(f'{c}: {_TYPES[c]}' for c in _WRITE)}>>"


class PointStore:
    """The point store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._snapshots = Versions(spark, f"{self.root}/snapshots", "folder string, batches array<string>")

    def append(self, writes: DataFrame) -> None:
        """Add the usable field writes of a batch. A batch that is written again adds nothing new."""
        write_fields(writes, dedupe=False).write.parquet(f"{self.root}/writes/batch={uuid.uuid4().hex}")

    def _snapshot(self) -> tuple[int, str | None, list[str]]:
        version, rows = self._snapshots.latest()
        return (version, rows[0]["folder"], rows[0]["batches"]) if rows else (version, None, [])

    def _batches(self) -> DataFrame:
        try:
            return self.spark.read.schema(f"{_FIELDS}, batch string").parquet(f"{self.root}/writes")
        except AnalysisException:
            return self.spark.createDataFrame([], f"{_FIELDS}, batch string")

    def compacted(self) -> DataFrame:
        """The points of the newest snapshot: one row each, with all fields that have a value."""
        folder = self._snapshot()[1]
        return self.spark.createDataFrame([], _POINTS) if folder is None else self.spark.read.schema(_POINTS).parquet(f"{self.root}/{folder}")

    def _writes(self) -> DataFrame:
        """All writes that can still count: those of the snapshot and of later batches."""
        _, folder, merged = self._snapshot()
        later = self._batches().where(~F.col("batch").isin(merged)).drop("batch")
        if folder is None:
            return later
        return self.compacted().select(*KEY, F.explode("fields").alias("f")).select(*KEY, "f.*").unionByName(later)

    def read(self) -> DataFrame:
        """The stored points, one row per key and field."""
        return upsert(self._writes())

    def compact(self) -> None:
        """Merge everything into a new snapshot. Of two compactions at once, the second fails and
        the first one counts."""
        version = self._snapshot()[0]
        batches = [r["batch"] for r in self._batches().select("batch").distinct().collect()]
        folder = f"compacted/{uuid.uuid4().hex}"
        merged = with_order(self._writes()).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(*_WRITE))).alias("fields"))
        merged.write.parquet(f"{self.root}/{folder}")
        self._snapshots.publish(version, [(folder, batches)])
