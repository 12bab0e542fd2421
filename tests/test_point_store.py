"""Compaction of the point store and the feed of its changes."""

import os
import tempfile

import pytest
from logweave.sources.point_store import PointStore
from logweave.sources.tables import read_table

from conftest import  spark_rows


@pytest.fixture
def store(spark):
    return PointStore(spark, os.path.join(tempfile.mkdtemp(prefix="store-"), "points"))


def test_a_compaction_that_stops_midway_loses_nothing(spark, data_root, store, monkeypatch):
    writes = read_table(spark, os.path.join(data_root, "sf0.001"), "point_writes")
    store.append(writes)
    before = spark_rows(store.read())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store._snapshots, "publish", stop)
    with pytest.raises(RuntimeError):
        store.compact()
    assert spark_rows(store.read()) == before and store.compacted().count() == 0


def test_an_empty_store(store):
    store.compact()
    assert store.read().count() == store.compacted().count() == 0
