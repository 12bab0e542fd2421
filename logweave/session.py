"""Session helpers: a builder for stand-alone use and the shared scratch location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "logweave", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew splitting, Arrow,
    RocksDB streaming state, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files go once no DataFrame refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming de-duplication keeps a key per message; RocksDB keeps that state on
        # disk rather than on the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only for a local
    master, where the driver's disk is the executors' disk, a private temporary folder is
    created and registered when the setting is missing.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="logweave-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers, once per context.

    Python functions that run inside tasks are pickled by reference to their module, so
    the workers must be able to import ``logweave``. The package is zipped into a temporary
    folder of the driver and handed to ``addPyFile``, which sends it to every executor.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="logweave-package-"), "logweave.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where one extracted frame feeds several branches of a plan, so that expensive
    work under it (deduplication, payload decoding) runs once, and where a long lineage
    would otherwise be recomputed after a lost executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
