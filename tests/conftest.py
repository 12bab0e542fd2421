import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="logweave-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("logweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def data_root():
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


TABLES = (
    "log_files", "log_messages", "log_channels", "flight_records", "sensor_frames",
    "point_writes", "vehicles", "signal_layouts",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that compares equal within a relative 1e-9, so sums taken in a different
    order still match; sorts and prints like the float."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-12)

    def __hash__(self):
        return 0

    def __repr__(self):
        return "~"


def normalise(value):
    if isinstance(value, float):
        if value != value:
            return "nan"
        return Approx(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def as_rows(records, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    cols = df.columns
    return as_rows([r.asDict() for r in df.collect()], cols), cols


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    got = [dict(zip(names, r)) for r in res.fetchall()]
    return as_rows(got, cols)
