"""Readers for the fleet tables.

A *tables root* is a folder holding one Parquet dataset per table, named ``<table>.parquet``.
Epoch-nanosecond columns are stored as plain 64-bit integers, so Spark's microsecond
timestamps never truncate them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("whole", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)
FIELDS = T.ArrayType(FIELD)

# The envelope of a recorded message, as every message reader produces it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_time", T.LongType()),
        T.StructField("publish_time", T.LongType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("timestamp_s", T.DoubleType()),
        T.StructField("fields", FIELDS),
    ]
)

POINT_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("database", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("fields", FIELDS),
    ]
)

LOG_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("vehicle", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("has_summary", T.BooleanType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)

KNOWN_SCHEMAS = {
    "log_messages": MESSAGE_SCHEMA,
    "flight_records": RECORD_SCHEMA,
    "point_writes": POINT_WRITE_SCHEMA,
    "log_files": LOG_FILE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a tables root. Known tables are read with their declared schema."""
    reader = spark.read
    schema = KNOWN_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str) -> T.StructType:
    """The schema of a table, from its declaration or its Parquet footer."""
    if name in KNOWN_SCHEMAS:
        return KNOWN_SCHEMAS[name]
    return spark.read.parquet(table_path(root, name)).schema


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every new Parquet file in it arrives as new rows.

    A table stored as one Parquet file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(table_schema(spark, root, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one root: ``Tables(spark, root).log_messages``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def distinct_rows(df: DataFrame, keys=("source", "seq"), fixed_parts: bool = False) -> DataFrame:
    """Drop verbatim copies of rows, which share their identifying key.

    By default an aggregation: copies that sit in the same input part (a recording
    delivered twice usually does) meet map-side before the shuffle, unused columns are
    pruned before anything moves, and adaptive execution sizes the output parts.

    With ``fixed_parts`` the rows are hash-partitioned on the key into
    ``spark.sql.shuffle.partitions`` parts first, which adaptive execution leaves as they
    are; use it when expensive per-row work follows, whose cost depends on rows, not bytes.
    """
    if fixed_parts:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(parts, *keys)
    return df.dropDuplicates(list(keys))


def path_vehicle(source_col) -> "F.Column":
    """The vehicle named by a recording's path, ``fleet/<vehicle>/...``."""
    return F.nullif(F.regexp_extract(source_col, r"fleet/([^/]*)", 1), F.lit(""))


def spread(df: DataFrame) -> DataFrame:
    """Give per-row work at least one part per core.

    A large table is read in many more parts than there are cores, and is returned as it
    is. A small one, read from a few Parquet row groups, is spread round-robin first, so
    that expensive per-row work (payload decoding) still uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
