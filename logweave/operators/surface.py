"""The query surface: every stored measurement is a table for a user's SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import flight, frames, points
from logweave.sources.store import MeasurementStore


def load_measurements(
    spark: SparkSession, root: str, flight_records: DataFrame, sensor_frames: DataFrame, point_writes: DataFrame, log_files: DataFrame
) -> list[str]:
    """Store all measurements under ``root`` and register them; returns the names of the tables.

    SQL that names one table then reads only that one, and of it only the columns it uses.
    """
    fleet, written = MeasurementStore(spark, f"{root}/fleet"), MeasurementStore(spark, f"{root}/points")
    wide = frames.wide_table_load(sensor_frames, log_files).withColumnRenamed("column", "field").withColumn("measurement", F.lit("sensor_data"))
    fleet.load(flight.flight_log_load(flight_records, log_files).drop("kind").unionByName(wide, allowMissingColumns=True))
    stored = points.point_store_upsert(point_writes).withColumn("measurement", F.concat_ws(".", "database", "measurement"))
    written.load(stored)
    return [*fleet.register().values(), *written.register().values()]


def table_summary_sql(tables: Sequence[str]) -> str:
    """SQL for the rows and the range of times of every table."""
    parts = []
    for table in tables:
        name, quoted = table.replace("\\", "\\\\").replace("'", "\\'"), table.replace("`", "``")
        parts.append(f"SELECT '{name}' AS measurement, count(*) AS points, min(time) AS first_time, max(time) AS last_time FROM `{quoted}`")
    return "\nUNION ALL\n".join(parts)
