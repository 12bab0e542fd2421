"""Ready-made queries over a tables root.

Each function takes a session and the folder holding the fleet tables and returns a DataFrame.
Some run jobs before they return, to infer a schema or to write a store. The DataFrame functions
they wrap live in :mod:`logweave.operators` and take frames, so they work on any source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import catalog, flight, flight_review, motion, quality, signals, surface, text
from logweave.operators import messages as msg
from logweave.operators import timing
from logweave.session import fresh_dir
from logweave.sources.point_store import PointStore
from logweave.sources.tables import Tables, read_stream


# -------------------------------------------------------------------- message payloads


def payload_validity(spark: SparkSession, root: str) -> DataFrame:
    return msg.payload_validity(Tables(spark, root).log_messages)


def message_cells(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_cells(Tables(spark, root).log_messages)


def schema_inference(spark: SparkSession, root: str) -> DataFrame:
    return msg.schema_inference(Tables(spark, root).log_messages)


def widened_schema(spark: SparkSession, root: str) -> DataFrame:
    return msg.widened_schema(Tables(spark, root).log_messages)


def type_misfits(spark: SparkSession, root: str) -> DataFrame:
    return msg.type_misfits(Tables(spark, root).log_messages)


def message_log_conversion(spark: SparkSession, root: str) -> DataFrame:
    return msg.message_log_conversion(Tables(spark, root).log_messages)


def message_log_alignment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return msg.message_log_alignment(t.log_messages, t.log_files)


def state_timeline(spark: SparkSession, root: str) -> DataFrame:
    return msg.state_timeline(Tables(spark, root).log_messages)


def recording_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return msg.recording_summary(t.log_messages, t.log_files)


def channel_message_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return msg.channel_message_counts(t.log_channels, t.log_messages, t.log_files)


def channel_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return msg.channel_count_reconciliation(t.log_channels, t.log_messages)


# ---------------------------------------------------------------------------- timing


def publish_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return timing.publish_latency_stats(Tables(spark, root).log_messages)


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return timing.latency_quantiles(Tables(spark, root).log_messages)


def topic_rates(spark: SparkSession, root: str) -> DataFrame:
    return timing.topic_rates(Tables(spark, root).log_messages)


def topic_dropouts(spark: SparkSession, root: str) -> DataFrame:
    return timing.topic_dropouts(Tables(spark, root).log_messages)


def time_reversals(spark: SparkSession, root: str) -> DataFrame:
    return timing.time_reversals(Tables(spark, root).log_messages)


# ------------------------------------------------------------------------ flight logs


def monotonic_time(spark: SparkSession, root: str) -> DataFrame:
    return flight.monotonic_time(Tables(spark, root).flight_records)


def timestamp_collisions(spark: SparkSession, root: str) -> DataFrame:
    return flight.timestamp_collisions(Tables(spark, root).flight_records)


def flight_log_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flight.flight_log_load(t.flight_records, t.log_files)


def flight_point_counts(spark: SparkSession, root: str) -> DataFrame:
    return flight.flight_point_counts(Tables(spark, root).flight_records)


def flight_field_summary(spark: SparkSession, root: str) -> DataFrame:
    return flight.flight_field_summary(Tables(spark, root).flight_records)


def flight_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return flight.flight_time_anomalies(Tables(spark, root).flight_records)


def flight_mode_segments(spark: SparkSession, root: str) -> DataFrame:
    return flight.flight_mode_segments(Tables(spark, root).flight_records)


def parameter_history(spark: SparkSession, root: str) -> DataFrame:
    return flight.parameter_history(Tables(spark, root).flight_records)


def describe_measurements(spark: SparkSession, root: str) -> DataFrame:
    return flight.describe_measurements(flight_log_load(spark, root))


def flight_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flight_review.flight_report(t.flight_records, t.log_files)


def flight_event_context(spark: SparkSession, root: str) -> DataFrame:
    return flight_review.flight_event_context(Tables(spark, root).flight_records)


def flight_parameter_changes(spark: SparkSession, root: str) -> DataFrame:
    return flight_review.flight_parameter_changes(Tables(spark, root).flight_records)


def fleet_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return flight_review.fleet_report(t.vehicles, t.log_messages, t.flight_records, t.sensor_frames, t.signal_layouts)


# ----------------------------------------------------------------------- point store


# ------------------------------------------------------------------------ wide frames


# ------------------------------------------------------------------------- catalogue


def _data_tables(t: Tables) -> dict[str, DataFrame]:
    return {"log_messages": t.log_messages, "flight_records": t.flight_records, "sensor_frames": t.sensor_frames}


def active_vehicles_per_day(spark: SparkSession, root: str) -> DataFrame:
    return catalog.active_vehicles_per_day(Tables(spark, root).log_files)


def vehicle_tag_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.vehicle_tag_audit(t.log_files, t.vehicles)


def orphan_sources(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.orphan_sources(t.log_files, _data_tables(t))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return catalog.repeated_rows_report(_data_tables(Tables(spark, root)))


def vehicle_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.vehicle_daily_activity(t.log_files, _data_tables(t))


def recording_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.recording_sessions(t.log_messages, t.flight_records, t.sensor_frames)


def session_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.session_gaps(t.log_messages, t.flight_records, t.sensor_frames)


# ---------------------------------------------------------------------- CAN and serial


def can_frame_validity(spark: SparkSession, root: str) -> DataFrame:
    return signals.can_frame_validity(Tables(spark, root).log_messages)


def can_signal_decode(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return signals.can_signal_decode(t.log_messages, t.signal_layouts)


def engine_counter_gaps(spark: SparkSession, root: str) -> DataFrame:
    return signals.engine_counter_gaps(Tables(spark, root).log_messages)


def engine_overheat_episodes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return signals.engine_overheat_episodes(t.log_messages, t.signal_layouts)


def signal_downsample(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return signals.signal_downsample(t.log_messages, t.signal_layouts)


def serial_checksum_check(spark: SparkSession, root: str) -> DataFrame:
    return signals.serial_checksum_check(Tables(spark, root).log_messages)


def serial_error_rates(spark: SparkSession, root: str) -> DataFrame:
    return signals.serial_error_rates(Tables(spark, root).log_messages)


# --------------------------------------------------------------------------- sensors


# ---------------------------------------------------------------- position and power


def gps_track_length(spark: SparkSession, root: str) -> DataFrame:
    return motion.gps_track_length(Tables(spark, root).log_messages)


def battery_energy(spark: SparkSession, root: str) -> DataFrame:
    return motion.battery_energy(Tables(spark, root).log_messages)


def imu_vibration(spark: SparkSession, root: str) -> DataFrame:
    return motion.imu_vibration(Tables(spark, root).log_messages)


def parked_locations(spark: SparkSession, root: str) -> DataFrame:
    return motion.parked_locations(Tables(spark, root).log_messages)


# ---------------------------------------------------------------- text and schemas


def status_text_search(spark: SparkSession, root: str) -> DataFrame:
    return text.status_text_search(Tables(spark, root).log_messages)


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return text.schema_conformance(t.log_messages, t.log_channels)


# ------------------------------------------------------------------- query surface


def sql_over_measurements(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Load flight logs, sparse wide frames and the point store, and run ``sql`` over them.

    Every flight message type is a table of its own name, the frames are ``sensor_data``, and a
    stored measurement is named after its database, as in ```fc_logs.IMU```. Without ``sql``, the
    rows and the time range of every table are returned.
    """
    t = Tables(spark, root)
    loaded = surface.load_measurements(spark, fresh_dir(spark, "measurements"), t.flight_records, t.sensor_frames, t.point_writes, t.log_files)
    return spark.sql(surface.table_summary_sql(loaded) if sql is None else sql)


# ------------------------------------------------------------------------- streaming


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    base = fresh_dir(spark, label)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


# --------------------------------------------------------------------------- quality


def bad_recording_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.bad_recording_classifier(t.log_files, t.log_messages, t.flight_records)
