"""The recording catalogue: uploads, their vehicles and the data tables they feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.times import ns_to_date
from logweave.operators.flight import seconds_to_nanos
from logweave.sources.tables import distinct_rows, path_vehicle

# Recordings of one vehicle this close in time (ns) belong to one session.
SESSION_GAP_NS = 60_000_000_000

DATA_TABLES = (("log_messages", "mcap"), ("flight_records", "bin"), ("sensor_frames", "parquet"))


def active_vehicles_per_day(log_files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per recording day: files, and an estimate of distinct vehicles from a sketch."""
    f = log_files.where(F.col("recorded_at").isNotNull()).select(
        F.to_date("recorded_at").alias("day"), path_vehicle(F.col("source")).alias("vehicle")
    )
    return f.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"), F.approx_count_distinct("vehicle", rsd).alias("vehicles")
    )


def vehicle_tag_audit(log_files: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Uploads whose typed vehicle tag is missing or differs from the vehicle in the path."""
    f = log_files.select("source", "vehicle", path_vehicle(F.col("source")).alias("path_vehicle"))
    odd = f.where(F.col("vehicle").isNull() | ~F.col("vehicle").eqNullSafe(F.col("path_vehicle")))
    known = vehicles.select(F.col("vehicle").alias("_known")).distinct()
    joined = odd.join(known, odd["path_vehicle"] == known["_known"], "left")
    return joined.select("source", "vehicle", "path_vehicle", F.col("_known").isNotNull().alias("known"))


def _sources(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.select("source").distinct().withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_sources(log_files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Catalogued files without data, data without a catalogued file, and data in the
    table of another format."""
    fmt_table = F.create_map(*[x for name, fmt in DATA_TABLES for x in (F.lit(fmt), F.lit(name))])
    files = log_files.select("source", fmt_table[F.col("format")].alias("home")).distinct()
    found = _sources(tables)
    empty = files.join(found, (files["source"] == found["source"]) & (files["home"] == found["table_name"]), "left_anti")
    empty = empty.select("source", F.lit("empty").alias("issue"))
    uncatalogued = found.select("source").distinct().join(files, "source", "left_anti").select(
        "source", F.lit("uncatalogued").alias("issue")
    )
    wrong = found.join(files, "source").where(~F.col("table_name").eqNullSafe(F.col("home"))).select(
        "source", F.lit("wrong_table").alias("issue")
    )
    return empty.unionByName(uncatalogued).unionByName(wrong).distinct()


def repeated_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and recording: rows, distinct (source, seq) rows and the extra copies."""
    parts = []
    for name, df in tables.items():
        per_seq = df.groupBy("source", "seq").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_seq.groupBy("source").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("table_name", F.lit(name))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "source", F.col("rows").cast("long").alias("rows"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("extra"),
    )


def vehicle_daily_activity(log_files: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per vehicle and recording day: files, bytes, distinct data rows and formats."""
    files = distinct_rows(log_files, ["source"]).where(F.col("recorded_at").isNotNull()).select(
        "source", "format", "size_bytes", path_vehicle(F.col("source")).alias("vehicle"),
        F.to_date("recorded_at").alias("day"),
    )
    keys = None
    for df in tables.values():
        part = df.select("source", "seq")
        keys = part if keys is None else keys.unionByName(part)
    rows = keys.distinct().groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    joined = files.join(rows, "source", "left")
    return joined.groupBy("vehicle", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.array_sort(F.collect_set("format")).alias("formats"),
    )


def file_ranges(messages: DataFrame, records: DataFrame, frames: DataFrame) -> DataFrame:
    """``source, start, end``: each file's span of row times in nanoseconds. Times of 0 or less
    come from a clock that was not yet set and do not count."""
    fin = F.col("timestamp_s")
    finite = fin.isNotNull() & ~F.isnan(fin) & (F.abs(fin) != F.lit(float("inf")))
    times = (
        messages.select("source", F.col("log_time").alias("t"))
        .unionByName(frames.select("source", F.col("log_time").alias("t")))
        .unionByName(records.where(finite).select("source", seconds_to_nanos("timestamp_s").alias("t")))
    )
    return times.where(F.col("t") > 0).groupBy("source").agg(F.min("t").alias("start"), F.max("t").alias("end"))


def recording_sessions(messages: DataFrame, records: DataFrame, frames: DataFrame, gap_ns: int = SESSION_GAP_NS) -> DataFrame:
    """Stitch each vehicle's files into sessions: ranges that overlap or lie within
    ``gap_ns``, transitively. A sweep over files sorted by start opens a new session
    whenever a file starts after everything before it has ended (plus the gap)."""
    ranges = file_ranges(messages, records, frames).withColumn("vehicle", path_vehicle(F.col("source")))
    # One row per file: a vehicle's partition is its number of recordings, not rows.
    w = Window.partitionBy("vehicle").orderBy("start", "source")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    opened = ranges.withColumn("_reach", F.max("end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach") + F.lit(gap_ns)), 1).otherwise(0)
    )
    numbered = opened.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sw = Window.partitionBy("vehicle", "_sid")
    return numbered.select(
        "source",
        "vehicle",
        F.min("source").over(sw).alias("session"),
        F.min("start").over(sw).alias("session_start"),
        F.max("end").over(sw).alias("session_end"),
    )


def session_gaps(messages: DataFrame, records: DataFrame, frames: DataFrame, gap_ns: int = SESSION_GAP_NS) -> DataFrame:
    """The time between each vehicle's consecutive sessions, and the UTC days in between on
    which it recorded nothing. A vehicle with one session has no gap."""
    sessions = recording_sessions(messages, records, frames, gap_ns).select("vehicle", "session_start", "session_end").distinct()
    # One row per session of a vehicle.
    following = F.lead("session_start").over(Window.partitionBy("vehicle").orderBy("session_start"))
    gaps = sessions.select("vehicle", F.col("session_end").alias("gap_start"), following.alias("gap_end")).where("gap_end IS NOT NULL")
    before, after = ns_to_date("gap_start"), ns_to_date("gap_end")
    days = gaps.withColumn("empty_days", F.greatest(F.date_diff(after, before) - 1, F.lit(0)).cast("long"))
    empty = F.col("empty_days") > 0
    return days.select(
        "*", F.when(empty, F.date_add(before, 1)).alias("first_empty_day"), F.when(empty, F.date_sub(after, 1)).alias("last_empty_day")
    )


# DuckDB restatements of the queries above, over views named after the tables.

REPEATED_ROWS_REPORT_SQL = """
SELECT 'log_messages' AS table_name, source, count(*) AS rows, count(DISTINCT seq) AS distinct_rows,
       count(*) - count(DISTINCT seq) AS extra FROM log_messages GROUP BY source
UNION ALL
SELECT 'flight_records', source, count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM flight_records GROUP BY source
UNION ALL
SELECT 'sensor_frames', source, count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM sensor_frames GROUP BY source
"""

VEHICLE_TAG_AUDIT_SQL = """
WITH f AS (SELECT source, vehicle, nullif(regexp_extract(source, 'fleet/([^/]*)', 1), '') AS path_vehicle FROM log_files)
SELECT source, vehicle, path_vehicle, path_vehicle IN (SELECT vehicle FROM vehicles) AS known
FROM f WHERE vehicle IS NULL OR vehicle IS DISTINCT FROM path_vehicle
"""

ORPHAN_SOURCES_SQL = """
WITH found AS (SELECT DISTINCT source, 'log_messages' AS t FROM log_messages
               UNION SELECT DISTINCT source, 'flight_records' FROM flight_records
               UNION SELECT DISTINCT source, 'sensor_frames' FROM sensor_frames),
f AS (SELECT source, CASE format WHEN 'mcap' THEN 'log_messages' WHEN 'bin' THEN 'flight_records'
                                 WHEN 'parquet' THEN 'sensor_frames' END AS home FROM log_files)
SELECT source, 'empty' AS issue FROM f WHERE NOT EXISTS (SELECT 1 FROM found WHERE found.source = f.source AND found.t = f.home)
UNION
SELECT source, 'uncatalogued' FROM found WHERE source NOT IN (SELECT source FROM log_files)
UNION
SELECT found.source, 'wrong_table' FROM found JOIN f ON found.source = f.source WHERE found.t IS DISTINCT FROM f.home
"""

VEHICLE_DAILY_ACTIVITY_SQL = """
WITH k AS (SELECT DISTINCT source, seq FROM (SELECT source, seq FROM log_messages UNION ALL
                                             SELECT source, seq FROM flight_records UNION ALL
                                             SELECT source, seq FROM sensor_frames)),
n AS (SELECT source, count(*) AS n FROM k GROUP BY source),
f AS (SELECT nullif(regexp_extract(source, 'fleet/([^/]*)', 1), '') AS vehicle, CAST(recorded_at AS DATE) AS day,
             size_bytes, format, source FROM log_files WHERE recorded_at IS NOT NULL)
SELECT vehicle, day, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS rows,
       list_sort(list(DISTINCT format)) AS formats
FROM f LEFT JOIN n USING (source) GROUP BY ALL
"""

RECORDING_SESSIONS_SQL = """
WITH t AS (SELECT source, log_time AS t FROM log_messages UNION ALL SELECT source, log_time FROM sensor_frames
           UNION ALL SELECT source, CAST(trunc(timestamp_s * 1e9) AS BIGINT) FROM flight_records
           WHERE timestamp_s IS NOT NULL AND NOT isnan(timestamp_s) AND NOT isinf(timestamp_s)),
r AS (SELECT source, min(t) AS s, max(t) AS e, nullif(regexp_extract(source, 'fleet/([^/]*)', 1), '') AS vehicle
      FROM t WHERE t > 0 GROUP BY source),
o AS (SELECT *, max(e) OVER (PARTITION BY vehicle ORDER BY s, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach + 60000000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY vehicle ORDER BY s, source ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT source, vehicle, min(source) OVER w AS session, min(s) OVER w AS session_start, max(e) OVER w AS session_end
FROM g WINDOW w AS (PARTITION BY vehicle, sid)
"""

SESSION_GAPS_SQL = "WITH s AS (" + RECORDING_SESSIONS_SQL + """),
n AS (SELECT DISTINCT vehicle, session_start, session_end FROM s),
g AS (SELECT vehicle, session_end AS gap_start, lead(session_start) OVER (PARTITION BY vehicle ORDER BY session_start) AS gap_end FROM n),
d AS (SELECT *, CAST(make_timestamp(gap_start // 1000) AS DATE) AS a, CAST(make_timestamp(gap_end // 1000) AS DATE) AS b FROM g WHERE gap_end IS NOT NULL)
SELECT vehicle, gap_start, gap_end, CAST(greatest(b - a - 1, 0) AS BIGINT) AS empty_days,
       CASE WHEN b - a > 1 THEN a + 1 END AS first_empty_day, CASE WHEN b - a > 1 THEN b - 1 END AS last_empty_day
FROM d
"""
