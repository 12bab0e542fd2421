"""Flight-controller logs: filtering, nanosecond times made unique per message type,
scalar fields, vehicle tags, and the points they become.

Input records are ``source, seq, measurement, timestamp_s, fields`` where ``seq`` is the
byte offset of the record in its file and ``fields`` an ordered array of
``struct<name, kind, num, whole, text>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.scan import BLOCK, prefix_scan, with_block
from logweave.operators.messages import tag_vehicle
from logweave.session import materialize
from logweave.sources.tables import distinct_rows

# Format and metadata record types that describe the log rather than the vehicle.
METADATA_TYPES = ("FMT", "FMTU", "MULT", "ISBD", "ISBH")
# A point left without fields gets this one, so the store accepts it.
PLACEHOLDER_FIELD = "_placeholder"
# Byte span of one scan block of a flight log (records are tens of bytes each).
SEQ_SPAN = 1 << 22

POINT_VALUES = ("value_double", "value_long", "value_text")


def finite_time(col: str = "timestamp_s") -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def seconds_to_nanos(col: str = "timestamp_s") -> Column:
    """Seconds as a double times 1e9, truncated toward zero (the double product is kept,
    so 2024 epoch values land on a 256 ns grid exactly as a double computes them).

    A time beyond the range of 64-bit nanoseconds (centuries away) gives null instead of
    failing the job; such a record cannot become a point.
    """
    return F.expr(f"try_cast(`{col}` * 1e9 AS BIGINT)")


def timed_records(records: DataFrame) -> DataFrame:
    """Distinct records that become points: no metadata types, a finite time; adds ``t``.

    The result feeds several scans, so it is materialised once in the checkpoint folder. Records
    are shuffled before copies are dropped: few are copies, and dropping them earlier would sort
    a whole part of the input, fields and all, in the memory of one task.
    """
    r = records.where(~F.col("measurement").isin(*METADATA_TYPES)).where(finite_time())
    return materialize(distinct_rows(r.repartition("source", "seq")).withColumn("t", seconds_to_nanos()).where(F.col("t").isNotNull()))


def unique_times(records: DataFrame, span: int = SEQ_SPAN) -> DataFrame:
    """Add ``unique_time``: per file and type in ``seq`` order, ``u = max(t, u_prev + 1)``.

    With ``i`` the row's index in its series, ``u_i - i = max(t_i - i, u_{i-1} - (i-1))``,
    a running maximum, so ``u_i = i + max_{j<=i}(t_j - j)``. The series is cut into
    blocks of ``span`` seq values; one window pass per block gives each row its rank ``r``
    in the block and the block's running maximum of ``t - r``; a small table of per-block
    counts and maxima gives each block its offset ``o`` (rows before it) and the maximum
    ``P`` of ``t - i`` before it. Then ``u = r + max(P + o, running max)``: one shuffle of
    the records, whatever the length of a log.
    """
    key = "_series"
    staged = records.withColumn(key, F.struct("source", "measurement"))
    staged = with_block(staged, "seq", span)
    in_block = Window.partitionBy(key, BLOCK).orderBy("seq")
    running = in_block.rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_r", F.row_number().over(in_block) - 1)
    staged = staged.withColumn("_m", F.max(F.col("t") - F.col("_r")).over(running))
    blocks = staged.groupBy(key, BLOCK).agg(
        F.count(F.lit(1)).alias("_cnt"), F.max(F.col("t") - F.col("_r")).alias("_bm")
    )
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_o", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
    # The largest t - i of a block is its largest t - r less its offset.
    blocks = blocks.withColumn("_p", F.max(F.col("_bm") - F.col("_o")).over(before))
    joined = staged.join(blocks.select(key, BLOCK, "_o", "_p"), [key, BLOCK])
    carried = F.when(F.col("_p").isNull(), F.col("_m")).otherwise(F.greatest(F.col("_p") + F.col("_o"), F.col("_m")))
    return joined.withColumn("unique_time", F.col("_r") + carried).drop(key, BLOCK, "_r", "_m", "_o", "_p")


def monotonic_time(records: DataFrame) -> DataFrame:
    """Per kept record: its nanosecond time, the unique time and the shift applied."""
    u = unique_times(timed_records(records.select("source", "seq", "measurement", "timestamp_s")).drop("timestamp_s"))
    return u.select(
        "source",
        "seq",
        "measurement",
        F.col("t").alias("time"),
        "unique_time",
        (F.col("unique_time") - F.col("t")).alias("shift"),
    )


def timestamp_collisions(records: DataFrame) -> DataFrame:
    """Per file and type: records, repeated times, records moved and the largest move."""
    m = monotonic_time(records)
    return m.groupBy("source", "measurement").agg(
        F.count(F.lit(1)).alias("records"),
        (F.count(F.lit(1)) - F.count_distinct("time")).alias("collisions"),
        F.count_if(F.col("shift") > 0).alias("shifted"),
        F.coalesce(F.max("shift"), F.lit(0)).cast("long").alias("max_shift_ns"),
    )


SCALAR_FIELD = (
    "f -> f.name <> 'mavpackettype' AND ("
    "(f.kind = 'float' AND f.num IS NOT NULL) OR (f.kind = 'int' AND f.whole IS NOT NULL) "
    "OR (f.kind = 'string' AND f.text IS NOT NULL))"
)


def scalar_fields(fields: str) -> Column:
    """Fields a point can carry: numbers and strings, without the packet-type echo; a
    record left with none gets the placeholder field."""
    kept = F.expr(f"filter({fields}, {SCALAR_FIELD})")
    placeholder = F.array(
        F.struct(
            F.lit(PLACEHOLDER_FIELD).alias("name"),
            F.lit("int").alias("kind"),
            F.lit(None).cast("double").alias("num"),
            F.lit(1).cast("long").alias("whole"),
            F.lit(None).cast("string").alias("text"),
        )
    )
    return F.when(F.size(kept) == 0, placeholder).otherwise(kept)


def point_fields(records: DataFrame) -> DataFrame:
    """Points before any merge: one row per (source, seq) record and kept field.

    Columns: ``source, seq, measurement, time`` (unique), ``pos, field, kind`` and the value
    slots.
    """
    u = unique_times(timed_records(records).select("source", "seq", "measurement", "t", "fields"))
    with_fields = u.select("source", "seq", "measurement", "unique_time", scalar_fields("fields").alias("kept"))
    exploded = with_fields.select(
        "source", "seq", "measurement", F.col("unique_time").alias("time"), F.posexplode("kept").alias("pos", "f")
    )
    return field_values(exploded)


def field_values(exploded: DataFrame) -> DataFrame:
    """A row per record and field ``f``, with the value in the slot of its kind."""
    return exploded.select(
        "source", "seq", "measurement", "time", "pos", F.col("f.name").alias("field"), F.col("f.kind").alias("kind"),
        F.when(F.col("f.kind") == "float", F.col("f.num")).alias("value_double"),
        F.when(F.col("f.kind") == "int", F.col("f.whole")).alias("value_long"),
        F.when(F.col("f.kind") == "string", F.col("f.text")).alias("value_text"),
    )


def flight_log_load(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """Flight records as stored points, one row per (measurement, vehicle, time, field).

    Points of one vehicle from different files that land on the same type and time merge
    field by field; the last record by ``(source, seq)`` wins.
    """
    return merged_points(tag_vehicle(point_fields(records), log_files))


def merged_points(fields: DataFrame, *counts: Column) -> DataFrame:
    """Tagged point fields merged by (measurement, vehicle, time, field): the last value by
    ``(source, seq, pos)`` wins. ``counts`` are further aggregates over all merged values.

    Times are unique within a file, so few values share a key, and merging them before they are
    shuffled would only sort everything once more in the tasks that make the times unique."""
    key = ("measurement", "vehicle", "time", "field")
    winner = F.max_by(F.struct("kind", *POINT_VALUES), F.struct("source", "seq", "pos")).alias("_w")
    merged = fields.repartition(*key).groupBy(*key).agg(winner, *counts)
    return merged.select(
        *key, F.col("_w.kind").alias("kind"), *[F.col(f"_w.{c}").alias(c) for c in POINT_VALUES],
        *[c for c in merged.columns if c not in (*key, "_w")],
    )


def flight_point_counts(records: DataFrame) -> DataFrame:
    """Points per message type, largest first (ties by first appearance), plus the total."""
    kept = distinct_rows(records.select("source", "seq", "measurement", "timestamp_s"))
    kept = kept.where(~F.col("measurement").isin(*METADATA_TYPES)).where(finite_time())
    kept = kept.where(seconds_to_nanos().isNotNull())
    per = kept.groupBy("measurement").agg(
        F.count(F.lit(1)).alias("points"), F.min(F.struct("source", "seq")).alias("_first")
    )
    # One row per message type: the ranking partition is as small as the set of types.
    ranked = per.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("points"), F.asc("_first"))).cast("int")
    ).drop("_first")
    total = kept.agg(F.count(F.lit(1)).alias("points")).select(
        F.lit(None).cast("string").alias("measurement"), "points", F.lit(0).alias("rank")
    )
    return ranked.unionByName(total)


def flight_field_summary(records: DataFrame) -> DataFrame:
    """Per type and numeric field: values, non-finite values, and range and mean of the rest."""
    pts = point_fields(records).where(F.col("field") != PLACEHOLDER_FIELD)
    num = pts.where(F.col("kind").isin("float", "int")).select(
        "measurement", "field", F.coalesce("value_double", F.col("value_long").cast("double")).alias("x")
    )
    finite = ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))
    return num.groupBy("measurement", "field").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~finite).alias("nonfinite"),
        F.min(F.when(finite, F.col("x"))).alias("min_value"),
        F.max(F.when(finite, F.col("x"))).alias("max_value"),
        F.avg(F.when(finite, F.col("x"))).alias("mean_value"),
    )


def flight_time_anomalies(records: DataFrame) -> DataFrame:
    """Per flight log: missing, non-finite, zero and backward timestamps, and the span."""
    r = distinct_rows(records.select("source", "seq", "timestamp_s"))
    fin = finite_time()
    x = F.when(fin, F.col("timestamp_s"))
    scanned = prefix_scan(with_block(r, "seq", SEQ_SPAN), ["source"], ["seq"], x, "_hi", op="max")
    return scanned.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("timestamp_s").isNull()).alias("null_times"),
        F.count_if(F.col("timestamp_s").isNotNull() & ~fin).alias("nonfinite_times"),
        F.count_if(F.col("timestamp_s") == 0).alias("zero_times"),
        F.count_if(fin & (F.col("timestamp_s") < F.col("_hi"))).alias("backward"),
        F.min(x).alias("first_s"),
        F.max(x).alias("last_s"),
    )


def _field(name: str, kinds: tuple[str, ...]) -> Column:
    """The last field named ``name`` of one of ``kinds``, or null."""
    matching = F.filter("fields", lambda f: (f["name"] == name) & f["kind"].isin(*kinds))
    return F.try_element_at(matching, F.lit(-1))


def flight_mode_segments(records: DataFrame) -> DataFrame:
    """Flight-mode segments per log: start at the first record of a run of equal modes,
    end at the next run's start, or at the log's last finite time."""
    r = distinct_rows(records.select("source", "seq", "measurement", "timestamp_s", "fields"))
    ends = r.where(finite_time()).groupBy("source").agg(F.max("timestamp_s").alias("_last_s"))
    mode = _field("Mode", ("int",))
    modes = r.where((F.col("measurement") == "MODE") & finite_time()).select(
        "source", "seq", seconds_to_nanos().alias("t"), mode["whole"].alias("mode")
    ).where(F.col("mode").isNotNull())
    # Mode changes are rare events, so one log's MODE records form a small partition.
    w = Window.partitionBy("source").orderBy("seq")
    starts = modes.withColumn(
        "_new", F.coalesce(F.lag("mode").over(w) != F.col("mode"), F.lit(True)).cast("int")
    ).withColumn("index", (F.sum("_new").over(w) - 1).cast("int"))
    segs = starts.groupBy("source", "index").agg(
        F.first("mode").alias("mode"),
        F.min_by("t", "seq").alias("start_ns"),
        F.count(F.lit(1)).alias("records"),
    )
    ws = Window.partitionBy("source").orderBy("index")
    segs = segs.join(ends, "source", "left").withColumn("_next", F.lead("start_ns").over(ws))
    return segs.select(
        "source",
        "index",
        "mode",
        "start_ns",
        F.coalesce("_next", seconds_to_nanos("_last_s")).alias("end_ns"),
        "records",
    )


def parameter_history(records: DataFrame) -> DataFrame:
    """Per log and parameter: settings, first and last value, and how often it changed."""
    r = distinct_rows(records.select("source", "seq", "measurement", "fields")).where(F.col("measurement") == "PARM")
    name = _field("Name", ("string",))["text"]
    val = _field("Value", ("float", "int"))
    value = F.coalesce(val["num"], val["whole"].cast("double"))
    parms = r.select("source", "seq", name.alias("name"), value.alias("value")).where(
        F.col("name").isNotNull() & F.col("value").isNotNull()
    )
    # A parameter is set a handful of times per log; its history is a small partition.
    w = Window.partitionBy("source", "name").orderBy("seq")
    prev = F.lag("value").over(w)
    changed = prev.isNotNull() & (F.isnan(prev) | F.isnan("value") | (prev != F.col("value")))
    marked = parms.withColumn("_chg", changed.cast("int"))
    return marked.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("settings"),
        F.min_by("value", "seq").alias("first_value"),
        F.max_by("value", "seq").alias("last_value"),
        F.sum("_chg").cast("long").alias("changes"),
    )


KIND_TYPE = "CASE kind WHEN 'float' THEN 'double' WHEN 'int' THEN 'bigint' ELSE 'string' END"


def describe_measurements(loaded: DataFrame) -> DataFrame:
    """Columns of each stored flight measurement with role and type, from loaded points."""
    meas = loaded.select("measurement").distinct()
    time_rows = meas.select("measurement", F.lit("time").alias("column"), F.lit("time").alias("role"),
                            F.lit("bigint").alias("data_type"))
    tag_rows = loaded.where(F.col("vehicle").isNotNull()).select("measurement").distinct().select(
        "measurement", F.lit("vehicle").alias("column"), F.lit("tag").alias("role"), F.lit("string").alias("data_type")
    )
    field_rows = loaded.select(
        "measurement", F.col("field").alias("column"), F.lit("field").alias("role"), F.expr(KIND_TYPE).alias("data_type")
    ).distinct()
    return time_rows.unionByName(tag_rows).unionByName(field_rows)


# DuckDB restatements of the queries above, over views named after the tables.

_KEPT_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT ON (source, seq) source, seq, measurement, timestamp_s FROM flight_records),
k AS (SELECT source, seq, measurement, CAST(trunc(timestamp_s * 1e9) AS BIGINT) AS t FROM r
      WHERE measurement NOT IN ('FMT', 'FMTU', 'MULT', 'ISBD', 'ISBH')
        AND timestamp_s IS NOT NULL AND NOT isnan(timestamp_s) AND NOT isinf(timestamp_s)),
i AS (SELECT *, row_number() OVER (PARTITION BY source, measurement ORDER BY seq) - 1 AS i FROM k),
u AS (SELECT *, i + max(t - i) OVER (PARTITION BY source, measurement ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS unique_time FROM i)
"""

MONOTONIC_TIME_SQL = _KEPT_RECORDS_SQL + """
SELECT source, seq, measurement, t AS time, unique_time, unique_time - t AS shift FROM u
"""

TIMESTAMP_COLLISIONS_SQL = _KEPT_RECORDS_SQL + """
SELECT source, measurement, count(*) AS records, count(*) - count(DISTINCT t) AS collisions,
       count(*) FILTER (WHERE unique_time > t) AS shifted, coalesce(max(unique_time - t), 0) AS max_shift_ns
FROM u GROUP BY source, measurement
"""

FLIGHT_POINT_COUNTS_SQL = _KEPT_RECORDS_SQL + """
, c AS (SELECT measurement, count(*) AS points, min((source, seq)) AS first FROM k GROUP BY measurement)
SELECT measurement, points, CAST(row_number() OVER (ORDER BY points DESC, first) AS INTEGER) AS rank FROM c
UNION ALL
SELECT NULL, (SELECT count(*) FROM k), 0
"""

FLIGHT_TIME_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT ON (source, seq) source, seq, timestamp_s,
                  timestamp_s IS NOT NULL AND NOT isnan(timestamp_s) AND NOT isinf(timestamp_s) AS fin
           FROM flight_records),
h AS (SELECT *, max(CASE WHEN fin THEN timestamp_s END) OVER (PARTITION BY source ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM r)
SELECT source, count(*) AS records, count(*) FILTER (WHERE timestamp_s IS NULL) AS null_times,
       count(*) FILTER (WHERE timestamp_s IS NOT NULL AND NOT fin) AS nonfinite_times,
       count(*) FILTER (WHERE timestamp_s = 0) AS zero_times,
       count(*) FILTER (WHERE fin AND timestamp_s < hi) AS backward,
       min(CASE WHEN fin THEN timestamp_s END) AS first_s, max(CASE WHEN fin THEN timestamp_s END) AS last_s
FROM h GROUP BY source
"""

FLIGHT_LOG_LOAD_SQL = _KEPT_RECORDS_SQL.replace(
    "SELECT DISTINCT ON (source, seq) source, seq, measurement, timestamp_s FROM flight_records",
    "SELECT DISTINCT ON (source, seq) source, seq, measurement, timestamp_s, fields FROM flight_records",
).replace("SELECT source, seq, measurement, CAST(trunc", "SELECT source, seq, measurement, fields, CAST(trunc") + """
, f AS (SELECT source, seq, measurement, unique_time AS time, unnest(fields) AS f, generate_subscripts(fields, 1) AS pos FROM u),
kept AS (SELECT source, seq, measurement, time, pos, f.name AS field, f.kind AS kind,
                CASE WHEN f.kind = 'float' THEN f.num END AS value_double,
                CASE WHEN f.kind = 'int' THEN f.whole END AS value_long,
                CASE WHEN f.kind = 'string' THEN f.text END AS value_text
         FROM f WHERE f.name <> 'mavpackettype' AND ((f.kind = 'float' AND f.num IS NOT NULL)
               OR (f.kind = 'int' AND f.whole IS NOT NULL) OR (f.kind = 'string' AND f.text IS NOT NULL))),
pts AS (SELECT * FROM kept
        UNION ALL
        SELECT source, seq, measurement, unique_time, 0, '_placeholder', 'int', NULL, 1, NULL FROM u
        WHERE (source, seq) NOT IN (SELECT (source, seq) FROM kept)),
v AS (SELECT pts.*, nullif(l.vehicle, '') AS vehicle FROM pts
      LEFT JOIN (SELECT DISTINCT ON (source) source, vehicle FROM log_files) l ON pts.source = l.source),
w AS (SELECT measurement, vehicle, time, field,
             arg_max({'k': kind, 'd': value_double, 'l': value_long, 't': value_text}, (source, seq, pos)) AS x
      FROM v GROUP BY ALL)
SELECT measurement, vehicle, time, field, x.k AS kind, x.d AS value_double, x.l AS value_long, x.t AS value_text FROM w
"""

FLIGHT_FIELD_SUMMARY_SQL = FLIGHT_LOG_LOAD_SQL.split("\nv AS (")[0].rstrip().rstrip(",") + """
, n AS (SELECT measurement, field, coalesce(value_double, CAST(value_long AS DOUBLE)) AS x FROM kept
        WHERE kind IN ('float', 'int'))
SELECT measurement, field, count(*) AS n, count(*) FILTER (WHERE isnan(x) OR isinf(x)) AS nonfinite,
       min(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS min_value,
       max(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS max_value,
       avg(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS mean_value
FROM n GROUP BY ALL
"""

DESCRIBE_MEASUREMENTS_SQL = "WITH loaded AS (" + FLIGHT_LOG_LOAD_SQL + """)
SELECT DISTINCT measurement, 'time' AS "column", 'time' AS role, 'bigint' AS data_type FROM loaded
UNION
SELECT DISTINCT measurement, 'vehicle', 'tag', 'string' FROM loaded WHERE vehicle IS NOT NULL
UNION
SELECT DISTINCT measurement, field, 'field',
       CASE kind WHEN 'float' THEN 'double' WHEN 'int' THEN 'bigint' ELSE 'string' END FROM loaded
"""

PARAMETER_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (source, seq) * FROM flight_records WHERE measurement = 'PARM'),
f AS (SELECT source, seq,
             list_filter(fields, lambda x: x.name = 'Name' AND x.kind = 'string')[-1].text AS name,
             list_filter(fields, lambda x: x.name = 'Value' AND x.kind IN ('float', 'int'))[-1] AS v FROM r),
p AS (SELECT source, seq, name, coalesce(v.num, CAST(v.whole AS DOUBLE)) AS value FROM f),
q AS (SELECT *, lag(value) OVER (PARTITION BY source, name ORDER BY seq) AS prev FROM p
      WHERE name IS NOT NULL AND value IS NOT NULL)
SELECT source, name, count(*) AS settings, arg_min(value, seq) AS first_value, arg_max(value, seq) AS last_value,
       count(*) FILTER (WHERE prev IS NOT NULL AND (prev <> value OR isnan(prev) OR isnan(value))) AS changes
FROM q GROUP BY ALL
"""

FLIGHT_MODE_SEGMENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (source, seq) * FROM flight_records),
fin AS (SELECT source, max(timestamp_s) AS last_s FROM r
        WHERE timestamp_s IS NOT NULL AND NOT isnan(timestamp_s) AND NOT isinf(timestamp_s) GROUP BY source),
m AS (SELECT source, seq, CAST(trunc(timestamp_s * 1e9) AS BIGINT) AS t,
             list_filter(fields, lambda x: x.name = 'Mode' AND x.kind = 'int')[-1].whole AS mode
      FROM r WHERE measurement = 'MODE' AND timestamp_s IS NOT NULL AND NOT isnan(timestamp_s) AND NOT isinf(timestamp_s)),
s AS (SELECT *, CASE WHEN lag(mode) OVER (PARTITION BY source ORDER BY seq) IS DISTINCT FROM mode THEN 1 ELSE 0 END AS new
      FROM m WHERE mode IS NOT NULL),
g AS (SELECT *, sum(new) OVER (PARTITION BY source ORDER BY seq) - 1 AS idx FROM s),
seg AS (SELECT source, idx, arg_min(mode, seq) AS mode, arg_min(t, seq) AS start_ns, count(*) AS records
        FROM g GROUP BY source, idx)
SELECT seg.source, CAST(idx AS INTEGER) AS "index", mode, start_ns,
       coalesce(lead(start_ns) OVER (PARTITION BY seg.source ORDER BY idx), CAST(trunc(fin.last_s * 1e9) AS BIGINT)) AS end_ns,
       records
FROM seg LEFT JOIN fin ON seg.source = fin.source
"""
