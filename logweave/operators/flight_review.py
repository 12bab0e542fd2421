"""Reports for reviewing flights and fleets: what each flight did, what the vehicle was doing at
an event, which parameters changed between flights, and one line per vehicle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.scan import consecutive_pairs, prefix_scan, with_block
from logweave.operators import catalog, flight, messages, motion, signals
from logweave.session import materialize
from logweave.sources.tables import distinct_rows, path_vehicle

#: A position counts from this GPS status on (a 3D fix).
FIX_STATUS = 3


def _last(name: str) -> Column:
    """The last field of exactly this name."""
    return F.try_element_at(F.filter("fields", lambda f: f["name"] == name), F.lit(-1))


def _whole(name: str) -> Column:
    return F.when(_last(name)["kind"] == "int", _last(name)["whole"])


def _number(name: str) -> Column:
    """A finite number, or null."""
    x = F.when(_last(name)["kind"] == "float", _last(name)["num"]).otherwise(_whole(name).cast("double"))
    return F.when(F.abs(x) < float("inf"), x)


def _fix() -> Column:
    """Latitude, longitude and altitude of a usable position record, else null."""
    usable = (F.col("measurement") == "GPS") & (_number("Status") >= FIX_STATUS) & _number("Lat").between(-90, 90) & _number("Lng").between(-180, 180)
    return F.when(usable, F.struct(_number("Lat").alias("lat"), _number("Lng").alias("lon"), _number("Alt").alias("alt"), _number("Spd").alias("speed")))


def flight_report(records: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per flight log: duration, ground distance, climb above the first altitude, top speed, lowest
    battery voltage, charge used and mode changes. What nothing supplies is null."""
    of = lambda measurement, value: F.when(F.col("measurement") == measurement, value)
    values = materialize(distinct_rows(records.select(
        "source", "seq", _number("TimeUS").alias("time_us"), _fix().alias("fix"), of("BAT", _number("Volt")).alias("volt"),
        of("BAT", _number("CurrTot")).alias("used"), of("MODE", _number("Mode")).alias("mode"),
    )))
    summary = values.groupBy("source").agg(
        ((F.max("time_us") - F.min("time_us")) / 1e6).alias("duration_s"), F.count("fix").alias("fixes"),
        (F.max("fix.alt") - F.min_by("fix.alt", F.when(F.col("fix.alt").isNotNull(), F.col("seq")))).alias("climb_m"),
        F.max("fix.speed").alias("max_speed"), F.min("volt").alias("min_volt"), F.max("used").alias("used_mah"),
    )
    in_blocks = lambda rows: with_block(rows, "seq", flight.SEQ_SPAN)
    legs = consecutive_pairs(in_blocks(values.where("fix IS NOT NULL").select("source", "seq", "fix.lat", "fix.lon")), ["source"], ["seq"], ["lat", "lon"])
    metres = motion.haversine_m(*[F.col(c) for c in ("prev_lat", "prev_lon", "next_lat", "next_lon")])
    distance = legs.groupBy("source").agg(F.sum(metres).alias("metres"))
    modes = consecutive_pairs(in_blocks(values.where("mode IS NOT NULL").select("source", "seq", "mode")), ["source"], ["seq"], ["mode"])
    changes = modes.groupBy("source").agg(F.count_if(F.col("prev_mode") != F.col("next_mode")).alias("changes"))
    joined = messages.tag_vehicle(summary.join(distance, "source", "left").join(changes, "source", "left"), log_files)
    return joined.select(
        "source", "vehicle", "duration_s", F.when(F.col("fixes") > 0, F.coalesce("metres", F.lit(0.0))).alias("distance_m"), "climb_m", "max_speed",
        "min_volt", "used_mah", F.coalesce("changes", F.lit(0)).cast("long").alias("mode_changes"),
    )


def flight_event_context(records: DataFrame) -> DataFrame:
    """Every message and event of a flight log, with the mode, position and battery voltage last
    known before it. The latest known value is a running maximum by place in the log, so a log is
    scanned in blocks."""
    known = lambda value: F.when(value.isNotNull(), F.struct("seq", value.alias("value")))
    of = lambda measurement, value: F.when(F.col("measurement") == measurement, value)
    fix = _fix()
    timed_fix = F.when(fix.isNotNull(), F.struct(fix["lat"].alias("lat"), fix["lon"].alias("lon"), fix["alt"].alias("alt"), _whole("TimeUS").alias("time_us")))
    event = F.col("measurement").isin("MSG", "EV")
    rows = records.where(F.col("measurement").isin("MSG", "EV", "MODE", "GPS", "BAT")).select(
        "source", "seq", "measurement", _whole("TimeUS").alias("time_us"), F.when(_last("Message")["kind"] == "string", _last("Message")["text"]).alias("text"),
        _whole("Id").alias("event_id"), of("MODE", _whole("Mode")).alias("_mode"), timed_fix.alias("_fix"), of("BAT", _number("Volt")).alias("_volt"),
    )
    scanned = with_block(distinct_rows(rows), "seq", flight.SEQ_SPAN)
    for name in ("mode", "fix", "volt"):
        scanned = prefix_scan(scanned, ["source"], ["seq"], known(F.col(f"_{name}")), name, op="max")
    at = lambda c: F.col(f"fix.value.{c}")
    return scanned.where(event).select(
        "source", "seq", "measurement", "time_us", "text", "event_id", F.col("mode.value").alias("mode"), at("lat").alias("lat"), at("lon").alias("lon"),
        at("alt").alias("alt"), ((F.col("time_us") - at("time_us")) / 1e6).alias("fix_age_s"), F.col("volt.value").alias("volt"),
    )


def flight_parameter_changes(records: DataFrame) -> DataFrame:
    """Parameters that a flight log starts with at another value than the vehicle's latest earlier
    log that has them ended with. Logs without a vehicle or a time cannot be placed."""
    time = flight.seconds_to_nanos()
    starts = records.where(flight.finite_time() & (time > 0)).groupBy("source").agg(F.min(time).alias("start"))
    logs = starts.withColumn("vehicle", path_vehicle(F.col("source"))).where("vehicle IS NOT NULL")
    held = flight.parameter_history(records).join(logs, "source")
    # One row per log of a vehicle that has the parameter.
    before = F.lag(F.struct("source", "last_value")).over(Window.partitionBy("vehicle", "name").orderBy("start", "source"))
    return held.withColumn("before", before).where(F.col("before").isNotNull() & ~F.col("before.last_value").eqNullSafe(F.col("first_value"))).select(
        "vehicle", "source", "name", F.col("before.source").alias("previous_source"), F.col("before.last_value").alias("old_value"),
        F.col("first_value").alias("new_value"),
    )


def fleet_report(vehicles: DataFrame, log_messages: DataFrame, records: DataFrame, frames: DataFrame, layouts: DataFrame) -> DataFrame:
    """One line per vehicle that is known or has recordings: recorded time, distance, energy and
    faults. Each measure is summed per recording or vehicle first, so only short tables meet."""
    untagged = vehicles.sparkSession.createDataFrame([], "source string, vehicle string")
    per_source = lambda df, value, name: df.groupBy("source").agg(value.alias(name)).withColumn("vehicle", path_vehicle(F.col("source"))).drop("source")
    sources = reduce(lambda a, b: a.union(b), [t.select("source") for t in (log_messages, records, frames)]).distinct()
    sessions = catalog.recording_sessions(log_messages, records, frames).select("vehicle", "session", "session_start", "session_end").distinct()
    summary = messages.recording_summary(log_messages, untagged)
    bad_frames = signals.serial_checksum_check(log_messages).where("NOT ok")
    parts = [
        vehicles.select("vehicle", "kind", "retired"),
        per_source(sources, F.count("*"), "recordings"),
        sessions.select("vehicle", ((F.col("session_end") - F.col("session_start")) / 1e9).alias("recorded_s"), F.col("session_end").alias("last_recorded")),
        per_source(motion.gps_track_length(log_messages), F.sum("metres"), "track_m"),
        per_source(flight_report(records, untagged), F.sum("distance_m"), "flight_m"),
        per_source(motion.battery_energy(log_messages), F.sum("energy_wh"), "energy_wh"),
        per_source(signals.engine_overheat_episodes(log_messages, layouts), F.count("*"), "overheats"),
        per_source(bad_frames, F.count("*"), "bad_frames"),
        per_source(summary, F.sum("invalid"), "invalid_payloads"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return rows.groupBy("vehicle").agg(
        F.max("kind").alias("kind"), F.max("retired").alias("retired"), total("recordings", "long"), total("recorded_s", "double"),
        F.max("last_recorded").alias("last_recorded"), *[total(c, "double") for c in ("track_m", "flight_m", "energy_wh")],
        *[total(c, "long") for c in ("overheats", "bad_frames", "invalid_payloads")],
    )
