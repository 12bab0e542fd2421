"""Position, power and vibration: track length, battery energy, IMU vibration and the
places where vehicles stand still."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import payload as P
from logweave.functions.scan import consecutive_pairs, with_block
from logweave.functions.times import NS_PER_SECOND, floor_div
from logweave.operators.messages import decoded_rows
from logweave.session import materialize
from logweave.sources.tables import distinct_rows, path_vehicle

# Mean Earth radius in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8
TIME_SPAN = 60_000_000_000


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def gps_fixes(messages: DataFrame) -> DataFrame:
    """Distinct usable position fixes: numeric latitude and longitude in range, and an
    ``ok`` flag that is not false."""
    dec = decoded_rows(messages.where(F.col("topic") == "gps/fix"))
    ok = P.leaf("ok")
    fixes = distinct_rows(dec.select(
        "source", "seq", "log_time",
        P.number_at("lat").alias("lat"), P.number_at("lon").alias("lon"),
        ((ok["kind"] == "bool") & ~ok["value_bool"]).alias("_off"),
    ))
    return fixes.where(
        F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0) & ~F.coalesce("_off", F.lit(False))
    ).drop("_off")


def gps_track_length(messages: DataFrame) -> DataFrame:
    """Per recording: fixes, ground distance travelled between consecutive fixes, and the
    first and last fix time."""
    fixes = materialize(gps_fixes(messages))
    pairs = consecutive_pairs(with_block(fixes, "log_time", TIME_SPAN), ["source"], ["log_time", "seq"], ["lat", "lon"])
    dist = pairs.groupBy("source").agg(
        F.sum(haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("next_lat"), F.col("next_lon"))).alias("_m")
    )
    per = fixes.groupBy("source").agg(
        F.count(F.lit(1)).alias("fixes"), F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time")
    )
    out = per.join(dist, "source", "left")
    return out.select("source", "fixes", F.coalesce("_m", F.lit(0.0)).alias("metres"), "first_time", "last_time")


def battery_energy(messages: DataFrame) -> DataFrame:
    """Per recording: battery samples, energy drawn (trapezoid rule over power = voltage
    x current, in watt-hours) and peak power."""
    dec = decoded_rows(messages.where(F.col("topic") == "battery/state"))
    s = materialize(distinct_rows(dec.select(
        "source", "seq", "log_time", (P.number_at("voltage") * P.number_at("current")).alias("p")
    )).where(F.col("p").isNotNull()))
    pairs = consecutive_pairs(with_block(s, "log_time", TIME_SPAN), ["source"], ["log_time", "seq"], ["log_time", "p"])
    dt = (F.col("next_log_time") - F.col("prev_log_time")).cast("double") / F.lit(1e9)
    step = F.when(dt > 0, (F.col("prev_p") + F.col("next_p")) / 2 * dt).otherwise(F.lit(0.0))
    energy = pairs.groupBy("source").agg((F.sum(step) / F.lit(3600.0)).alias("_e"))
    per = s.groupBy("source").agg(F.count(F.lit(1)).alias("samples"), F.max("p").alias("peak_w"))
    out = per.join(energy, "source", "left")
    return out.select("source", "samples", F.coalesce("_e", F.lit(0.0)).alias("energy_wh"), "peak_w")


def imu_vibration(messages: DataFrame) -> DataFrame:
    """Per recording and second: accelerometer samples, RMS of the magnitude about its
    mean, and the peak magnitude."""
    dec = decoded_rows(messages.where(F.col("topic") == "imu/raw"))
    x, y, z = P.number_at("accel/x"), P.number_at("accel/y"), P.number_at("accel/z")
    s = distinct_rows(dec.select("source", "seq", "log_time", F.sqrt(x * x + y * y + z * z).alias("m")))
    s = s.where(F.col("m").isNotNull())
    s = s.withColumn("second", floor_div("log_time", NS_PER_SECOND))
    return s.groupBy("source", "second").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_pop("m").alias("rms"), F.max("m").alias("peak")
    )


def parked_locations(messages: DataFrame, max_speed_mps: float = 0.5, cell_deg: float = 0.0005) -> DataFrame:
    """Places where vehicles stand still: fixes reached at under ``max_speed_mps`` from the
    previous fix, snapped to a grid of ``cell_deg`` degrees (about 50 m), one row per cell
    with the fixes, vehicles and recordings seen there and the centre of those fixes.

    A depot can gather a large share of all fixes; the per-cell aggregation combines
    map-side before the shuffle, so that costs one partial row per task.
    """
    fixes = gps_fixes(messages)
    pairs = consecutive_pairs(
        with_block(fixes, "log_time", TIME_SPAN), ["source"], ["log_time", "seq"], ["log_time", "lat", "lon"]
    )
    dt = (F.col("next_log_time") - F.col("prev_log_time")).cast("double") / F.lit(1e9)
    dist = haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("next_lat"), F.col("next_lon"))
    still = pairs.where((dt > 0) & (dist / dt <= F.lit(max_speed_mps))).select(
        "source", F.col("next_log_time").alias("log_time"), F.col("next_lat").alias("lat"), F.col("next_lon").alias("lon")
    )
    still = still.withColumn("vehicle", path_vehicle(F.col("source")))
    cell = F.struct(
        F.floor(F.col("lat") / F.lit(cell_deg)).cast("long").alias("lat_cell"),
        F.floor(F.col("lon") / F.lit(cell_deg)).cast("long").alias("lon_cell"),
    )
    out = still.groupBy(cell.alias("cell")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.approx_count_distinct("vehicle").alias("vehicles"),
        F.approx_count_distinct("source").alias("recordings"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    return out.select("cell.lat_cell", "cell.lon_cell", "fixes", "vehicles", "recordings", "lat", "lon", "first_time", "last_time")
