"""CAN and serial frames: malformed-frame counts, named signal decoding, counters, serial
checksums, and downsampled signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import payload as P
from logweave.functions.scan import consecutive_pairs, prefix_scan, with_block
from logweave.functions.times import NS_PER_SECOND, floor_div, ns_to_date
from logweave.operators.messages import decoded_rows
from logweave.session import materialize
from logweave.sources.tables import distinct_rows, path_vehicle

SEQ_SPAN = 1 << 16
TIME_SPAN = 60_000_000_000
SERIAL_TOPIC = "rs232/0x41"
# Largest signal catalogue broadcast to the frames; a larger one is joined by a shuffle.
MAX_BROADCAST_SIGNALS = 100_000
ENGINE_TOPIC = "can/0x001"


def is_byte(x: Column) -> Column:
    """A data element that is an integer in 0..255."""
    return F.coalesce((x["kind"] == "int") & x["value_long"].between(0, 255), F.lit(False))


def _frames(messages: DataFrame, topic_filter: Column) -> DataFrame:
    """Distinct frames with ``valid`` and the ``data`` array (kind and integer value of
    each element), decoded before de-duplication so payloads are never shuffled."""
    dec = decoded_rows(messages.where(topic_filter), keep=("source", "seq", "topic", "log_time"))
    data = F.transform(P.array_at("data"), lambda x: F.struct(x["kind"].alias("kind"), x["value_long"].alias("value_long")))
    return distinct_rows(dec.select("source", "seq", "topic", "log_time", "valid", data.alias("data")))


def can_frame_validity(messages: DataFrame) -> DataFrame:
    """Per CAN channel and recording: frames, wrong lengths, bad bytes and undecodable."""
    f = _frames(messages, F.col("topic").startswith("can/"))
    has = F.col("valid") & F.col("data").isNotNull()
    bad_len = has & (F.size("data") != 8)
    bad_byte = has & (F.size("data") == 8) & ~F.forall("data", is_byte)
    return f.groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(bad_len).alias("bad_length"),
        F.count_if(bad_byte).alias("bad_byte"),
        F.count_if(~has).alias("undecodable"),
    )


def can_signal_decode(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Named signals from CAN frames: bytes at an offset, either byte order, optionally
    signed, scaled. Frames too short or holding non-bytes give null raw and value.

    The layout table is a catalogue of signal definitions, a few rows per channel; below
    a checked size it is broadcast to the frames, which then never move.
    """
    lay = layouts.select("topic", "signal", "byte_offset", "byte_width", "byte_order", "signed", "scale", "bias", "unit")
    topics = layouts.select("topic").distinct()
    if lay.count() <= MAX_BROADCAST_SIGNALS:
        lay = F.broadcast(lay)
        # A bounded list of channels becomes a literal filter that reaches the scan.
        names = [r.topic for r in topics.collect()]
        frames = _frames(messages, F.col("topic").isin(names))
    else:
        frames = _frames(messages.join(topics, "topic", "left_semi"), F.lit(True))
    frames = frames.where(F.col("valid") & F.col("data").isNotNull()).select("source", "seq", "log_time", "topic", "data")
    j = frames.join(lay, "topic")
    taken = F.slice("data", F.col("byte_offset") + 1, F.col("byte_width"))
    ok = (F.size("data") >= F.col("byte_offset") + F.col("byte_width")) & (F.col("byte_offset") >= 0) & F.forall(taken, is_byte)
    vals = F.transform(taken, lambda x: x["value_long"])
    ordered = F.when(F.col("byte_order") == "little", F.reverse(vals)).otherwise(vals)
    unsigned = F.aggregate(ordered, F.lit(0).cast("long"), lambda acc, b: acc * 256 + b)
    bits = F.col("byte_width") * 8
    full = F.pow(F.lit(2), bits).cast("long")
    signed = F.when(
        F.col("signed") & (unsigned >= F.pow(F.lit(2), bits - 1).cast("long")), unsigned - full
    ).otherwise(unsigned)
    raw = F.when(ok, signed)
    out = j.select("source", "seq", "log_time", "signal", raw.alias("raw"), "scale", "bias", "unit")
    return out.select(
        "source", "seq", "log_time", "signal", "raw",
        (F.col("raw") * F.col("scale") + F.col("bias")).alias("value"), "unit",
    )


def engine_counter_gaps(messages: DataFrame) -> DataFrame:
    """Per recording: engine frames, frames lost and frames repeated, from the 16-bit
    wrapping counter in bytes 0 and 1."""
    f = _frames(messages, F.col("topic") == ENGINE_TOPIC).where(F.col("valid") & F.col("data").isNotNull())
    b0, b1 = F.try_element_at("data", F.lit(1)), F.try_element_at("data", F.lit(2))
    f = materialize(f.where(is_byte(b0) & is_byte(b1)).select(
        "source", "seq", (b0["value_long"] * 256 + b1["value_long"]).alias("counter")
    ))
    frames = f.groupBy("source").agg(F.count(F.lit(1)).alias("frames"))
    pairs = consecutive_pairs(with_block(f, "seq", SEQ_SPAN), ["source"], ["seq"], ["counter"])
    d = F.pmod(F.col("next_counter") - F.col("prev_counter"), F.lit(65536))
    gaps = pairs.groupBy("source").agg(
        F.sum(F.when(d > 1, d - 1).otherwise(0)).cast("long").alias("lost"),
        F.count_if(d == 0).alias("repeats"),
    )
    out = frames.join(gaps, "source", "left")
    return out.select(
        "source", "frames", F.coalesce("lost", F.lit(0)).cast("long").alias("lost"),
        F.coalesce("repeats", F.lit(0)).cast("long").alias("repeats"),
    )


def engine_overheat_episodes(
    messages: DataFrame, layouts: DataFrame, limit: float = 80.0, min_ns: float = 5e9, signal: str = "coolant_temp"
) -> DataFrame:
    """Runs of consecutive decoded values above ``limit`` lasting at least ``min_ns``.

    Consecutive hot values share the count of cool values before them, so that count, a
    blocked running sum, names the run without walking the series in one task.
    """
    v = can_signal_decode(messages, layouts).where((F.col("signal") == signal) & F.col("value").isNotNull())
    v = v.select("source", "seq", "log_time", "value", (F.col("value") > F.lit(limit)).alias("hot"))
    scanned = prefix_scan(
        with_block(v, "log_time", TIME_SPAN), ["source"], ["log_time", "seq"], (~F.col("hot")).cast("long"), "_island", op="sum"
    )
    runs = scanned.where("hot").groupBy("source", "_island").agg(
        F.min("log_time").alias("start_ns"),
        F.max("log_time").alias("end_ns"),
        F.count(F.lit(1)).alias("samples"),
        F.max("value").alias("peak"),
    )
    return runs.where(F.col("end_ns") - F.col("start_ns") >= F.lit(min_ns)).select(
        "source", "start_ns", "end_ns", "samples", "peak"
    )


def signal_downsample(messages: DataFrame, layouts: DataFrame) -> DataFrame:
    """One summary per decoded signal and second of recording: count, range and mean."""
    v = can_signal_decode(messages, layouts).where(F.col("value").isNotNull())
    v = v.withColumn("second", floor_div("log_time", NS_PER_SECOND))
    return v.groupBy("source", "signal", "second").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def serial_checksum_check(messages: DataFrame) -> DataFrame:
    """Serial frames split into command, payload and checksum, flagged when
    ``(cmd + sum(payload)) mod 256`` differs from the checksum."""
    f = _frames(messages, F.col("topic") == SERIAL_TOPIC).where(F.col("valid") & F.col("data").isNotNull())
    good = (F.size("data") >= 2) & F.forall("data", is_byte)
    vals = F.transform("data", lambda x: x["value_long"].cast("int"))
    n = F.size("data")
    cmd = F.when(good, F.element_at(vals, 1))
    checksum = F.when(good, F.element_at(vals, -1))
    body = F.when(good, F.slice(vals, 2, n - 2))
    total = F.aggregate(body, F.lit(0).cast("long"), lambda acc, b: acc + b)
    ok = F.when(good, F.pmod(cmd.cast("long") + total, F.lit(256)) == checksum)
    return f.select("source", "seq", "log_time", cmd.alias("cmd"), body.alias("payload"), checksum.alias("checksum"), ok.alias("ok"))


def serial_error_rates(messages: DataFrame) -> DataFrame:
    """Per vehicle and day: checked serial frames, bad ones and their share."""
    c = serial_checksum_check(messages).where(F.col("ok").isNotNull())
    c = c.select(path_vehicle(F.col("source")).alias("vehicle"), ns_to_date("log_time").alias("day"), "ok")
    out = c.groupBy("vehicle", "day").agg(F.count(F.lit(1)).alias("frames"), F.count_if(~F.col("ok")).alias("bad"))
    return out.withColumn("bad_share", F.col("bad") / F.col("frames"))
