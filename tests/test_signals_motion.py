"""CAN, serial, position, power and vibration queries against a direct walk over the
decoded sample messages."""

import math
import os

import pytest

from logweave import queries
from logweave.functions.payload import decode_text


def decoded(spark, folder, topic_test):
    rows = spark.read.parquet(os.path.join(folder, "log_messages.parquet")).collect()
    seen = {}
    for r in rows:
        if topic_test(r.topic):
            seen.setdefault((r.source, r.seq), r)
    out = []
    for r in seen.values():
        try:
            text = bytes(r.payload).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        valid, leaves = (False, None) if text is None else decode_text(text)
        out.append((r, valid, {x[0]: x for x in leaves or []}))
    return out


def data_array(leaves):
    if "data" not in leaves or leaves["data"][1] != "array":
        return None
    n = leaves["data"][2]
    return [leaves[f"data[{i}]"] for i in range(n)]


def is_byte(x):
    return x[1] == "int" and x[2] is not None and 0 <= x[2] <= 255


def number(leaves, path):
    x = leaves.get(path)
    return x[3] if x is not None and x[1] in ("int", "float") else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_can_signal_decode(spark, folder):
    layouts = spark.read.parquet(os.path.join(folder, "signal_layouts.parquet")).collect()
    by_topic = {}
    for lay in layouts:
        by_topic.setdefault(lay.topic, []).append(lay)
    want = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t in by_topic):
        data = data_array(leaves) if valid else None
        if data is None:
            continue
        for lay in by_topic[r.topic]:
            taken = data[lay.byte_offset:lay.byte_offset + lay.byte_width]
            raw = None
            if len(data) >= lay.byte_offset + lay.byte_width and all(is_byte(x) for x in taken):
                vals = [x[2] for x in taken]
                if lay.byte_order == "little":
                    vals = vals[::-1]
                raw = 0
                for v in vals:
                    raw = raw * 256 + v
                if lay.signed and raw >= 2 ** (8 * lay.byte_width - 1):
                    raw -= 2 ** (8 * lay.byte_width)
            value = None if raw is None else raw * lay.scale + lay.bias
            want[(r.source, r.seq, lay.signal)] = (raw, None if value is None else round(value, 9))
    got = {(x.source, x.seq, x.signal): (x.raw, None if x.value is None else round(x.value, 9))
           for x in queries.can_signal_decode(spark, folder).collect()}
    assert got == want


def test_serial_checksums_and_engine_counter(spark, folder):
    want = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t == "rs232/0x41"):
        data = data_array(leaves) if valid else None
        if data is None:
            continue
        if len(data) >= 2 and all(is_byte(x) for x in data):
            vals = [x[2] for x in data]
            want[(r.source, r.seq)] = (vals[0], tuple(vals[1:-1]), vals[-1], (vals[0] + sum(vals[1:-1])) % 256 == vals[-1])
        else:
            want[(r.source, r.seq)] = (None, None, None, None)
    got = {(x.source, x.seq): (x.cmd, None if x.payload is None else tuple(x.payload), x.checksum, x.ok)
           for x in queries.serial_checksum_check(spark, folder).collect()}
    assert got == want

    frames = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t == "can/0x001"):
        data = data_array(leaves) if valid else None
        if data is not None and len(data) >= 2 and is_byte(data[0]) and is_byte(data[1]):
            frames.setdefault(r.source, []).append((r.seq, data[0][2] * 256 + data[1][2]))
    want = {}
    for source, items in frames.items():
        items.sort()
        lost = repeats = 0
        for (_, a), (_, b) in zip(items, items[1:]):
            d = (b - a) % 65536
            lost += d - 1 if d > 1 else 0
            repeats += d == 0
        want[source] = (len(items), lost, repeats)
    got = {x.source: (x.frames, x.lost, x.repeats) for x in queries.engine_counter_gaps(spark, folder).collect()}
    assert got == want


def test_track_energy_and_vibration(spark, folder):
    fixes = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t == "gps/fix"):
        if not valid:
            continue
        lat, lon, ok = number(leaves, "lat"), number(leaves, "lon"), leaves.get("ok")
        if lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        if ok is not None and ok[1] == "bool" and ok[4] is False:
            continue
        fixes.setdefault(r.source, []).append((r.log_time, r.seq, lat, lon))
    want = {}
    for source, items in fixes.items():
        items.sort()
        metres = 0.0
        for a, b in zip(items, items[1:]):
            p1, p2 = math.radians(a[2]), math.radians(b[2])
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
            metres += 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))
        want[source] = (len(items), round(metres, 3), items[0][0], items[-1][0])
    got = {x.source: (x.fixes, round(x.metres, 3), x.first_time, x.last_time)
           for x in queries.gps_track_length(spark, folder).collect()}
    assert got == want

    samples = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t == "battery/state"):
        v, c = (number(leaves, "voltage"), number(leaves, "current")) if valid else (None, None)
        if v is not None and c is not None:
            samples.setdefault(r.source, []).append((r.log_time, r.seq, v * c))
    want = {}
    for source, items in samples.items():
        items.sort()
        e = sum((a[2] + b[2]) / 2 * (b[0] - a[0]) / 1e9 for a, b in zip(items, items[1:]) if b[0] > a[0]) / 3600
        want[source] = (len(items), round(e, 9), round(max(p for _, _, p in items), 9))
    got = {x.source: (x.samples, round(x.energy_wh, 9), round(x.peak_w, 9))
           for x in queries.battery_energy(spark, folder).collect()}
    assert got == want

    buckets = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t == "imu/raw"):
        xyz = [number(leaves, f"accel/{a}") for a in "xyz"] if valid else [None]
        if all(v is not None for v in xyz):
            buckets.setdefault((r.source, r.log_time // 1_000_000_000), []).append(math.sqrt(sum(v * v for v in xyz)))
    want = {}
    for key, ms in buckets.items():
        mean = sum(ms) / len(ms)
        want[key] = (len(ms), round(math.sqrt(sum((m - mean) ** 2 for m in ms) / len(ms)), 9), round(max(ms), 9))
    got = {(x.source, x.second): (x.n, round(x.rms, 9), round(x.peak, 9))
           for x in queries.imu_vibration(spark, folder).collect()}
    assert got == want


def test_status_search_ignores_the_case_of_the_term(spark, folder):
    from logweave.operators import text
    from logweave.sources.tables import read_table

    msgs = read_table(spark, folder, "log_messages")
    a = {(r.source, r.seq) for r in text.status_text_search(msgs, "LOW").collect()}
    b = {(r.source, r.seq) for r in text.status_text_search(msgs, "low").collect()}
    assert a == b and len(a) > 0


def test_can_frame_validity(spark, folder):
    want = {}
    for r, valid, leaves in decoded(spark, folder, lambda t: t.startswith("can/")):
        data = data_array(leaves) if valid else None
        frames, bad_len, bad_byte, undecodable = want.get((r.source, r.topic), (0, 0, 0, 0))
        frames += 1
        if data is None:
            undecodable += 1
        elif len(data) != 8:
            bad_len += 1
        elif not all(is_byte(x) for x in data):
            bad_byte += 1
        want[(r.source, r.topic)] = (frames, bad_len, bad_byte, undecodable)
    got = {(x.source, x.topic): (x.frames, x.bad_length, x.bad_byte, x.undecodable)
           for x in queries.can_frame_validity(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("limit,min_ns", [(80.0, 5e9), (45.0, 1e8)])
def test_overheat_episodes_from_decoded_values(spark, folder, limit, min_ns):
    from logweave.operators import signals
    from logweave.sources.tables import read_table

    msgs, layouts = read_table(spark, folder, "log_messages"), read_table(spark, folder, "signal_layouts")
    values = {}
    for r in signals.can_signal_decode(msgs, layouts).where("signal = 'coolant_temp' AND value IS NOT NULL").collect():
        values.setdefault(r.source, []).append((r.log_time, r.seq, r.value))
    want = set()
    for source, items in values.items():
        items.sort()
        run = []
        for item in items + [(None, None, None)]:
            if item[2] is not None and item[2] > limit:
                run.append(item)
                continue
            if run and run[-1][0] - run[0][0] >= min_ns:
                want.add((source, run[0][0], run[-1][0], len(run), max(v for _, _, v in run)))
            run = []
    got = {(x.source, x.start_ns, x.end_ns, x.samples, x.peak)
           for x in signals.engine_overheat_episodes(msgs, layouts, limit, min_ns).collect()}
    assert got == want


def test_downsample_and_serial_rates_from_frame_level_results(spark, folder):
    decoded_values = queries.can_signal_decode(spark, folder).where("value IS NOT NULL").collect()
    buckets = {}
    for r in decoded_values:
        buckets.setdefault((r.source, r.signal, r.log_time // 1_000_000_000), []).append(r.value)
    want = {k: (len(v), min(v), max(v), round(sum(v) / len(v), 9)) for k, v in buckets.items()}
    got = {(x.source, x.signal, x.second): (x.n, x.min_value, x.max_value, round(x.avg_value, 9))
           for x in queries.signal_downsample(spark, folder).collect()}
    assert got == want

    import datetime

    rates = {}
    for r in queries.serial_checksum_check(spark, folder).where("ok IS NOT NULL").collect():
        vehicle = r.source.split("fleet/", 1)[1].split("/", 1)[0] if "fleet/" in r.source else None
        day = datetime.date(1970, 1, 1) + datetime.timedelta(days=r.log_time // 86_400_000_000_000)
        frames, bad = rates.get((vehicle, day), (0, 0))
        rates[(vehicle, day)] = (frames + 1, bad + (not r.ok))
    got = {(x.vehicle, x.day): (x.frames, x.bad) for x in queries.serial_error_rates(spark, folder).collect()}
    assert got == rates
