"""Flight and fleet reports against plain walks over the tables."""

import math
import os
from collections import defaultdict

import pytest

from logweave import queries
from logweave.sources.tables import Tables

from conftest import normalise


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def logs(spark, folder):
    """Distinct records of each log in order, with their last field of each name."""
    found = defaultdict(dict)
    for r in Tables(spark, folder).flight_records.collect():
        found[r.source][r.seq] = (r.measurement, {f.name: f for f in r.fields}, r.timestamp_s)
    return {source: sorted(records.items()) for source, records in found.items()}


def whole(fields, name):
    f = fields.get(name)
    return f.whole if f and f.kind == "int" else None


def number(fields, name):
    f = fields.get(name)
    x = f.num if f and f.kind == "float" else whole(fields, name)
    return None if x is None or not math.isfinite(x) else float(x)


def position(measurement, fields):
    lat, lon, status = number(fields, "Lat"), number(fields, "Lng"), number(fields, "Status")
    if measurement == "GPS" and None not in (lat, lon, status) and status >= 3 and abs(lat) <= 90 and abs(lon) <= 180:
        return lat, lon


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(h)))


def test_flight_report(spark, folder):
    tags = {r.source: r.vehicle or None for r in Tables(spark, folder).log_files.collect()}
    want = {}
    for source, records in logs(spark, folder).items():
        values = lambda measurement, name: [x for _, (m, f, _) in records if m == measurement and (x := number(f, name)) is not None]
        times = [t for _, (_, f, _) in records if (t := number(f, "TimeUS")) is not None]
        fixes = [(p, f) for _, (m, f, _) in records if (p := position(m, f))]
        of_fixes = lambda name: [x for _, f in fixes if (x := number(f, name)) is not None]
        heights, speeds, volts, used, modes = of_fixes("Alt"), of_fixes("Spd"), values("BAT", "Volt"), values("BAT", "CurrTot"), values("MODE", "Mode")
        want[source] = (
            tags.get(source), (max(times) - min(times)) / 1e6 if times else None,
            math.fsum(metres(a[0], b[0]) for a, b in zip(fixes, fixes[1:])) if fixes else None,
            max(heights) - heights[0] if heights else None, max(speeds, default=None), min(volts, default=None), max(used, default=None),
            sum(a != b for a, b in zip(modes, modes[1:])),
        )
    got = {r.source: tuple(r)[1:] for r in queries.flight_report(spark, folder).collect()}
    assert {s: normalise(v) for s, v in got.items()} == {s: normalise(v) for s, v in want.items()}


def test_flight_event_context(spark, folder):
    want = {}
    for source, records in logs(spark, folder).items():
        mode = volt = None
        fix = (None,) * 4
        for seq, (measurement, fields, _) in records:
            if measurement == "MODE" and whole(fields, "Mode") is not None:
                mode = whole(fields, "Mode")
            if measurement == "BAT" and number(fields, "Volt") is not None:
                volt = number(fields, "Volt")
            if position(measurement, fields):
                fix = (*position(measurement, fields), number(fields, "Alt"), whole(fields, "TimeUS"))
            if measurement in ("MSG", "EV"):
                time, text = whole(fields, "TimeUS"), fields.get("Message")
                age = (time - fix[3]) / 1e6 if None not in (time, fix[3]) else None
                want[source, seq] = (measurement, time, text.text if text and text.kind == "string" else None, whole(fields, "Id"), mode, *fix[:3], age, volt)
    got = {(r.source, r.seq): tuple(r)[2:] for r in queries.flight_event_context(spark, folder).collect()}
    assert {k: normalise(v) for k, v in got.items()} == {k: normalise(v) for k, v in want.items()}


def test_flight_parameter_changes(spark, folder):
    starts = {}
    for source, records in logs(spark, folder).items():
        times = [int(t * 1e9) for _, (_, _, t) in records if t is not None and math.isfinite(t) and 0 < t * 1e9 < 2**63]
        parts = source.split("fleet/")[-1].split("/") if "fleet/" in source else []
        if times and len(parts) > 1 and parts[0]:
            starts[source] = parts[0], min(times)
    held, want = {}, set()
    history = [r for r in queries.parameter_history(spark, folder).collect() if r.source in starts]
    for r in sorted(history, key=lambda r: (starts[r.source][1], r.source)):
        key = starts[r.source][0], r.name
        if key in held and str(held[key][1]) != str(r.first_value):
            want.add((key[0], r.source, r.name, held[key][0], str(held[key][1]), str(r.first_value)))
        held[key] = r.source, r.last_value
    got = {(*tuple(r)[:4], str(r.old_value), str(r.new_value)) for r in queries.flight_parameter_changes(spark, folder).collect()}
    assert got == want


def test_fleet_report(spark, folder):
    t = Tables(spark, folder)
    rows = {r.vehicle: r for r in queries.fleet_report(spark, folder).collect()}
    sources = {r.source for table in (t.log_messages, t.flight_records, t.sensor_frames) for r in table.select("source").distinct().collect()}
    known = {r.vehicle: (r.kind, r.retired) for r in t.vehicles.collect()}
    assert sum(r.recordings for r in rows.values()) == len(sources)
    assert set(known) <= set(rows) and all((r.kind, r.retired) == known.get(v, (None, None)) for v, r in rows.items())
    total = lambda name: sum(r[name] for r in rows.values())
    assert total("track_m") == pytest.approx(sum(r.metres for r in queries.gps_track_length(spark, folder).collect()))
    assert total("flight_m") == pytest.approx(sum(r.distance_m or 0 for r in queries.flight_report(spark, folder).collect()))
    assert total("energy_wh") == pytest.approx(sum(r.energy_wh for r in queries.battery_energy(spark, folder).collect()))
    assert total("invalid_payloads") == sum(r.invalid for r in queries.payload_validity(spark, folder).collect())
    assert total("bad_frames") == queries.serial_checksum_check(spark, folder).where("NOT ok").count()
    assert total("overheats") == queries.engine_overheat_episodes(spark, folder).count()
    sessions = {(r.vehicle, r.session, r.session_start, r.session_end) for r in queries.recording_sessions(spark, folder).collect()}
    assert total("recorded_s") == pytest.approx(sum((end - start) / 1e9 for _, _, start, end in sessions))
