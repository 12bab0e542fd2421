"""Sessions and their gaps on small recordings made up for the tests."""

import datetime

from logweave.operators import catalog
from logweave.sources.tables import MESSAGE_SCHEMA, RECORD_SCHEMA

DAY = 86_400_000_000_000
MINUTE = 60_000_000_000
START = 19_800 * DAY


def recordings(spark, times):
    rows = [(source, i, "t", t, t, b"{}") for i, (source, t) in enumerate(times)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    records = spark.createDataFrame(
        [("fleet/a/x.bin", 1, "IMU", 0.0, []), ("fleet/a/x.bin", 2, "IMU", (START + MINUTE) / 1e9, []), ("fleet/a/x.bin", 3, "IMU", float("nan"), [])],
        RECORD_SCHEMA,
    )
    return messages, records, messages.where("false")


def test_a_clock_that_is_not_set_does_not_count(spark):
    tables = recordings(spark, [("fleet/a/1", 0), ("fleet/a/1", START), ("fleet/a/1", -5), ("fleet/a/2", 0)])
    got = {r.source: (r.session, r.session_start, r.session_end) for r in catalog.recording_sessions(*tables).collect()}
    session = ("fleet/a/1", START, START + MINUTE)
    assert got == {"fleet/a/1": session, "fleet/a/x.bin": session}


def test_gaps_and_empty_days(spark):
    times = [("fleet/a/1", START), ("fleet/a/2", START + 3 * DAY), ("fleet/a/3", START + 4 * DAY), ("fleet/b/1", START), ("none", 5), ("nope", 5 + DAY)]
    got = sorted((tuple(r) for r in catalog.session_gaps(*recordings(spark, times)).collect()), key=str)
    day = datetime.date(1970, 1, 1) + datetime.timedelta(days=19_800)
    assert got == sorted([
        ("a", START + MINUTE, START + 3 * DAY, 2, day + datetime.timedelta(days=1), day + datetime.timedelta(days=2)),
        ("a", START + 3 * DAY, START + 4 * DAY, 0, None, None),
        (None, 5, 5 + DAY, 0, None, None),
    ], key=str)
