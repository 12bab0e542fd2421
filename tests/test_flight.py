"""Flight-log loading: filters, nanosecond times, unique times and points."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.functions.scan import BLOCK
from logweave.operators import flight
from logweave.sources.tables import RECORD_SCHEMA

from pyspark.sql import functions as F


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def f(name, kind, num=None, whole=None, text=None):
    return (name, kind, num, whole, text)


def sequential(ts):
    out, last = [], None
    for t in ts:
        last = t if last is None else max(t, last + 1)
        out.append(last)
    return out


def test_unique_time_follows_the_high_water_mark(spark):
    ts = [100, 100, 100, 101, 90, 200, 200]
    df = spark.createDataFrame([("a", i, "IMU", t) for i, t in enumerate(ts)], "source string, seq long, measurement string, t long")
    for span in (1, 3, 1 << 20):
        got = [r.unique_time for r in flight.unique_times(df, span).orderBy("seq").collect()]
        assert got == [100, 101, 102, 103, 104, 200, 201]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60), st.integers(min_value=1, max_value=9))
def test_unique_time_laws(spark, ts, span):
    df = spark.createDataFrame([("a", i * 2, "X", t) for i, t in enumerate(ts)], "source string, seq long, measurement string, t long")
    got = [r.unique_time for r in flight.unique_times(df, span).orderBy("seq").collect()]
    assert got == sequential(ts)
    assert all(b > a for a, b in zip(got, got[1:]))
    assert all(u >= t for u, t in zip(got, ts))
    again = spark.createDataFrame([("a", i * 2, "X", u) for i, u in enumerate(got)], "source string, seq long, measurement string, t long")
    assert [r.unique_time for r in flight.unique_times(again, span).orderBy("seq").collect()] == got


def sample_records(spark):
    # Records made up for the test, one per edge case.
    return records(
        spark,
        [
            ("log", 0, "FMT", 1.0, [f("Name", "string", text="PARM")]),
            ("log", 1, "PARM", 1.0, [f("Name", "string", text="A"), f("Value", "float", num=1.5), f("mavpackettype", "string", text="PARM")]),
            ("log", 2, "PARM", 1.0, [f("Name", "string", text="B"), f("Value", "null")]),
            ("log", 3, "IMU", 1.0, [f("AccX", "float", num=0.25)]),
            ("log", 4, "PARM", 0.5, [f("Name", "string", text="C"), f("Value", "float", num=2.0)]),
            ("log", 5, "GPS", None, [f("Alt", "float", num=10.0)]),
            ("log", 6, "ATT", 2.0, [f("Raw", "array", text="[1,2]")]),
            ("log", 6, "ATT", 2.0, [f("Raw", "array", text="[1,2]")]),
            ("log", 7, "GPS", float("nan"), [f("Alt", "float", num=11.0)]),
        ],
    )


def test_points_of_a_log(spark):
    files = spark.createDataFrame([("log", "")], "source string, vehicle string")
    pts = flight.flight_log_load(sample_records(spark), files).collect()
    got = sorted((r.measurement, r.vehicle, r.time, r.field, r.kind) for r in pts)
    assert got == [
        ("ATT", None, 2000000000, "_placeholder", "int"),
        ("IMU", None, 1000000000, "AccX", "float"),
        ("PARM", None, 1000000000, "Name", "string"),
        ("PARM", None, 1000000000, "Value", "float"),
        ("PARM", None, 1000000001, "Name", "string"),
        ("PARM", None, 1000000002, "Name", "string"),
        ("PARM", None, 1000000002, "Value", "float"),
    ]


def test_point_counts(spark):
    rows = flight.flight_point_counts(sample_records(spark)).collect()
    got = {r.measurement: (r.points, r.rank) for r in rows}
    assert got == {"PARM": (3, 1), "IMU": (1, 2), "ATT": (1, 3), None: (5, 0)}
    empty = flight.flight_point_counts(records(spark, [])).collect()
    assert [(r.measurement, r.points, r.rank) for r in empty] == [(None, 0, 0)]


def test_seconds_to_nanos_keeps_double_rounding(spark):
    df = spark.createDataFrame([(1705312800.000001,)], "timestamp_s double")
    assert df.select(flight.seconds_to_nanos()).first()[0] == 1705312800000001024


def test_mode_segments_and_parameter_history(spark):
    rows = [
        ("log", 0, "MODE", 1.0, [f("Mode", "int", whole=1)]),
        ("log", 1, "MODE", 2.0, [f("Mode", "int", whole=1)]),
        ("log", 2, "PARM", 2.5, [f("Name", "string", text="P"), f("Value", "int", whole=3)]),
        ("log", 3, "MODE", 3.0, [f("Mode", "int", whole=4)]),
        ("log", 4, "PARM", 3.5, [f("Name", "string", text="P"), f("Value", "float", num=3.0)]),
        ("log", 5, "PARM", 4.0, [f("Name", "string", text="P"), f("Value", "float", num=5.0)]),
        ("log", 6, "IMU", 9.0, [f("AccX", "float", num=1.0)]),
    ]
    seg = flight.flight_mode_segments(records(spark, rows)).orderBy("index").collect()
    assert [(r["index"], r.mode, r.start_ns, r.end_ns, r.records) for r in seg] == [
        (0, 1, 1000000000, 3000000000, 2),
        (1, 4, 3000000000, 9000000000, 1),
    ]
    [p] = flight.parameter_history(records(spark, rows)).collect()
    assert (p.settings, p.first_value, p.last_value, p.changes) == (3, 3.0, 5.0, 1)


def test_fields_are_shuffled_before_they_are_sorted(spark, capsys):
    """The tasks that make times unique hold sorted records already."""
    log_files = spark.createDataFrame([("a", "v")], "source string, vehicle string")
    flight.flight_log_load(records(spark, [("a", 0, "IMU", 1.0, [f("x", "int", whole=1)])]), log_files).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("partial_max_by") < plan.index("REPARTITION_BY_COL")


def test_copies_are_dropped_after_the_shuffle(spark, monkeypatch):
    """Before it, one task would sort all the records it reads, fields and all."""
    monkeypatch.setattr(flight, "materialize", lambda df: df)
    records = spark.createDataFrame([("a", 1, "IMU", 1.0, [])] * 2 + [("a", 2, "IMU", 2.0, [])], RECORD_SCHEMA)
    kept = flight.timed_records(records)
    assert sorted((r.seq, r.t) for r in kept.collect()) == [(1, 10**9), (2, 2 * 10**9)]
    plan = kept._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")
