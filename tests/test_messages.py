"""Message-log queries against a direct walk over the sample tables."""

import os

import pytest

from logweave import queries
from logweave.functions.payload import decode_text
from logweave.operators import messages
from logweave.sources.tables import MESSAGE_SCHEMA


def walk(spark, folder):
    """Distinct messages with their exact decoding, computed row by row."""
    rows = spark.read.parquet(os.path.join(folder, "log_messages.parquet")).collect()
    seen = {}
    for r in rows:
        seen.setdefault((r.source, r.seq), r)
    out = []
    for r in seen.values():
        try:
            text = bytes(r.payload).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        valid, leaves = (False, None) if text is None else decode_text(text)
        cells = [(f"{r.topic}/{x[0]}",) + tuple(x[1:]) for x in (leaves or []) if x[1] != "array"]
        out.append((r, valid, cells))
    return out


def first_types(messages):
    first = {}
    for r, valid, cells in sorted(messages, key=lambda m: (m[0].source, m[0].log_time, m[0].seq)):
        for c in cells:
            if c[0] not in first:
                kind = c[1]
                first[c[0]] = {"bool": "boolean", "float": "double"}.get(
                    kind, ("smallint" if "data[" in c[0] else "int") if kind == "int" else "string")
    return first


def fits(t, kind, long_value):
    if kind == "null":
        return True
    return {
        "boolean": kind == "bool",
        "smallint": kind == "int" and long_value is not None and 0 <= long_value <= 255,
        "int": kind == "int" and long_value is not None and -(2**31) <= long_value < 2**31,
        "double": kind in ("int", "float"),
        "string": kind in ("string", "nested"),
    }[t]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, walk(spark, folder)


def test_payload_validity(spark, sample):
    folder, msgs = sample
    want = {}
    for r, valid, _ in msgs:
        n, bad = want.get(r.topic, (0, 0))
        want[r.topic] = (n + 1, bad + (not valid))
    got = {r.topic: (r.messages, r.invalid) for r in queries.payload_validity(spark, folder).collect()}
    assert got == want


def test_schema_inference(spark, sample):
    folder, msgs = sample
    first = first_types(msgs)
    got = {r.column: (r.data_type, r.position) for r in queries.schema_inference(spark, folder).collect()}
    want = {"log_time": ("bigint", 1), "publish_time": ("bigint", 2)}
    for i, name in enumerate(sorted(first, key=lambda s: s.encode("utf-8"))):
        want[name] = (first[name], i + 3)
    assert got == want


def test_conversion_long_form(spark, sample):
    folder, msgs = sample
    types = first_types(msgs)
    want = set()
    for r, valid, cells in msgs:
        kept = [c for c in cells if c[1] != "null" and fits(types[c[0]], c[1], c[2])]
        for c in kept:
            t = types[c[0]]
            slot = {"smallint": 0, "int": 0, "double": 1, "boolean": 2, "string": 3}[t]
            vals = [None, None, None, None]
            vals[slot] = {0: c[2], 1: c[3], 2: c[4], 3: c[5]}[slot]
            want.add((r.source, r.seq, c[0], *[round(v, 9) if isinstance(v, float) else v for v in vals]))
        if not kept:
            want.add((r.source, r.seq, None, None, None, None, None))
    got = {
        (x.source, x.seq, x.column, x.value_long, round(x.value_double, 9) if x.value_double is not None else None,
         x.value_bool, x.value_text)
        for x in queries.message_log_conversion(spark, folder).collect()
    }
    assert got == want


def test_alignment_merges_last_value_per_field(spark, sample):
    folder, msgs = sample
    files = {r.source: r.vehicle for r in spark.read.parquet(os.path.join(folder, "log_files.parquet")).collect()}
    types = first_types(msgs)
    best = {}
    for r, valid, cells in msgs:
        vehicle = files.get(r.source) or None
        order = (r.source, r.log_time, r.seq)
        kept = [c for c in cells if c[1] != "null" and fits(types[c[0]], c[1], c[2])]
        for c in kept:
            key = (vehicle, r.publish_time, c[0])
            if key not in best or best[key][0] < order:
                t = types[c[0]]
                value = c[2] if t in ("smallint", "int") else c[3] if t == "double" else c[4] if t == "boolean" else c[5]
                best[key] = (order, value)
        if kept:
            key = (vehicle, r.publish_time, "log_time")
            if key not in best or best[key][0] < order:
                best[key] = (order, r.log_time)
    got = {}
    for x in queries.message_log_alignment(spark, folder).collect():
        value = next(v for v in (x.value_long, x.value_double, x.value_bool, x.value_text) if v is not None)
        got[(x.vehicle, x.time, x.column)] = value
    assert got == {k: v for k, (_, v) in best.items()}


def test_widened_schema_fits_every_value(spark, sample):
    folder, msgs = sample
    kinds, ints = {}, {}
    for r, valid, cells in msgs:
        for c in cells:
            kinds.setdefault(c[0], set())
            if c[1] != "null":
                kinds[c[0]].add(c[1])
            if c[1] == "int":
                ints.setdefault(c[0], []).append(c[2])
    want = {"log_time": "bigint", "publish_time": "bigint"}
    for col, ks in kinds.items():
        if not ks:
            t = "string"
        elif ks == {"bool"}:
            t = "boolean"
        elif ks == {"int"}:
            vals = ints[col]
            if None not in vals and "data[" in col and all(0 <= v <= 255 for v in vals):
                t = "smallint"
            elif None not in vals and all(-(2**31) <= v < 2**31 for v in vals):
                t = "int"
            else:
                t = "double" if None in vals else "bigint"
        elif ks <= {"int", "float"}:
            t = "double"
        else:
            t = "string"
        want[col] = t
    got = {r.column: r.data_type for r in queries.widened_schema(spark, folder).collect()}
    assert got == want


def test_latency_quantiles_are_true_values_near_their_rank(spark, sample):
    import math as m

    folder, msgs = sample
    by_topic = {}
    for r, _, _ in msgs:
        by_topic.setdefault(r.topic, []).append(r.log_time - r.publish_time)
    for row in queries.latency_quantiles(spark, folder).collect():
        lat = sorted(by_topic[row.topic])
        n = len(lat)
        assert row.messages == n
        for q, v in ((0.5, row.p50_ns), (0.9, row.p90_ns), (0.99, row.p99_ns)):
            target = m.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(lat) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_widened_types_of_long_integers(spark):
    """Made-up payloads: integers within 64 bits, beyond them, and beyond every double."""
    texts = [
        b'{"a":1,"b":4294967296,"c":18446744073709551616,"d":1' + b"0" * 400 + b',"data":[1],"e":null}',
        b'{"a":2,"b":1,"c":1,"d":1.5,"data":[99999999999999999999],"e":null}',
    ]
    rows = [("s", i, "t", i, i, text) for i, text in enumerate(texts)]
    got = {r.column: r.data_type for r in messages.widened_schema(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert got == {
        "log_time": "bigint", "publish_time": "bigint", "t/a": "int", "t/b": "bigint", "t/c": "double", "t/d": "string",
        "t/data[0]": "double", "t/e": "string",
    }


def test_message_cells(spark, sample):
    folder, msgs = sample
    got = {(r.source, r.seq, r.column): tuple(r)[4:] for r in queries.message_cells(spark, folder).collect()}
    want = {}
    for r, _, cells in msgs:
        for column, kind, n, x, flag, words in cells:
            want[r.source, r.seq, column] = (kind, n, x if kind == "float" else None, flag, words)
    assert str(sorted(got.items())) == str(sorted(want.items()))


def test_type_misfits(spark, sample):
    folder, msgs = sample
    types, want = first_types(msgs), {}
    for r, _, cells in msgs:
        for column, kind, n, *_ in cells:
            if not fits(types[column], kind, n):
                count, first = want.get(column, (0, None))
                at = (r.source, r.log_time, r.seq)
                want[column] = (count + 1, min(first or at, at))
    got = {r.column: (r.data_type, r.misfits, r.first_source, r.first_seq) for r in queries.type_misfits(spark, folder).collect()}
    assert got == {c: (types[c], n, first[0], first[2]) for c, (n, first) in want.items()}


def test_recording_summary(spark, sample):
    folder, msgs = sample
    want = {}
    for r, valid, _ in msgs:
        n, topics, bad, times = want.get(r.source, (0, set(), 0, []))
        want[r.source] = (n + 1, topics | {r.topic}, bad + (not valid), [*times, r.log_time])
    got = {r.source: (r.messages, r.topics, r.invalid, r.first_time, r.last_time) for r in queries.recording_summary(spark, folder).collect()}
    assert got == {s: (n, len(topics), bad, min(times), max(times)) for s, (n, topics, bad, times) in want.items()}


def test_copies_collapse_before_their_cells_become_rows(spark):
    rows = [("a", 1, "t", 5, 6, b'{"x": 1, "y": null, "z": [2.5]}')] * 3 + [("a", 2, "t", 5, 6, b"[]")] * 2
    table = spark.createDataFrame(rows, "source string, seq long, topic string, log_time long, publish_time long, payload binary")
    converted = messages.message_log_conversion(table)
    got = sorted((r.seq, r.column or "", r.value_long, r.value_double) for r in converted.collect())
    assert got == [(1, "t/x", 1, None), (1, "t/z[0]", None, 2.5), (2, "", None, None)]
    plan = converted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")
