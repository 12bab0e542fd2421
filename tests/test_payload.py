"""Payload decoding: validity, flattening, kinds, and agreement of the JVM and exact paths."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweave.functions import payload as P
from logweave.sources.tables import MESSAGE_SCHEMA


def decode(spark, payloads, method="exact"):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id long, payload binary")
    rows = P.decode_payloads(df, method=method).orderBy("id").collect()
    out = []
    for r in rows:
        leaves = None if r.leaves is None else {x.path: x for x in r.leaves if x.kind != "array"}
        out.append((r.valid, leaves))
    return out


@pytest.mark.parametrize("method", ["exact", "variant"])
def test_flattening_rules(spark, method):
    (a, b, c, d, e) = decode(
        spark,
        [b'{"p":{"x":7},"q":[8,9]}', b'{"p":{},"q":[]}', b'{"p/x":1,"p":{"x":2}}', b'{"q":[{"x":1}]}',
         b'{"":{"a":1},"k":1,"k":2}'],
        method,
    )
    assert a[0] and {k: v.value_long for k, v in a[1].items()} == {"p/x": 7, "q[0]": 8, "q[1]": 9}
    assert b[0] and b[1] == {}
    assert c[0] and c[1]["p/x"].value_long == 2 and len(c[1]) == 1
    assert d[0] and d[1]["q[0]"].kind == "nested" and d[1]["q[0]"].value_text == '{"x":1}'
    assert e[0] and e[1]["a"].value_long == 1 and e[1]["k"].value_long == 2


@pytest.mark.parametrize("method", ["exact", "variant"])
def test_invalid_payloads_keep_their_row(spark, method):
    bad = [b"{broken", b"\xff", b'{"a":1} junk', b'{"a":1}{"b":2}', b"[1,2]", b'{"v": NaN}', b"", b'"text"', b"null"]
    for valid, leaves in decode(spark, bad, method):
        assert valid is False and leaves is None


@pytest.mark.parametrize("method", ["exact", "variant"])
def test_kinds(spark, method):
    [(valid, leaves)] = decode(
        spark, [b' {"metadata":[1],"n":1,"ok":true,"z":null,"f":1.0,"e":1e0,"s":"1","big":12345678901234567890} '], method
    )
    assert valid
    kinds = {k: v.kind for k, v in leaves.items()}
    assert kinds == {"metadata[0]": "int", "n": "int", "ok": "bool", "z": "null", "f": "float", "e": "float",
                     "s": "string", "big": "int"}
    assert leaves["big"].value_long is None and leaves["f"].value_double == 1.0


def test_array_markers_tell_empty_from_missing(spark):
    df = spark.createDataFrame([(0, b'{"data":[]}'), (1, b'{"x":1}'), (2, b'{"data":[3,4]}')], "id long, payload binary")
    rows = P.decode_payloads(df).select("id", P.array_at("data").alias("d")).orderBy("id").collect()
    assert rows[0].d == [] and rows[1].d is None and [x.value_long for x in rows[2].d] == [3, 4]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jvm_path_agrees_with_exact_path(spark, data_root, scale):
    df = spark.read.parquet(os.path.join(data_root, scale, "log_messages.parquet")).select("source", "seq", "payload")
    df = df.withColumn("rid", F.monotonically_increasing_id())
    raw = {r.rid: r.payload for r in df.select("rid", "payload").collect()}
    for r in P.decode_payloads(df.select("rid", "payload"), method="variant").collect():
        try:
            text = raw[r.rid].decode("utf-8")
        except UnicodeDecodeError:
            text = None
        want = (False, None) if text is None else P.decode_text(text)
        assert r.valid == want[0]
        if want[1] is not None:
            assert sorted(map(tuple, r.leaves), key=repr) == sorted(map(tuple, want[1]), key=repr)


def test_odd_payloads_among_good_ones_do_not_stop_a_job(spark):
    """The payloads are made up for the test: half a surrogate pair, numbers beyond a double,
    repeated keys and paths, and an absent key."""
    from pyspark.sql import functions as F

    from logweave.functions import payload as P

    texts = ['{"s":"\\ud800"}', '{"n":[[1e999]]}', '{"n":1' + "0" * 400 + "}", '{"x/y":1,"x":{"y":2},"x/y":3}', '{"value_raw":1.5}']
    rows = [(f"f{i}", i, "t", 1, 1, bytearray(t.encode())) for i, t in enumerate(texts)]
    messages = spark.createDataFrame(rows, "source string, seq long, topic string, log_time long, publish_time long, payload binary")
    got = P.decode_payloads(messages).select("seq", "valid", P.number_at("x/y").alias("xy"), P.number_at("value_raw").alias("raw")).collect()
    assert all(r.valid for r in got)
    assert {r.seq: (r.xy, r.raw) for r in got if r.seq > 2} == {3: (3.0, None), 4: (None, 1.5)}


@pytest.mark.parametrize("method", ["exact", "variant"])
def test_deep_objects_and_long_integers_are_valid(spark, method):
    """Made-up payloads that a parser with limits would refuse."""
    deep = b'{"a":' * 1200 + b"1" + b"}" * 1200
    long = b'{"n":' + b"7" * 5001 + b',"q":[[' + b"8" * 5001 + b"]]}"
    (a, b, c) = decode(spark, [deep, long, b'{"a":' * 50_000 + b"1" + b"}" * 50_000], method)
    assert a[0] and [(k, v.value_long) for k, v in a[1].items()] == [("/".join("a" * 1200), 1)]
    assert b[0] and b[1]["n"].kind == "int" and b[1]["n"].value_long is None and b[1]["n"].value_double == float("inf")
    assert b[1]["q[0]"].value_text == "[" + "8" * 5001 + "]"
    assert c == (False, None)


def test_validity_of_deep_objects_and_long_integers(spark):
    deep = b'{"a":' * 1200 + b"1" + b"}" * 1200
    df = spark.createDataFrame([(deep,), (b'{"n":' + b"7" * 5001 + b"}",), (b"{" * 3000,)], "payload binary")
    assert [r.valid for r in P.payload_validity_flag(df).collect()] == [True, True, False]


def test_a_task_keeps_one_row_per_column(spark):
    """However many messages it reads, so that memory does not grow with the log."""
    rows = [("b", i, i, "t", b'{"x": 1.5, "y": [1, 2]}') for i in range(500)]
    rows += [("a", 7, 3, "t", b'{"x": 1}'), ("a", 7, 2, "t", b'{"x": "first"}'), ("a", 0, 0, "t", b"[]"), ("c", 0, 0, "u", b'{"z": null}')]
    table = spark.createDataFrame(rows, "source string, log_time long, seq long, topic string, payload binary").coalesce(1)
    kinds = P.first_kinds(table, ("source", "log_time", "seq"))
    assert {r.column: r.kind for r in kinds.collect()} == {"t/x": "string", "t/y[0]": "int", "t/y[1]": "int", "u/z": "null"}
    batch = pa.RecordBatch.from_pylist([{"text": p.decode(), "topic": t, "seq": n} for _, _, n, t, p in rows])
    assert [b.num_rows for b in P._first_kinds(["seq"])(iter([batch, batch]))] == [4]


def test_payloads_are_typed_many_at_once():
    """Messages of one shape share their columns. All payloads are made up, some to be odd."""
    texts = [
        '{"a": 1, "q": [1, 300, -1]}', '{"a": 2.5, "q": [2, 3, 4]}', None, "[1]", '{"a": null, "a": true}', '{"q[0]": 7, "q": [8]}',
        '{"o": {"x": "\\ud800"}, "n": ' + "7" * 5001 + "}", '{"q": [[1, "b"]], "new": null}', "{}", '{"a": 9007199254740993, "s": ":"}',
    ]
    types = {"t/a": "double", "t/q[0]": "smallint", "t/q[1]": "smallint", "t/q[2]": "int", "t/o/x": "string", "t/n": "double", "t/s": "boolean"}
    typer = P._CellTyper(types)
    for _ in range(2):  # the second time with all shapes known
        counts, fields = typer.cells(texts, ["t"] * len(texts))
        rows = list(zip(*[f.to_pylist() for f in fields]))
        assert counts.tolist() == [4, 4, 0, 0, 1, 1, 2, 2, 0, 2]
        assert rows == [
            ("t/a", "int", True, None, 1.0, None, None), ("t/q[0]", "int", True, 1, None, None, None),
            ("t/q[1]", "int", False, 300, None, None, None), ("t/q[2]", "int", True, -1, None, None, None),
            ("t/a", "float", True, None, 2.5, None, None), ("t/q[0]", "int", True, 2, None, None, None),
            ("t/q[1]", "int", True, 3, None, None, None), ("t/q[2]", "int", True, 4, None, None, None),
            ("t/a", "bool", False, None, None, True, None), ("t/q[0]", "int", True, 8, None, None, None),
            ("t/o/x", "string", True, None, None, None, "\ufffd"), ("t/n", "int", False, None, None, None, None),
            ("t/q[0]", "nested", False, None, None, None, '[1,"b"]'), ("t/new", "null", False, None, None, None, None),
            ("t/a", "int", True, None, 9007199254740992.0, None, None), ("t/s", "string", False, None, None, None, ":"),
        ]
    assert len(typer._reader._shapes) == 5


def test_messages_that_differ_in_numbers_are_read_once():
    """Made-up payloads, some of them broken."""
    texts = [
        '{"a": 1, "b": [2.5, -3]}', '{"a": -20, "b": [0.25, 0]}', '{"a": 1.0, "b": [2.5, 3]}', '{"a": 01}', '{"a": 1}', None,
        '{"x, 1": 1}', '{"x, 2": 1}', r'{"x, 1\"": 1}', r'{"x, 2\"": 1}', '{"a": "x, 1"}', '{"a": "x, 2"}', '{"a": 1e5}', '{"a": 7}',
    ]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "topic": ["t"] * 13 + ["u"], "seq": range(14)})
    kept = P._first_of_each_form(batch).column("seq").to_pylist()
    assert kept == [0, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13]


def test_only_the_last_cell_of_a_key_is_passed_on(spark):
    rows = [("s", 2, "t", 12, 7, b'{"a":3}'), ("s", 1, "t", 11, 7, b'{"a":2,"b":1.5}'), ("s", 0, "t", 10, 7, b'{"a":1}'), ("s", 3, "t", 13, 8, b"{}")]
    table = spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)
    types, last_by = {"t/a": "int", "t/b": "double"}, (("source", "publish_time"), ("log_time", "seq"))
    read = lambda **how: sorted((r.seq, r.column, r.value_long, r.value_double) for r in P.typed_rows(table, types, ("seq",), **how).collect())
    assert read(last_by=last_by) == [(1, "t/b", None, 1.5), (2, "t/a", 3, None)]
    assert read(last_by=last_by, also="log_time") == [(1, "t/b", None, 1.5), (2, "log_time", 12, None), (2, "t/a", 3, None)]
    assert [r[:2] for r in read(also="log_time", always=True)] == [
        (0, "log_time"), (0, "t/a"), (1, "log_time"), (1, "t/a"), (1, "t/b"), (2, "log_time"), (2, "t/a"), (3, "log_time"),
    ]
