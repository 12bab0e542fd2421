"""Decoding and flattening of JSON message payloads.

A payload is *valid* when its bytes are UTF-8 and its whole text, apart from surrounding
white space, is exactly one JSON object. A valid payload flattens to *leaves*:

* objects recurse, joining keys with ``/`` (an empty parent key adds no separator);
* arrays expand one level to ``name[i]``; an element that is itself an object or an
  array is a leaf of kind ``nested`` holding its compact JSON text;
* empty objects and arrays give no leaf;
* when two leaves share a path, the later one in the text wins.

Leaf kinds are ``bool``, ``int`` (an integer literal), ``float`` (a literal with a
fraction or an exponent), ``string``, ``null`` and ``nested``. Every array expanded on the
way also leaves a marker of kind ``array`` at its own path, with its length in
``value_long``, so readers can tell an empty array from a missing key.

Two decoders give the same leaves. The exact one parses each payload with Python's JSON
parser in an Arrow-batched helper. The variant one works in the JVM with Spark's variant
functions; variant parsing cannot decide a few inputs exactly (it rejects duplicate keys,
sorts object keys, which loses the text order that settles path collisions, reads ``1.0``
and a 20-digit integer both as ``DECIMAL(p,0)``, and re-prints nested elements in its own
way), so only the messages that hit one of those cases go through the helper. Validity
alone (:func:`payload_validity_flag`) is decided in the JVM, with the helper only for
payloads the variant parser rejects.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.session import ship_package

LEAF = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value_long", T.LongType()),
        T.StructField("value_double", T.DoubleType()),
        T.StructField("value_bool", T.BooleanType()),
        T.StructField("value_text", T.StringType()),
    ]
)
LEAVES = T.ArrayType(LEAF)
DECODED = T.StructType([T.StructField("valid", T.BooleanType()), T.StructField("leaves", LEAVES)])

# Object levels expanded in the JVM; deeper messages take the Python path.
JVM_DEPTH = 4

_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1
_LONG_INTEGER = re.compile("[0-9]{4000}")


# --------------------------------------------------------------------------- Python path


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def _compact(value) -> str:
    return _storable(json.dumps(value, separators=(",", ":"), ensure_ascii=False))


def _storable(text: str) -> str:
    """JSON escapes can name half a surrogate pair, which UTF-8 cannot hold; it becomes U+FFFD."""
    try:
        text.encode()
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _as_double(value: int) -> float:
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def _leaf(path: str, value):
    if value is None:
        return (path, "null", None, None, None, None)
    if isinstance(value, bool):
        return (path, "bool", None, None, value, None)
    if isinstance(value, int):
        as_long = value if _INT64_MIN <= value <= _INT64_MAX else None
        return (path, "int", as_long, _as_double(value), None, None)
    if isinstance(value, float):
        return (path, "float", None, value, None, None)
    if isinstance(value, str):
        return (path, "string", None, None, None, _storable(value))
    return (path, "nested", None, None, None, _compact(value))


def _last_of_each_key(pairs: list) -> dict:
    """An object whose keys stand where the text has them last, with their last value."""
    found = dict(pairs)
    if len(found) == len(pairs):
        return found
    found = {}
    for key, value in reversed(pairs):
        found.setdefault(key, value)
    return dict(reversed(found.items()))


def _leaves_in_order(fields: dict):
    """Yield ``(path, value, is_array_length)`` in text order. Objects are opened, however
    deep they lie; an array gives its length and its elements, which stay whole."""
    opened = [("", iter(fields.items()))]
    while opened:
        prefix, rest = opened[-1]
        key, value = next(rest, (None, None))
        if key is None:
            opened.pop()
        elif isinstance(value, dict):
            inner = prefix + key
            opened.append((inner and inner + "/", iter(value.items())))
        elif isinstance(value, list):
            yield prefix + key, len(value), True
            yield from ((f"{prefix}{key}[{i}]", element, False) for i, element in enumerate(value))
        else:
            yield prefix + key, value, False


@contextmanager
def _integers_of_any_length():
    """JSON does not limit the digits of an integer, but Python does unless told otherwise."""
    limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        yield
    finally:
        sys.set_int_max_str_digits(limit)


def decode_text(text: str | None):
    """Decode one payload text exactly: ``(valid, leaves)``, or None for a null text.

    A text nested more than about 10,000 levels deep is beyond the parser and not valid.
    """
    if text is None:
        return None
    if len(text) >= 4000 and _LONG_INTEGER.search(text):
        with _integers_of_any_length():
            return _decoded(text)
    return _decoded(text)


_JSON = json.JSONDecoder(parse_constant=_reject_constant)
_REPEATED_KEYS = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=_last_of_each_key)


def _parsed(text: str) -> dict | None:
    """The object that a text holds, or None for an invalid payload."""
    try:
        obj = _JSON.decode(text)
        # Every key has a colon, so a flat object with as many keys as colons repeats none.
        if isinstance(obj, dict) and len(obj) != text.count(":"):
            obj = _REPEATED_KEYS.decode(text)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _flattened(obj: dict) -> tuple[dict, dict]:
    """Array lengths and values by path. The later of two values with one path wins, and takes
    its place in the order."""
    lengths: dict = {}
    values: dict = {}
    for path, value, is_length in _leaves_in_order(obj):
        into = lengths if is_length else values
        into.pop(path, None)
        into[path] = value
    return lengths, values


def _decoded(text: str):
    obj = _parsed(text)
    if obj is None:
        return (False, None)
    lengths, values = _flattened(obj)
    leaves = [(_storable(path), "array", n, None, None, None) for path, n in lengths.items()]
    return (True, leaves + [_leaf(_storable(path), value) for path, value in values.items()])


class _CellReader:
    """Reads many payloads at once into flat lists: a value and the number of its column per cell.

    Messages of a topic repeat a few shapes (the same keys and array lengths), so the columns of
    a shape are worked out once.
    """

    def __init__(self):
        self.columns: list[tuple] = []  # topic and path by number
        self._numbers: dict[tuple, int] = {}
        self._shapes: dict[tuple, list[int] | None] = {}

    def _number(self, topic: str, path: str) -> int:
        column = topic, _storable(path)
        number = self._numbers.setdefault(column, len(self.columns))
        if number == len(self.columns):
            self.columns.append(column)
        return number

    def _shape(self, topic: str, *parts) -> list[int] | None:
        """The columns of a flat object's values, or None if two of them share a path."""
        paths = []
        for part in parts:
            paths += [part] if isinstance(part, str) else [f"{part[0]}[{i}]" for i in range(part[1])]
        return [self._number(topic, p) for p in paths] if len(set(paths)) == len(paths) else None

    def read(self, texts: list, topics: list) -> tuple[np.ndarray, list, np.ndarray]:
        """Column numbers and values of all cells, and the number of cells of each payload."""
        if len(self._numbers) + len(self._shapes) > _REMEMBERED:
            self.__init__()
        with _integers_of_any_length():
            return self._read(texts, topics)

    def _read(self, texts: list, topics: list) -> tuple[np.ndarray, list, np.ndarray]:
        numbers, values, ends = [], [], []
        for text, topic in zip(texts, topics):
            obj = None if text is None else _parsed(text)
            if obj:
                shape, found = [topic], []
                for key, value in obj.items():
                    if value.__class__ is list:
                        shape.append((key, len(value)))
                        found += value
                    elif value.__class__ is dict:
                        shape = None
                        break
                    else:
                        shape.append(key)
                        found.append(value)
                known = None
                if shape is not None:
                    shape = tuple(shape)
                    known = self._shapes[shape] if shape in self._shapes else self._shapes.setdefault(shape, self._shape(*shape))
                if known is None:
                    by_path = _flattened(obj)[1]
                    known, found = [self._number(topic, path) for path in by_path], by_path.values()
                numbers += known
                values += found
            ends.append(len(values))
        return np.array(numbers, dtype=np.int64), values, np.diff(np.array(ends, dtype=np.int64), prepend=0)


#: Columns and shapes that a reader remembers before it starts anew.
_REMEMBERED = 200_000

_KINDS = ("null", "bool", "int", "float", "string", "nested")
_NULL, _BOOL, _INT, _FLOAT, _STRING, _NESTED = range(len(_KINDS))
_KIND_OF = {type(None): _NULL, bool: _BOOL, int: _INT, float: _FLOAT, str: _STRING, list: _NESTED, dict: _NESTED}


def _kinds(values: list) -> np.ndarray:
    return np.fromiter(map(_KIND_OF.__getitem__, map(type, values)), dtype=np.int8, count=len(values))


def _slot(size: int, at: np.ndarray, values, data_type: pa.DataType) -> pa.Array:
    """An array of nulls but for ``values``, which stand at the positions ``at``."""
    index = np.zeros(size, dtype=np.int64)
    index[at] = np.arange(len(at))
    missing = np.ones(size, dtype=bool)
    missing[at] = False
    return pa.array(values, data_type).take(pa.array(index, mask=missing))


def _integers(values: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers as 64-bit ones, whether they are in that range, and as doubles."""
    try:
        whole = np.array(values, dtype=np.int64)
        return whole, np.ones(len(values), dtype=bool), whole.astype(np.float64)
    except OverflowError:
        in_range = np.array([_INT64_MIN <= v <= _INT64_MAX for v in values])
        whole = np.array([v if ok else 0 for v, ok in zip(values, in_range)], dtype=np.int64)
        return whole, in_range, np.array([_as_double(v) for v in values])


_INTEGER_RANGE = {"smallint": (0, 255), "int": (-(2**31), 2**31 - 1), "bigint": (_INT64_MIN, _INT64_MAX)}
_TAKES = {"boolean": _BOOL, "double": _FLOAT, "string": _STRING}


class _CellTyper:
    """Cells of many payloads under a schema, as Arrow arrays."""

    def __init__(self, types: dict[str, str]):
        self._types, self._reader = types, _CellReader()

    def cells(self, texts: list, topics: list) -> tuple[np.ndarray, list[pa.Array]]:
        """The number of cells of each payload, and the fields of all cells (see ``CELLS``)."""
        numbers, values, counts = self._reader.read(texts, topics)
        used, place = np.unique(numbers, return_inverse=True)
        names = [f"{topic}/{path}" for topic, path in map(self._reader.columns.__getitem__, used.tolist())]
        types = [self._types.get(name) for name in names]
        known = np.array([t is not None for t in types], dtype=bool)[place]
        takes = np.array([_TAKES.get(t, -1) for t in types], dtype=np.int8)[place]
        low, high = np.array([_INTEGER_RANGE.get(t, (1, 0)) for t in types], dtype=np.int64).reshape(-1, 2)[place].T

        kinds = _kinds(values)
        # A null fits every column; a column without a type takes nothing.
        fits = np.where(kinds == _NULL, known, takes == np.minimum(kinds, _STRING))
        at = {kind: np.flatnonzero(kinds == kind) for kind in range(len(_KINDS))}
        of = lambda kind: [values[i] for i in at[kind].tolist()]

        ints = at[_INT]
        whole, in_range, as_double = _integers(of(_INT))
        to_double = (takes[ints] == _FLOAT) & np.isfinite(as_double)
        fits[ints] = to_double | in_range & (low[ints] <= whole) & (whole <= high[ints])
        is_long = in_range & ~to_double
        doubles = np.concatenate([at[_FLOAT], ints[to_double]])
        texts_at = np.concatenate([at[_STRING], at[_NESTED]])
        with _integers_of_any_length():
            words = of(_STRING) + list(map(_compact, of(_NESTED)))
        try:
            text = _slot(len(values), texts_at, words, pa.string())
        except UnicodeEncodeError:
            text = _slot(len(values), texts_at, list(map(_storable, words)), pa.string())
        return counts, [
            pa.array(names, pa.string()).take(pa.array(place)), pa.array(_KINDS).take(pa.array(kinds)), pa.array(fits),
            _slot(len(values), ints[is_long], whole[is_long], pa.int64()),
            _slot(len(values), doubles, np.concatenate([np.array(of(_FLOAT), dtype=np.float64), as_double[to_double]]), pa.float64()),
            _slot(len(values), at[_BOOL], of(_BOOL), pa.bool_()), text,
        ]


CELLS = T.ArrayType(T.StructType([
    T.StructField("column", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("fits", T.BooleanType()), *LEAF.fields[2:],
]))


def typed_cells(df: DataFrame, types: dict[str, str], payload_col: str = "payload") -> DataFrame:
    """Decode every payload under a schema, where the rows are: add ``cells``, drop the payload.

    ``types`` maps column names (``topic/path``) to types; it is as large as the wide table is
    wide. A cell has its ``column``, ``kind``, whether it ``fits``, and its value in the slot of
    the column's type. An invalid payload has no cells.
    """
    ship_package(df.sparkSession)
    known = df.sparkSession.sparkContext.broadcast(types)
    typers: list[_CellTyper] = []  # one per task, made there

    @F.arrow_udf(CELLS)
    def cells(texts: pa.Array, topics: pa.Array) -> pa.Array:
        if not typers:
            typers.append(_CellTyper(known.value))
        counts, fields = typers[0].cells(texts.to_pylist(), topics.to_pylist())
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, CELLS.elementType.fieldNames()))

    others = [c for c in df.columns if c != payload_col]
    return df.select(*others, cells.asNondeterministic()(payload_text(F.col(payload_col)), F.col("topic")).alias("cells"))


#: Rows of cells that are passed on together.
_ROWS = 100_000


def _last_by(batch: pa.RecordBatch, key: Sequence[str], order: Sequence[str]):
    """A function that finds the last of a batch's cells per column and message ``key``."""
    ranked = pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in order], null_placement="at_start").to_numpy()
    rank, keys = np.empty(len(ranked), dtype=np.int64), np.zeros(len(ranked), dtype=np.int64)
    rank[ranked] = np.arange(len(ranked))
    for c in key:
        codes = pc.fill_null(batch.column(c).dictionary_encode().indices, -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        keys = np.unique(keys * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]

    def last(messages: np.ndarray, columns: np.ndarray) -> np.ndarray:
        newest_first = np.argsort(-rank[messages], kind="stable")
        found = keys[messages] * (columns.max(initial=0) + 1) + columns
        return np.sort(newest_first[np.unique(found[newest_first], return_index=True)[1]])

    return last


def _cell_rows(types, keep: Sequence[str], fits: bool, also: str | None, always: bool, last_by: tuple | None):
    """Turn messages into a row per cell (see :func:`typed_rows`)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        typer = _CellTyper(types.value)
        for batch in batches:
            counts, (column, kind, fit, *values) = typer.cells(batch.column("text").to_pylist(), batch.column("topic").to_pylist())
            wanted = pc.and_(fit, pc.not_equal(kind, "null")) if fits else pc.invert(fit)
            cells = np.flatnonzero(wanted.to_numpy(zero_copy_only=False))
            messages = np.repeat(np.arange(len(counts)), counts)[cells]
            own = np.arange(len(counts)) if always else np.unique(messages)
            if last_by:
                last = _last_by(batch, *last_by)
                newest = last(messages, column.dictionary_encode().indices.to_numpy()[cells].astype(np.int64))
                cells, messages, own = cells[newest], messages[newest], own[last(own, np.zeros_like(own))]
            for start in range(0, len(cells), _ROWS):
                part = pa.array(cells[start:start + _ROWS])
                yield of(batch, messages[start:start + _ROWS], [a.take(part) for a in (column, *values)])
            if also:
                name = pa.array(np.full(len(own), also, dtype=object), pa.string())
                nulls = [pa.nulls(len(own), a.type) for a in values[1:]]
                yield of(batch, own, [name, batch.column(also).take(pa.array(own)), *nulls])

    def of(batch: pa.RecordBatch, messages: np.ndarray, cells: list[pa.Array]) -> pa.RecordBatch:
        at = pa.array(messages)
        return pa.RecordBatch.from_arrays([*[batch.column(c).take(at) for c in keep], *cells], [*keep, "column", *LEAF.names[2:]])

    return rows


def typed_rows(
    df: DataFrame, types: dict[str, str], keep: Sequence[str], fits: bool = True, also: str | None = None, always: bool = False,
    last_by: tuple[Sequence[str], Sequence[str]] | None = None,
) -> DataFrame:
    """Decode every payload under a schema, where the rows are, into a row per cell: the columns
    ``keep`` of its message, its ``column`` and its value in the slot of the column's type.

    Only cells with a value that fits become rows, or without ``fits`` only those that do not fit.
    ``also`` names an integer column of the messages that is a cell too, of every message with
    other rows or, with ``always``, of every message. With ``last_by``, a key and an order, the
    messages read together give only the last cell of each column per key, so that a merge by
    this key has fewer rows to sort."""
    ship_package(df.sparkSession)
    known = df.sparkSession.sparkContext.broadcast(types)
    schema = T.StructType([*[df.schema[c] for c in keep], T.StructField("column", T.StringType()), *LEAF.fields[2:]])
    others = dict.fromkeys([*keep, *([also] if also else []), *(c for part in last_by or () for c in part)])
    rows = df.select(payload_text(F.col("payload")).alias("text"), "topic", *[c for c in others if c != "topic"])
    return rows.mapInArrow(_cell_rows(known, keep, fits, also, always, last_by), schema)


_FRACTION = r"([:,\[]\s*)-?(?:0|[1-9][0-9]*)\.[0-9]+"
_INTEGER = r"([:,\[]\s*)-?(?:0|[1-9][0-9]*)"
_UNSURE_KEY = r"""\\|"[^"]*[:,\[]\s*-?[0-9][^"]*"\s*:"""


def _first_of_each_form(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first message of each topic and form. Messages of one form differ in their numbers
    only, so they have the same columns and kinds, or are invalid alike.

    Every number gives way to a zero of its kind. That could also change a key that holds a
    number, so all messages of such a form stay, and all with escapes, which can hide a key."""
    forms = pc.replace_substring_regex(batch.column("text"), _FRACTION, r"\10.0")
    forms = pc.replace_substring_regex(forms, _INTEGER, r"\10").dictionary_encode()
    unsure = pc.match_substring_regex(forms.dictionary, _UNSURE_KEY).to_numpy(zero_copy_only=False).astype(bool)
    form = pc.fill_null(forms.indices, len(unsure)).to_numpy().astype(np.int64)
    topic = pc.fill_null(batch.column("topic").dictionary_encode().indices, -1).to_numpy().astype(np.int64) + 1
    keep = np.append(unsure, False)[form]
    keep[np.unique(topic * (len(unsure) + 1) + form, return_index=True)[1]] = True
    return batch.filter(pa.array(keep))


def _first_kinds(order: Sequence[str]):
    """Reduce messages to one row per column, however many there are."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = _CellReader(), {}

        def rows(schema: pa.Schema) -> pa.RecordBatch:
            columns = [(topic, path, kind, *[v for _, v in place]) for (topic, path), (place, kind) in found.items()]
            types = [pa.string()] * 3 + [schema.field(c).type for c in order]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*columns), types)], ["topic", "path", "kind", *order])

        for batch in batches:
            first_rows = pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in order], null_placement="at_start")
            batch = _first_of_each_form(batch.take(first_rows))
            numbers, values, counts = reader.read(batch.column("text").to_pylist(), batch.column("topic").to_pylist())
            columns, cells = np.unique(numbers, return_index=True)
            messages = np.repeat(np.arange(len(counts)), counts)[cells]
            places = zip(*[batch.column(c).take(pa.array(messages)).to_pylist() for c in order])
            for column, cell, values_at in zip(columns.tolist(), cells.tolist(), places):
                place = tuple((v is not None, v) for v in values_at)  # null comes first
                first = found.get(reader.columns[column])
                if first is None or place < first[0]:
                    found[reader.columns[column]] = place, _KINDS[_KIND_OF[type(values[cell])]]
            if len(found) > _FIRST_KINDS:
                yield rows(batch.schema)
                found.clear()
        if found:
            yield rows(batch.schema)

    return find


#: Columns whose first value a task remembers before it passes them on.
_FIRST_KINDS = 100_000


def first_kinds(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``column, kind``: the kind of each column's first value by the columns ``order``.

    Every task reduces its messages to a row per column where it reads them, so only those rows
    are sorted and shuffled.
    """
    ship_package(df.sparkSession)
    types = ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in order)
    firsts = df.select(payload_text(F.col("payload")).alias("text"), "topic", *order).mapInArrow(
        _first_kinds(order), f"topic string, path string, kind string, {types}"
    )
    return firsts.groupBy(F.concat("topic", F.lit("/"), "path").alias("column")).agg(F.min_by("kind", F.struct(*order)).alias("kind"))


# Marked non-deterministic only so the optimizer evaluates it once, in its own step, and
# never copies it into filters or generators; its result depends on its input alone.
_decode_udf = F.udf(decode_text, DECODED, useArrow=True).asNondeterministic()


# ------------------------------------------------------------------------------ JVM path

_OBJ = "try_cast({v} AS MAP<STRING, VARIANT>)"
_ARR = "try_cast({v} AS ARRAY<VARIANT>)"


def _expand_step(items: str) -> str:
    obj = _OBJ.format(v="e.v")
    arr = _ARR.format(v="e.v")
    return (
        f"flatten(transform({items}, e -> CASE "
        f"WHEN NOT e.a AND {obj} IS NOT NULL THEN transform(map_entries({obj}), x -> "
        "named_struct('p', CASE WHEN e.p = '' THEN x.key ELSE concat(e.p, '/', x.key) END, "
        "'v', x.value, 'a', false, 'n', -1)) "
        f"WHEN NOT e.a AND {arr} IS NOT NULL THEN concat("
        f"array(named_struct('p', e.p, 'v', e.v, 'a', true, 'n', size({arr}))), "
        f"transform({arr}, (x, i) -> "
        "named_struct('p', concat(e.p, '[', CAST(i AS STRING), ']'), 'v', x, 'a', true, 'n', -1))) "
        "ELSE array(e) END))"
    )


def _jvm_items(variant: str) -> str:
    items = (
        f"transform(map_entries({_OBJ.format(v=variant)}), x -> "
        "named_struct('p', x.key, 'v', x.value, 'a', false, 'n', -1))"
    )
    for _ in range(JVM_DEPTH):
        items = _expand_step(items)
    return items


_TYPED_LEAF = (
    "transform(items, e -> named_struct("
    "'path', e.p, "
    "'sch', CASE WHEN e.n < 0 THEN schema_of_variant(e.v) END, "
    "'container', e.n < 0 AND (try_cast(e.v AS MAP<STRING, VARIANT>) IS NOT NULL "
    "  OR try_cast(e.v AS ARRAY<VARIANT>) IS NOT NULL), "
    "'a', e.a, 'n', e.n, 'v', e.v))"
)

_LEAF_OF = (
    "transform(typed, e -> named_struct("
    "'path', e.path, "
    "'kind', CASE WHEN e.n >= 0 THEN 'array' WHEN e.sch = 'BOOLEAN' THEN 'bool' "
    "  WHEN e.sch IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN 'int' "
    "  WHEN e.sch = 'DOUBLE' OR e.sch LIKE 'DECIMAL(%' OR e.sch = 'FLOAT' THEN 'float' "
    "  WHEN e.sch = 'STRING' THEN 'string' "
    "  WHEN e.sch = 'VOID' THEN 'null' "
    "  ELSE 'nested' END, "
    "'value_long', CASE WHEN e.n >= 0 THEN CAST(e.n AS BIGINT) "
    "  WHEN e.sch IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN variant_get(e.v, '$', 'bigint') END, "
    "'value_double', CASE WHEN e.n >= 0 THEN NULL WHEN e.sch LIKE 'DECIMAL(%' THEN CAST(to_json(e.v) AS DOUBLE) "
    "  WHEN e.sch IN ('DOUBLE', 'FLOAT', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT') "
    "  THEN variant_get(e.v, '$', 'double') END, "
    "'value_bool', CASE WHEN e.n < 0 AND e.sch = 'BOOLEAN' THEN variant_get(e.v, '$', 'boolean') END, "
    "'value_text', CASE WHEN e.n < 0 AND e.sch = 'STRING' THEN variant_get(e.v, '$', 'string') END))"
)

# A message needs the exact path when variant typing or ordering could differ from the text.
_NEEDS_EXACT = (
    "exists(items, e -> NOT e.a AND e.n < 0 AND (try_cast(e.v AS MAP<STRING, VARIANT>) IS NOT NULL "
    "  OR try_cast(e.v AS ARRAY<VARIANT>) IS NOT NULL)) "
    "OR exists(typed, e -> e.container "
    "  OR (e.sch LIKE 'DECIMAL(%,0)' AND CAST(regexp_extract(e.sch, 'DECIMAL\\\\((\\\\d+)', 1) AS INT) >= 19)) "
    "OR size(array_distinct(transform(filter(items, e -> e.n < 0), e -> e.p))) "
    "  < size(filter(items, e -> e.n < 0))"
)


def payload_text(payload: Column) -> Column:
    """The payload as text, or null when its bytes are not UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def decode_payloads(df: DataFrame, payload_col: str = "payload", method: str = "exact") -> DataFrame:
    """Add ``valid boolean`` and ``leaves array<leaf>`` for every row; drop the payload.

    Invalid payloads get ``valid = false`` and null leaves. Rows keep their other columns.

    ``method="exact"`` (the default) decodes every payload with the Arrow-batched helper:
    it is exact by construction, and measured on 140k sample messages on 8 cores it took
    1.5 s against 3.1 s for the variant path, whose nested lambda functions are
    interpreted rather than compiled. ``method="variant"`` decodes in the JVM and sends
    only the undecidable messages to the helper; both give the same leaves.
    """
    if method == "exact":
        ship_package(df.sparkSession)
        others = [c for c in df.columns if c != payload_col]
        decoded = df.select(*others, _decode_udf(payload_text(F.col(payload_col))).alias("_d"))
        return decoded.select(
            *others,
            F.coalesce(F.col("_d.valid"), F.lit(False)).alias("valid"),
            F.col("_d.leaves").alias("leaves"),
        )
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c != payload_col]
    stage = df.select(*others, payload_text(F.col(payload_col)).alias("_t")).select(
        *others,
        "_t",
        F.expr("try_parse_json(_t)").alias("_v"),
        F.expr("try_parse_json(concat('[', _t, ']')) IS NOT NULL").alias("_whole"),
    )
    stage = stage.select(
        *others,
        "_t",
        "_v",
        F.expr(f"CASE WHEN _v IS NOT NULL AND _whole THEN {_OBJ.format(v='_v')} IS NOT NULL ELSE false END").alias(
            "_obj"
        ),
        F.expr(f"CASE WHEN _v IS NOT NULL AND _whole THEN {_jvm_items('_v')} END").alias("items"),
    )
    stage = stage.select(*others, "_t", "_v", "_obj", "items", F.expr(_TYPED_LEAF).alias("typed"))
    stage = stage.select(
        *others,
        "_obj",
        F.expr(_LEAF_OF).alias("_jvm_leaves"),
        F.expr(f"CASE WHEN _t IS NOT NULL AND (_v IS NULL OR ({_NEEDS_EXACT})) THEN _t END").alias("_exact_in"),
    )
    stage = stage.select(*others, "_obj", "_jvm_leaves", _decode_udf(F.col("_exact_in")).alias("_exact"))
    return stage.select(
        *others,
        F.when(F.col("_exact").isNotNull(), F.col("_exact.valid")).otherwise(F.col("_obj")).alias("valid"),
        F.when(F.col("_exact").isNotNull(), F.col("_exact.leaves"))
        .when(F.col("_obj"), F.col("_jvm_leaves"))
        .alias("leaves"),
    )


def payload_validity_flag(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add only ``valid``; cheaper than :func:`decode_payloads` when leaves are not needed."""
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c != payload_col]
    stage = df.select(*others, payload_text(F.col(payload_col)).alias("_t")).select(
        *others,
        "_t",
        F.expr("try_parse_json(_t)").alias("_v"),
        F.expr("try_parse_json(concat('[', _t, ']')) IS NOT NULL").alias("_whole"),
    )
    stage = stage.select(
        *others,
        F.expr(f"_v IS NOT NULL AND _whole AND {_OBJ.format(v='_v')} IS NOT NULL").alias("_obj"),
        F.expr("CASE WHEN _t IS NOT NULL AND _v IS NULL THEN _t END").alias("_exact_in"),
    )
    stage = stage.select(*others, "_obj", _decode_udf(F.col("_exact_in")).alias("_exact"))
    return stage.select(
        *others,
        F.when(F.col("_exact").isNotNull(), F.col("_exact.valid")).otherwise(F.col("_obj")).alias("valid"),
    )


def explode_cells(decoded: DataFrame, topic_col: str = "topic") -> DataFrame:
    """One row per value leaf, named ``topic/path`` in ``column``; leaf fields become columns.

    Array markers (kind ``array``, ``value_long`` = length) stay out of the cells.
    """
    keep = [c for c in decoded.columns if c not in ("leaves",)]
    values = F.filter("leaves", lambda x: x["kind"] != "array")
    return decoded.select(*keep, F.explode(values).alias("_leaf")).select(
        *keep,
        F.concat(F.col(topic_col), F.lit("/"), F.col("_leaf.path")).alias("column"),
        F.col("_leaf.kind").alias("kind"),
        F.col("_leaf.value_long").alias("value_long"),
        F.col("_leaf.value_double").alias("value_double"),
        F.col("_leaf.value_bool").alias("value_bool"),
        F.col("_leaf.value_text").alias("value_text"),
    )


def leaf(path: str) -> Column:
    """The leaf at ``path`` of a decoded message's ``leaves``, or null when absent."""
    return F.try_element_at(F.filter(F.col("leaves"), lambda x: x["path"] == F.lit(path)), F.lit(1))


def number_at(path: str) -> Column:
    """The value at ``path`` as double when it is a JSON number (int or float), else null."""
    x = leaf(path)
    return F.when(x["kind"].isin("int", "float"), x["value_double"])


def array_at(path: str) -> Column:
    """Elements of the array at ``path`` as leaves in index order; null when the message
    has no array there (an empty array gives an empty list)."""
    marker = F.try_element_at(
        F.filter(F.col("leaves"), lambda x: (x["path"] == F.lit(path)) & (x["kind"] == "array")), F.lit(1)
    )
    prefix = path + "["
    elems = F.filter(
        F.col("leaves"),
        lambda x: x["path"].startswith(prefix) & (x["kind"] != "array") & ~F.substring(x["path"], len(prefix) + 1, 1000).contains("["),
    )
    indexed = F.transform(
        elems,
        lambda x: F.struct(
            F.regexp_extract(x["path"], r"\[(\d+)\]$", 1).cast("int").alias("i"), x.alias("leaf")
        ),
    )
    ordered = F.transform(F.array_sort(indexed), lambda x: x["leaf"])
    return F.when(marker.isNotNull(), ordered)
