"""Text and schema checks on message payloads: status-log search and JSON Schema
conformance."""

from __future__ import annotations

import json
import math
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.functions import payload as P
from logweave.operators.messages import decoded_rows
from logweave.session import ship_package
from logweave.sources.tables import distinct_rows

STATUS_TOPIC = "status/log"


def fold(text: str) -> str:
    """NFC normalisation followed by Unicode case folding."""
    return unicodedata.normalize("NFC", text).casefold()


def _contains_udf(term: str):
    needle = fold(term)

    @F.pandas_udf(T.BooleanType())
    def contains(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else needle in fold(t)).astype("boolean")

    return contains


def status_text_search(messages: DataFrame, term: str = "battery low") -> DataFrame:
    """Status messages whose text contains ``term`` after NFC normalisation and case
    folding on both sides (white space kept as it is)."""
    ship_package(messages.sparkSession)
    dec = decoded_rows(messages.where(F.col("topic") == STATUS_TOPIC)).where("valid")
    text, level = P.leaf("text"), P.leaf("level")
    rows = distinct_rows(dec.select(
        "source", "seq", "log_time",
        F.when(level["kind"] == "string", level["value_text"]).alias("level"),
        F.when(text["kind"] == "string", text["value_text"]).alias("text"),
    )).where(F.col("text").isNotNull())
    return rows.where(_contains_udf(term)(F.col("text")))


# ------------------------------------------------------------------------ JSON Schema

_TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: (isinstance(v, int) and not isinstance(v, bool))
    or (isinstance(v, float) and math.isfinite(v) and v.is_integer()),
}


def _json_equal(a, b) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return type(a) is type(b) and a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_json_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_json_equal(a[k], b[k]) for k in a)
    return type(a) is type(b) and a == b


def satisfies(value, schema) -> bool:
    """Whether ``value`` satisfies ``schema`` for the keywords type, properties, required,
    items, minItems, maxItems, minimum, maximum, enum and maxLength."""
    if schema is True or not isinstance(schema, dict):
        return schema is not False
    kind = schema.get("type")
    if kind is not None:
        kinds = kind if isinstance(kind, list) else [kind]
        if not any(_TYPES.get(k, lambda v: False)(value) for k in kinds):
            return False
    if "enum" in schema and not any(_json_equal(value, e) for e in schema["enum"]):
        return False
    if isinstance(value, dict):
        for name in schema.get("required", []):
            if name not in value:
                return False
        for name, sub in schema.get("properties", {}).items():
            if name in value and not satisfies(value[name], sub):
                return False
    if isinstance(value, list):
        if "minItems" in schema and len(value) < schema["minItems"]:
            return False
        if "maxItems" in schema and len(value) > schema["maxItems"]:
            return False
        if "items" in schema and not all(satisfies(v, schema["items"]) for v in value):
            return False
    if _TYPES["number"](value):
        if "minimum" in schema and value < schema["minimum"]:
            return False
        if "maximum" in schema and value > schema["maximum"]:
            return False
    if isinstance(value, str) and "maxLength" in schema and len(value) > schema["maxLength"]:
        return False
    return True


def _reject(name):
    raise ValueError(name)


def conforms(text: str | None, schema_text: str | None):
    """Conformance of one payload text to one schema text; null without a schema."""
    if schema_text is None:
        return None
    if text is None:
        return False
    try:
        value = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return False
    if not isinstance(value, dict):
        return False
    return satisfies(value, json.loads(schema_text))


_conforms_udf = F.udf(conforms, T.BooleanType(), useArrow=True)


def schema_conformance(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Per message: whether its payload satisfies the JSON Schema its channel declares.

    Schemas join to messages on (source, topic); the schema table has one row per channel,
    so adaptive execution broadcasts it when it is small and splits skewed channels when
    it is not.
    """
    ship_package(messages.sparkSession)
    m = distinct_rows(messages.select("source", "seq", "topic", "payload"))
    chans = distinct_rows(channels.select("source", "channel_id", "topic", "schema_text"), ["source", "channel_id"])
    schemas = chans.groupBy("source", "topic").agg(F.min_by("schema_text", "channel_id").alias("schema_text"))
    joined = m.join(schemas, ["source", "topic"], "left")
    text = P.payload_text(F.col("payload"))
    return joined.select(
        "source", "seq", "topic",
        F.when(F.col("schema_text").isNotNull(), _conforms_udf(text, F.col("schema_text"))).alias("conforms"),
    )
