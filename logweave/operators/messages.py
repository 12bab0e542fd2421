"""Message-log operators: validity, flattened cells, schema inference and typing, the
sparse wide conversion, time alignment and per-recording summaries.

All inputs are DataFrames with the message envelope
``source, seq, topic, log_time, publish_time, payload``. Rows that share
``(source, seq)`` are verbatim copies of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import payload as P
from logweave.functions.scan import prefix_scan, with_block
from logweave.functions.times import NS_PER_SECOND, floor_div
from logweave.session import materialize
from logweave.sources.tables import distinct_rows, spread

ORDER = ("source", "log_time", "seq")
VALUE_COLS = ("value_long", "value_double", "value_bool", "value_text")


def decoded_messages(messages: DataFrame, keep=("source", "seq", "topic", "log_time", "publish_time")) -> DataFrame:
    """Distinct messages with ``valid`` and ``leaves`` in place of the payload."""
    return P.decode_payloads(distinct_rows(messages.select(*keep, "payload"), fixed_parts=True))


def decoded_rows(messages: DataFrame, keep=("source", "seq", "topic", "log_time", "publish_time")) -> DataFrame:
    """Messages decoded where they are read, copies included.

    For queries that keep a few values of each payload: decode here, select the values,
    then de-duplicate (:func:`logweave.sources.tables.distinct_rows`) so that only the
    selected values are shuffled, never the payloads.
    """
    return P.decode_payloads(spread(messages.select(*keep, "payload")))


def payload_validity(messages: DataFrame) -> DataFrame:
    """Per topic: messages, and those whose payload is not exactly one JSON object.

    Copies of a message are verbatim, so validity is decided where the rows are read and
    only the small flagged rows are shuffled for de-duplication, not the payloads.
    """
    flagged = distinct_rows(P.payload_validity_flag(spread(messages.select("source", "seq", "topic", "payload"))))
    return flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )


def message_cells(messages: DataFrame) -> DataFrame:
    """Every flattened leaf of every valid message, named ``topic/path``, with its kind."""
    cells = P.explode_cells(decoded_messages(messages).where("valid"))
    return cells.select(
        "source",
        "seq",
        "topic",
        "column",
        "kind",
        "value_long",
        F.when(F.col("kind") == "float", F.col("value_double")).alias("value_double"),
        "value_bool",
        "value_text",
    )


def _all_cells(messages: DataFrame) -> DataFrame:
    """Every leaf, copies included: a copy does not change a range."""
    return P.explode_cells(decoded_rows(messages, keep=("source", "seq", "topic", "log_time")).where("valid"))


# ----------------------------------------------------------------------------- schemas

FIRST_VALUE_TYPE = (
    "CASE kind WHEN 'bool' THEN 'boolean' "
    "WHEN 'int' THEN CASE WHEN column LIKE '%data[%' THEN 'smallint' ELSE 'int' END "
    "WHEN 'float' THEN 'double' ELSE 'string' END"
)


def _positioned(schema: DataFrame) -> DataFrame:
    """Add ``log_time`` and ``publish_time`` at 1 and 2 and number the rest by name."""
    times = schema.sparkSession.createDataFrame(
        [("log_time", "bigint", 1), ("publish_time", "bigint", 2)], "column string, data_type string, position int"
    )
    # The schema has one row per distinct column, so a single ordered partition is bounded
    # by the width of the table, not by the number of messages.
    numbered = schema.withColumn("position", (F.row_number().over(Window.orderBy("column")) + 2).cast("int"))
    return times.unionByName(numbered.select("column", "data_type", "position"))


def first_value_types(messages: DataFrame) -> DataFrame:
    """``column, data_type``: each column typed by its first leaf in (source, log_time, seq)."""
    first = P.first_kinds(spread(messages.select(*ORDER, "topic", "payload")), ORDER)
    return first.select("column", F.expr(FIRST_VALUE_TYPE).alias("data_type"))


def schema_inference(messages: DataFrame) -> DataFrame:
    """The sparse wide table's schema: every leaf column typed by its first value."""
    return _positioned(first_value_types(messages))


def widened_types(cells: DataFrame) -> DataFrame:
    """``column, data_type``: the narrowest type that holds every non-null value."""
    # One aggregation over all cells: null leaves add no kind, so a column seen only as
    # null ends with no kinds and becomes a string column.
    stats = cells.groupBy("column").agg(
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
        F.min("value_long").alias("lo"),
        F.max("value_long").alias("hi"),
        F.count_if((F.col("kind") == "int") & F.col("value_long").isNull()).alias("long"),
        F.count_if((F.col("kind") == "int") & (F.abs("value_double") == float("inf"))).alias("huge"),
    )
    data_type = F.expr(
        "CASE WHEN huge > 0 THEN 'string' WHEN size(kinds) = 1 AND kinds[0] = 'bool' THEN 'boolean' "
        "WHEN size(kinds) = 1 AND kinds[0] = 'int' THEN "
        "  CASE WHEN long > 0 THEN 'double' WHEN column LIKE '%data[%' AND lo >= 0 AND hi <= 255 THEN 'smallint' "
        "  WHEN lo >= -2147483648 AND hi <= 2147483647 THEN 'int' ELSE 'bigint' END "
        "WHEN array_sort(kinds) = array('float', 'int') OR (size(kinds) = 1 AND kinds[0] = 'float') THEN 'double' "
        "ELSE 'string' END"
    )
    return stats.select("column", data_type.alias("data_type"))


def widened_schema(messages: DataFrame) -> DataFrame:
    """A schema that fits every value: nulls ignored, int → bigint → double → string. A double
    may round a long integer; an integer beyond all doubles makes its column a string."""
    return _positioned(widened_types(_all_cells(messages)))


# ------------------------------------------------------------------------------ typing

def inferred_types(messages: DataFrame) -> dict[str, str]:
    """The type of every column by its first value. The result is as wide as the wide table."""
    return {r["column"]: r["data_type"] for r in first_value_types(messages).collect()}


def converted_messages(messages: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Messages with typed ``cells`` in place of the payload, copies included.

    One scan infers the types, unless they are given, and a second one applies them where the
    rows are read. So no payload is ever shuffled or written.
    """
    types = inferred_types(messages) if types is None else types
    return P.typed_cells(_enveloped(messages), types)


def _enveloped(messages: DataFrame) -> DataFrame:
    return spread(messages.select("source", "seq", "topic", "log_time", "publish_time", "payload"))


def _stored(cell) -> Column:
    return cell["fits"] & (cell["kind"] != "null")


def type_misfits(messages: DataFrame) -> DataFrame:
    """Columns holding values their inferred type cannot take, with the first offender."""
    types = inferred_types(messages)
    bad = P.typed_rows(_enveloped(messages), types, ORDER, fits=False).select(*ORDER, "column").distinct()
    out = bad.groupBy("column").agg(F.count(F.lit(1)).alias("misfits"), F.min(F.struct(*ORDER)).alias("first"))
    schema = messages.sparkSession.createDataFrame(list(types.items()), "column string, data_type string")
    return out.join(schema, "column").select(
        "column", "data_type", "misfits", F.col("first.source").alias("first_source"), F.col("first.seq").alias("first_seq")
    )


def stored_values(converted: DataFrame, copies: bool = False) -> DataFrame:
    """Converted messages as sparse wide rows, in long form: a row per message and non-null
    fitting cell. A message with no such cell keeps one row whose ``column`` is null.

    ``copies`` tells that messages may repeat. Copies are equal in every cell, so they collapse
    as whole messages, before their cells become rows.
    """
    keep = ("source", "seq", "log_time", "publish_time")
    rows = converted.select(*keep, F.filter("cells", _stored).alias("cells"))
    cells = (rows.distinct() if copies else rows).select(*keep, F.explode_outer("cells").alias("_c"))
    return cells.select(*keep, *[F.col(f"_c.{c}").alias(c) for c in ("column", *VALUE_COLS)])


def message_log_conversion(messages: DataFrame) -> DataFrame:
    """All messages as sparse wide rows, in long form (see :func:`stored_values`)."""
    return stored_values(converted_messages(messages), copies=True)


# --------------------------------------------------------------------------- alignment


def tag_vehicle(df: DataFrame, log_files: DataFrame) -> DataFrame:
    """Add ``vehicle``: the catalogue's tag for the row's file, empty or missing as null."""
    tags = distinct_rows(log_files.select("source", "vehicle"), ["source"])
    tagged = df.join(tags.withColumnRenamed("vehicle", "_tag"), "source", "left")
    return tagged.withColumn("vehicle", F.nullif(F.col("_tag"), F.lit(""))).drop("_tag")


def last_value_merge(cells: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per key and column, the value of the last cell by ``order``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key and column
    before the shuffle, so a key that owns many rows costs no more than its distinct
    columns. Tasks sort by the last part of the key first: times differ more than vehicles do,
    and rows mostly arrive in their order.
    """
    winner = F.max_by(F.struct(*VALUE_COLS), F.struct(*order)).alias("_w")
    merged = cells.groupBy(*reversed(key), "column").agg(winner)
    return merged.select(*key, "column", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLS])


def point_cells(messages: DataFrame, empty: bool = False, merged: bool = False) -> DataFrame:
    """What messages add to points at their publish time: a row per message and cell that has a
    value, copies included. Every message with such a cell, or with ``empty``
    every message, also gives its ``log_time`` as an integer field. With ``merged``, messages of a
    source that are read together and share their time are merged already."""
    keep = ("source", "seq", "log_time", "publish_time")
    last_by = (("source", "publish_time"), ("log_time", "seq")) if merged else None
    cells = P.typed_rows(_enveloped(messages), inferred_types(messages), keep, also="log_time", always=empty, last_by=last_by)
    return cells.withColumnRenamed("publish_time", "time")


def message_log_alignment(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """What each vehicle reported, merged to one row per vehicle and publish time.

    Long form: one row per (vehicle, time, column); ``log_time`` is the integer field
    taken from the last message at the key that carried any cell.
    """
    key = ["vehicle", "time"]
    # What is left to merge has few rows per key, so it is sorted once, after the shuffle.
    tagged = tag_vehicle(point_cells(messages, merged=True), log_files).repartition(*key, "column")
    return last_value_merge(tagged, key, ["source", "log_time", "seq"])


# ------------------------------------------------------------------------- state by second

# Seconds of one source that a window numbers together.
SECONDS_SPAN = 4096


def state_timeline(messages: DataFrame) -> DataFrame:
    """The full state of each recording, second by second: for every second with a message, the
    last known value of each column and its age at the end of that second.

    Cells are first reduced to the last one per column and second. Each then holds until the next
    one of its column, so it is spread over the numbers of the seconds in between. The seconds of
    a source are numbered in blocks, so a recording may be longer than a task can hold.
    """
    seconds = messages.select("source", floor_div("log_time", NS_PER_SECOND).alias("second")).distinct()
    numbered = prefix_scan(with_block(seconds, "second", SECONDS_SPAN), ["source"], ["second"], F.lit(1).cast("long"), "number", op="sum")
    numbered = materialize(numbered.select("source", "second", "number"))
    last = numbered.groupBy("source").agg(F.max("number").alias("last_number"))

    timed = _enveloped(messages).withColumn("second", floor_div("log_time", NS_PER_SECOND))
    last_by = (("source", "second"), ("log_time", "seq"))
    cells = P.typed_rows(timed, inferred_types(messages), ("source", "seq", "log_time", "second"), last_by=last_by)
    newest = F.max_by(F.struct("log_time", *VALUE_COLS), F.struct("log_time", "seq")).alias("cell")
    # Tasks sort by these in turn, and rows mostly arrive in the order of time.
    known = cells.groupBy("second", "column", "source").agg(newest)
    # At most one row per second of a recording.
    following = F.lead("number").over(Window.partitionBy("source", "column").orderBy("number"))
    held = known.join(numbered.join(last, "source"), ["source", "second"]).select(
        "source", "column", "cell", "number", F.coalesce(following - 1, "last_number").alias("until")
    )
    spread_out = held.select("source", "column", "cell", F.explode(F.sequence("number", "until")).alias("number"))
    return spread_out.join(numbered, ["source", "number"]).select(
        "source", "second", "column", *[F.col(f"cell.{c}").alias(c) for c in VALUE_COLS],
        ((F.col("second") + 1) * F.lit(NS_PER_SECOND) - F.col("cell.log_time")).alias("age_ns"),
    )


# ---------------------------------------------------------------------------- summaries


def recording_summary(messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per message recording: messages, topics, invalid payloads, time span, vehicle tag."""
    flagged = distinct_rows(P.payload_validity_flag(messages.select("source", "seq", "topic", "log_time", "payload")))
    per = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("topic").alias("topics"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    tags = distinct_rows(log_files.select("source", "vehicle"), ["source"])
    return per.join(tags, "source", "left").select(
        "source", "vehicle", "messages", "topics", "invalid", "first_time", "last_time"
    )


def _scanned_counts(messages: DataFrame) -> DataFrame:
    return distinct_rows(messages.select("source", "seq", "topic")).groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("scanned")
    )


def _summary_counts(channels: DataFrame) -> DataFrame:
    chans = distinct_rows(channels.select("source", "channel_id", "topic", "message_count"), ["source", "channel_id"])
    return chans.groupBy("source", "topic").agg(F.sum("message_count").alias("summary"))


def channel_count_reconciliation(channels: DataFrame, messages: DataFrame) -> DataFrame:
    """Per file and topic: the summary's message count against the messages found."""
    both = _summary_counts(channels).join(_scanned_counts(messages), ["source", "topic"], "full")
    return both.select(
        "source",
        "topic",
        F.col("summary").alias("summary_count"),
        F.coalesce("scanned", F.lit(0)).cast("long").alias("scanned_count"),
        F.when(F.col("summary").isNotNull(), F.col("summary") == F.coalesce("scanned", F.lit(0))).alias("matches"),
    )


def channel_message_counts(channels: DataFrame, messages: DataFrame, log_files: DataFrame) -> DataFrame:
    """Messages per topic and in total, from file summaries where present, else scanned."""
    files = distinct_rows(log_files.where(F.col("format") == "mcap").select("source", "has_summary"), ["source"])
    summary = _summary_counts(channels).join(files.where(F.col("has_summary")), "source").select(
        "topic", F.coalesce("summary", F.lit(0)).alias("n")
    )
    scanned = (
        _scanned_counts(messages)
        .join(files.where(~F.coalesce(F.col("has_summary"), F.lit(False))), "source")
        .select("topic", F.col("scanned").alias("n"))
    )
    topics = (
        distinct_rows(channels.select("source", "channel_id", "topic"), ["source", "channel_id"])
        .select("topic")
        .unionByName(messages.select("topic"))
        .distinct()
        .select("topic", F.lit(0).cast("long").alias("n"))
    )
    counted = summary.unionByName(scanned).unionByName(topics)
    per_topic = counted.groupBy("topic").agg(F.sum("n").cast("long").alias("messages"))
    total = per_topic.agg(F.sum("messages").cast("long").alias("messages")).select(
        F.lit(None).cast("string").alias("topic"), F.coalesce("messages", F.lit(0)).cast("long").alias("messages")
    )
    return per_topic.unionByName(total)


# DuckDB restatements, over views named after the tables.

CHANNEL_COUNT_RECONCILIATION_SQL = """
WITH c AS (SELECT source, topic, sum(message_count) AS summary
           FROM (SELECT DISTINCT ON (source, channel_id) * FROM log_channels) GROUP BY source, topic),
m AS (SELECT source, topic, count(*) AS scanned
      FROM (SELECT DISTINCT ON (source, seq) source, seq, topic FROM log_messages) GROUP BY source, topic)
SELECT coalesce(c.source, m.source) AS source, coalesce(c.topic, m.topic) AS topic,
       CAST(c.summary AS BIGINT) AS summary_count, CAST(coalesce(m.scanned, 0) AS BIGINT) AS scanned_count,
       CASE WHEN c.summary IS NOT NULL THEN c.summary = coalesce(m.scanned, 0) END AS matches
FROM c FULL OUTER JOIN m ON c.source = m.source AND c.topic = m.topic
"""

CHANNEL_MESSAGE_COUNTS_SQL = """
WITH files AS (SELECT DISTINCT ON (source) source, has_summary FROM log_files WHERE format = 'mcap'),
ch AS (SELECT DISTINCT ON (source, channel_id) * FROM log_channels),
summ AS (SELECT ch.topic, coalesce(sum(ch.message_count), 0) AS n FROM ch JOIN files f ON ch.source = f.source
         WHERE f.has_summary GROUP BY ch.source, ch.topic),
scan AS (SELECT m.topic, count(*) AS n
         FROM (SELECT DISTINCT ON (source, seq) source, seq, topic FROM log_messages) m
         JOIN files f ON m.source = f.source WHERE NOT coalesce(f.has_summary, false) GROUP BY m.source, m.topic),
topics AS (SELECT topic FROM ch UNION SELECT topic FROM log_messages),
per AS (SELECT t.topic, CAST(coalesce((SELECT sum(n) FROM summ WHERE summ.topic = t.topic), 0)
                             + coalesce((SELECT sum(n) FROM scan WHERE scan.topic = t.topic), 0) AS BIGINT) AS messages
        FROM topics t)
SELECT topic, messages FROM per
UNION ALL
SELECT NULL, CAST(coalesce(sum(messages), 0) AS BIGINT) FROM per
"""
