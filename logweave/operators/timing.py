"""Timing of message logs: publish latency, channel rates, silent gaps and time reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.scan import consecutive_pairs, prefix_scan, with_block
from logweave.sources.tables import distinct_rows

# Order-key span of one scan block: messages are numbered by position in their file.
SEQ_SPAN = 1 << 16
# One minute of log time per scan block for log-time ordered series.
TIME_SPAN = 60_000_000_000


def _latency(messages: DataFrame) -> DataFrame:
    m = distinct_rows(messages.select("source", "seq", "topic", "log_time", "publish_time"))
    return m.withColumn("latency", F.col("log_time") - F.col("publish_time"))


def publish_latency_stats(messages: DataFrame) -> DataFrame:
    """Per topic: messages, min, max and mean delay from publication to recording, and how
    many were published after they were recorded (a skewed clock)."""
    return _latency(messages).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("latency").alias("min_ns"),
        F.max("latency").alias("max_ns"),
        F.avg("latency").alias("avg_ns"),
        F.count_if(F.col("publish_time") > F.col("log_time")).alias("ahead"),
    )


def latency_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact count and approximate 50th, 90th and 99th percentile delays.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across
    tasks, so a topic that holds most messages costs no single task more than its share.
    The rank error is at most ``messages / accuracy``.
    """
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    out = _latency(messages).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return out.select(
        "topic",
        "messages",
        F.col("q")[0].alias("p50_ns"),
        F.col("q")[1].alias("p90_ns"),
        F.col("q")[2].alias("p99_ns"),
    )


def topic_rates(messages: DataFrame) -> DataFrame:
    """Per recording and channel: messages, first and last log time and the mean rate."""
    m = distinct_rows(messages.select("source", "seq", "topic", "log_time"))
    out = m.groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
    )
    span = (F.col("last_time") - F.col("first_time")) / F.lit(1e9)
    return out.withColumn(
        "rate_hz", F.when(F.col("last_time") != F.col("first_time"), (F.col("messages") - 1) / span)
    )


def topic_dropouts(messages: DataFrame, gap_ns: int = 1_000_000_000) -> DataFrame:
    """Silent periods: consecutive messages of one channel more than ``gap_ns`` apart."""
    m = distinct_rows(messages.select("source", "seq", "topic", "log_time"))
    pairs = consecutive_pairs(
        with_block(m, "log_time", TIME_SPAN), ["source", "topic"], ["log_time", "seq"], ["log_time"]
    )
    gap = F.col("next_log_time") - F.col("prev_log_time")
    return pairs.where(gap > F.lit(gap_ns)).select(
        "source",
        "topic",
        F.col("prev_log_time").alias("gap_start"),
        F.col("next_log_time").alias("gap_end"),
        gap.alias("gap_ns_seen"),
    )


def time_reversals(messages: DataFrame) -> DataFrame:
    """Per recording and channel: messages logged earlier than one before them by ``seq``,
    and the largest such step back."""
    m = distinct_rows(messages.select("source", "seq", "topic", "log_time"))
    scanned = prefix_scan(
        with_block(m, "seq", SEQ_SPAN), ["source", "topic"], ["seq"], F.col("log_time"), "high", op="max"
    )
    step = F.col("high") - F.col("log_time")
    return scanned.groupBy("source", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(step > 0).alias("reversals"),
        F.coalesce(F.max(F.when(step > 0, step)), F.lit(0)).cast("long").alias("max_step_ns"),
    )


# DuckDB restatements of the queries above, over views named after the tables.

PUBLISH_LATENCY_STATS_SQL = """
WITH m AS (SELECT DISTINCT ON (source, seq) source, seq, topic, log_time, publish_time FROM log_messages)
SELECT topic, count(*) AS messages, min(log_time - publish_time) AS min_ns, max(log_time - publish_time) AS max_ns,
       avg(log_time - publish_time) AS avg_ns, count(*) FILTER (WHERE publish_time > log_time) AS ahead
FROM m GROUP BY topic
"""

TOPIC_RATES_SQL = """
WITH m AS (SELECT DISTINCT ON (source, seq) source, seq, topic, log_time FROM log_messages),
g AS (SELECT source, topic, count(*) AS messages, min(log_time) AS first_time, max(log_time) AS last_time
      FROM m GROUP BY source, topic)
SELECT *, CASE WHEN last_time <> first_time
          THEN (messages - 1) / ((last_time - first_time) / 1e9) END AS rate_hz FROM g
"""

TOPIC_DROPOUTS_SQL = """
WITH m AS (SELECT DISTINCT ON (source, seq) source, seq, topic, log_time FROM log_messages),
p AS (SELECT source, topic, log_time,
             lead(log_time) OVER (PARTITION BY source, topic ORDER BY log_time, seq) AS nxt FROM m)
SELECT source, topic, log_time AS gap_start, nxt AS gap_end, nxt - log_time AS gap_ns_seen
FROM p WHERE nxt - log_time > 1000000000
"""

TIME_REVERSALS_SQL = """
WITH m AS (SELECT DISTINCT ON (source, seq) source, seq, topic, log_time FROM log_messages),
p AS (SELECT *, max(log_time) OVER (PARTITION BY source, topic ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM m)
SELECT source, topic, count(*) AS messages, count(*) FILTER (WHERE log_time < hi) AS reversals,
       coalesce(max(hi - log_time) FILTER (WHERE log_time < hi), 0) AS max_step_ns
FROM p GROUP BY source, topic
"""
