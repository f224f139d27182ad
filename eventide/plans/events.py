"""Event-time jobs over the shared ``events`` table (user actions with a timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import ntz_epoch_ms
from eventide.operators import window_join as wj

DAY_MS = 86_400_000


def timed_events(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Events with ``ts_ms``, their timestamp as epoch milliseconds (UTC)."""
    return tables.table(spark, root, "events", "event_id", "ts", *cols).withColumn("ts_ms", ntz_epoch_ms(F.col("ts")))


def click_purchase_day_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every click and purchase by the same user in the same one-day event-time window."""
    ev = timed_events(spark, root, "user_id", "event_type")
    clicks = ev.filter(F.col("event_type") == "click").select(
        "user_id", F.col("event_id").alias("click_id"), F.col("ts_ms").alias("click_ms"))
    buys = ev.filter(F.col("event_type") == "purchase").select(
        "user_id", F.col("event_id").alias("purchase_id"), F.col("ts_ms").alias("purchase_ms"))
    return wj.window_join(clicks, buys, "user_id", DAY_MS, "click_ms", "purchase_ms").select(
        "user_id", "window_start", "click_id", "purchase_id", "click_ms", "purchase_ms"
    )


CLICK_PURCHASE_DAY_PAIRS_SQL = """
WITH e AS (SELECT event_id, user_id, event_type, (epoch_us(ts) // 1000) AS ts_ms FROM events)
SELECT c.user_id, (c.ts_ms // 86400000) * 86400000 AS window_start, c.event_id AS click_id, p.event_id AS purchase_id,
       c.ts_ms AS click_ms, p.ts_ms AS purchase_ms
FROM e c JOIN e p ON c.user_id = p.user_id AND c.ts_ms // 86400000 = p.ts_ms // 86400000
WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""
