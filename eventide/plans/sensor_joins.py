"""Joins of sensor readings with site reports on device key and window.

Readings are deduplicated by reading_id. In the event-time joins, rows without an event time
take no part, rows without a key move watermarks but join nothing, and both inputs are merged
in arrival order ``(ingest_ms, readings before sites, id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators import window_join as wj

SIZE_MS = 10_000
JOIN_DELAY_MS = 5_100


def as_sides(readings: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both inputs with the columns of an event-time join; rows without an event time are left out."""
    left = readings.select(F.col("reading_id").alias("id"), "device_key", "event_ms", "ingest_ms",
                           F.col("value").alias("payload"))
    right = sites.select(F.col("site_event_id").alias("id"), "device_key", "event_ms", "ingest_ms",
                         F.col("city").alias("payload"))
    return left.where("event_ms IS NOT NULL"), right.where("event_ms IS NOT NULL")


def _flagged(spark: SparkSession, root: str, delay_ms: int) -> DataFrame:
    r = tables.readings(spark, root, "reading_id", "device_key", "value", "event_ms", "ingest_ms",
                        with_event_time=True)
    s = tables.sites(spark, root, with_event_time=True)
    return wj.merged_loss(*as_sides(r, s), delay_ms, SIZE_MS)


def sensor_site_window_join(spark: SparkSession, root: str, delay_ms: int = JOIN_DELAY_MS) -> DataFrame:
    """Pairs of a kept reading and a kept site report with equal key and 10-second window."""
    pairs = wj.pair_candidates(_flagged(spark, root, delay_ms))
    return pairs.filter(~F.col("l_lost") & ~F.col("r_lost")).select(
        "device_key", "window_start",
        F.col("l_id").alias("reading_id"), F.col("l_payload").alias("value"), F.col("l_ms").alias("reading_ms"),
        F.col("r_id").alias("site_event_id"), F.col("r_payload").alias("city"), F.col("r_ms").alias("site_ms"),
    )


def window_join_loss_audit(spark: SparkSession, root: str, delay_ms: int = JOIN_DELAY_MS) -> DataFrame:
    """Every pair the join finds without lateness, with which side the delay loses."""
    pairs = wj.pair_candidates(_flagged(spark, root, delay_ms))
    return pairs.select(
        F.col("l_id").alias("reading_id"), F.col("r_id").alias("site_event_id"), "device_key", "window_start",
        F.col("l_lost").alias("reading_lost"), F.col("r_lost").alias("site_lost"),
        (~F.col("l_lost") & ~F.col("r_lost")).alias("emitted"),
    )


_MERGED_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) reading_id AS id, device_key, value AS payload, event_ms, ingest_ms, 0 AS side
           FROM sensor_readings WHERE event_ms IS NOT NULL ORDER BY reading_id),
     s AS (SELECT site_event_id AS id, device_key, city AS payload, event_ms, ingest_ms, 1 AS side
           FROM sensor_sites WHERE event_ms IS NOT NULL),
     u AS (SELECT * FROM r UNION ALL SELECT * FROM s),
     o AS (SELECT *, row_number() OVER (ORDER BY ingest_ms, side, id) AS rk,
                  max(CASE WHEN side = 0 THEN event_ms END) OVER (ORDER BY ingest_ms, side, id ROWS UNBOUNDED PRECEDING) AS lmax,
                  max(CASE WHEN side = 1 THEN event_ms END) OVER (ORDER BY ingest_ms, side, id ROWS UNBOUNDED PRECEDING) AS rmax
           FROM u),
     last AS (SELECT max(rk) FILTER (WHERE side = 0) AS ll, max(rk) FILTER (WHERE side = 1) AS lr FROM o),
     f AS (SELECT o.*, (event_ms // 10000) * 10000 AS window_start,
                  least(CASE WHEN rk > ll THEN 9223372036854775807 WHEN lmax IS NULL THEN -9223372036854775808 ELSE lmax - {D} END,
                        CASE WHEN rk > lr THEN 9223372036854775807 WHEN rmax IS NULL THEN -9223372036854775808 ELSE rmax - {D} END)
                    >= (event_ms // 10000) * 10000 + 10000 AS lost
           FROM o, last)
"""

SENSOR_SITE_WINDOW_JOIN_SQL = _MERGED_SQL.replace("{D}", "5100") + """
SELECT a.device_key, a.window_start, a.id AS reading_id, a.payload AS value, a.event_ms AS reading_ms,
       b.id AS site_event_id, b.payload AS city, b.event_ms AS site_ms
FROM f a JOIN f b ON a.side = 0 AND b.side = 1 AND a.device_key = b.device_key AND a.window_start = b.window_start
WHERE NOT a.lost AND NOT b.lost
"""

WINDOW_JOIN_LOSS_AUDIT_SQL = _MERGED_SQL.replace("{D}", "5100") + """
SELECT a.id AS reading_id, b.id AS site_event_id, a.device_key, a.window_start,
       a.lost AS reading_lost, b.lost AS site_lost, NOT a.lost AND NOT b.lost AS emitted
FROM f a JOIN f b ON a.side = 0 AND b.side = 1 AND a.device_key = b.device_key AND a.window_start = b.window_start
"""


def processing_time_window_join(spark: SparkSession, root: str, size_ms: int = 5_000) -> DataFrame:
    """Readings and site reports with equal key in the same 5-second window of arrival time."""
    r = tables.readings(spark, root, "reading_id", "device_key", "event_ms", "ingest_ms").select(
        "reading_id", "device_key", F.col("event_ms").alias("reading_ms"), F.col("ingest_ms").alias("reading_clock")
    )
    s = tables.sites(spark, root, "site_event_id", "device_key", "event_ms", "ingest_ms").select(
        "site_event_id", "device_key", F.col("event_ms").alias("site_ms"), F.col("ingest_ms").alias("site_clock")
    )
    return wj.window_join(r, s, "device_key", size_ms, "reading_clock", "site_clock").select(
        "device_key", "window_start", "reading_id", "site_event_id", "reading_ms", "site_ms"
    )


PROCESSING_TIME_WINDOW_JOIN_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)
SELECT r.device_key, (r.ingest_ms // 5000) * 5000 AS window_start, r.reading_id, s.site_event_id,
       r.event_ms AS reading_ms, s.event_ms AS site_ms
FROM r JOIN sensor_sites s ON r.device_key = s.device_key AND r.ingest_ms // 5000 = s.ingest_ms // 5000
"""
