"""Signs of faulty sensors: unusable values, wrong clocks, gaps and values that are stuck."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.values import strict_int
from eventide.operators.history import looking_back
from eventide.sources.tables_io import materialize

DEVICE = ["device_key"]


def gaps_and_runs(readings: DataFrame) -> DataFrame:
    """Per device, the longest time between neighbouring readings (``device_key, reading_id, event_ms, v``) and
    the longest run of equal ``v``, the earliest of several. Readings without ``v`` neither count nor break a run.

    A run begins where the last value before a reading is another one, so both are found by looking back
    along buckets of a device's time, and no task holds all readings of a device.
    """
    order = {"ms": "event_ms", "ties": ["reading_id"]}
    valued = F.when(F.col("v").isNotNull(), F.struct("event_ms", "reading_id", "v"))
    known = looking_back(readings, DEVICE, found={"before_ms": (F.max, F.col("event_ms")), "last": (F.max, valued)},
                         with_same_time=False, **order)
    begins = (F.col("v").isNotNull() & ~F.col("last.v").eqNullSafe(F.col("v"))).cast("long")
    neighbours = known.select("device_key", "reading_id", "event_ms", "v", (F.col("event_ms") - F.col("before_ms")).alias("gap_ms"), begins.alias("begins"))
    runs = looking_back(materialize(neighbours, "neighbouring_readings"), DEVICE, found={"run_no": (F.sum, F.col("begins"))}, with_same_time=True, **order)
    each = runs.groupBy("device_key", "run_no").agg(
        F.max("gap_ms").alias("gap_ms"), F.count("v").alias("n"), F.max("v").alias("v"),
        F.min(F.when(F.col("v").isNotNull(), F.col("event_ms"))).alias("from_ms"),
    )
    longest = F.max(F.struct("n", (-F.col("run_no")).alias("first"), "v", "from_ms"))
    return each.groupBy("device_key").agg(F.max("gap_ms").alias("longest_gap_ms"), longest.alias("stuck"))


def sensor_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, those without a usable value, without an event time or ahead of their arrival,
    the longest gap between readings and the longest run of one value."""
    readings = tables.readings(spark, root, "reading_id", "device_key", "value", "event_ms", "ingest_ms").where("device_key IS NOT NULL")
    readings = readings.withColumn("v", strict_int("value"))
    counts = readings.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if(F.col("v").isNull()).alias("n_bad_value"),
        F.count_if(F.col("event_ms").isNull()).alias("n_no_time"), F.count_if(F.col("event_ms") > F.col("ingest_ms")).alias("n_ahead"),
    )
    found = gaps_and_runs(readings.select("device_key", "reading_id", "event_ms", "v"))
    return counts.join(found, "device_key", "left").select(
        *counts.columns, "longest_gap_ms", F.coalesce("stuck.n", F.lit(0).cast("long")).alias("stuck_run"),
        F.col("stuck.v").alias("stuck_value"), F.col("stuck.from_ms").alias("stuck_from_ms"),
    )


SENSOR_HEALTH_REPORT_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN CAST(value AS BIGINT) END AS v
  FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id) WHERE device_key IS NOT NULL
), c AS (
  SELECT device_key, count(*) AS n_readings, count(*) - count(v) AS n_bad_value, count(*) - count(event_ms) AS n_no_time,
         count(*) FILTER (WHERE event_ms > ingest_ms) AS n_ahead FROM r GROUP BY device_key
), g AS (
  SELECT device_key, max(gap) AS longest_gap_ms FROM (
    SELECT device_key, event_ms - lag(event_ms) OVER (PARTITION BY device_key ORDER BY event_ms, reading_id) AS gap
    FROM r WHERE event_ms IS NOT NULL) GROUP BY device_key
), b AS (
  SELECT *, v IS DISTINCT FROM lag(v) OVER (PARTITION BY device_key ORDER BY event_ms, reading_id) AS begins
  FROM r WHERE event_ms IS NOT NULL AND v IS NOT NULL
), n AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY device_key ORDER BY event_ms, reading_id ROWS UNBOUNDED PRECEDING) AS run_no FROM b
), s AS (
  SELECT DISTINCT ON (device_key) * FROM (
    SELECT device_key, run_no, count(*) AS n, min(v) AS v, min(event_ms) AS from_ms FROM n GROUP BY device_key, run_no)
  ORDER BY device_key, n DESC, run_no
)
SELECT c.*, longest_gap_ms, coalesce(s.n, 0) AS stuck_run, s.v AS stuck_value, s.from_ms AS stuck_from_ms
FROM c LEFT JOIN g USING (device_key) LEFT JOIN s USING (device_key)
"""
