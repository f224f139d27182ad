"""Where devices were: successive stays in a city, with the readings taken during each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators.history import looking_back

DEVICE = ["device_key"]


def stays_of(reports: DataFrame) -> DataFrame:
    """Runs of reports (``device_key, site_event_id, city, event_ms``) from the same city, numbered per
    device; cities are the same but for case and outer spaces. A run begins where the report before it
    names another city, so neither step needs all reports of a device at once."""
    here = reports.withColumn("place", F.lower(F.trim("city"))).where("place <> ''")
    order = {"ms": "event_ms", "ties": ["site_event_id"]}
    last = F.struct("event_ms", "site_event_id", "place")
    known = looking_back(here, DEVICE, found={"last": (F.max, last)}, with_same_time=False, **order)
    moved = (~F.col("last.place").eqNullSafe(F.col("place"))).cast("long")
    numbered = looking_back(known, DEVICE, found={"stay_no": (F.sum, moved)}, with_same_time=True, **order)
    first = F.min(F.struct("event_ms", "site_event_id", "city"))
    return numbered.groupBy("device_key", "stay_no").agg(first.alias("first"), F.count(F.lit(1)).alias("n_reports")).select(
        "device_key", "stay_no", F.col("first.city").alias("city"), F.col("first.event_ms").alias("from_ms"), "n_reports",
    )


def device_city_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every stay of every device, until the next one begins, with the readings that fall in it."""
    stays = stays_of(tables.sites(spark, root, "site_event_id", "device_key", "city", "event_ms", with_event_time=True))
    following = stays.select("device_key", (F.col("stay_no") - 1).alias("stay_no"), F.col("from_ms").alias("until_ms"))

    readings = tables.readings(spark, root, "reading_id", "device_key", "event_ms", with_event_time=True)
    begun = stays.select("device_key", F.col("from_ms").alias("event_ms"), "stay_no")
    both = readings.unionByName(begun, allowMissingColumns=True).withColumnRenamed("stay_no", "begun")
    placed = looking_back(both, DEVICE, "event_ms", {"stay_no": (F.max, F.col("begun"))}, True)
    taken = placed.where("begun IS NULL AND stay_no IS NOT NULL").groupBy("device_key", "stay_no").agg(F.count(F.lit(1)).alias("n_readings"))

    whole = stays.join(following, ["device_key", "stay_no"], "left").join(taken, ["device_key", "stay_no"], "left")
    return whole.select("device_key", "stay_no", "city", "from_ms", "until_ms", "n_reports",
                        F.coalesce("n_readings", F.lit(0).cast("long")).alias("n_readings"))


DEVICE_CITY_STAYS_SQL = """
WITH s AS (
  SELECT *, lower(trim(city, ' ')) AS place FROM sensor_sites
  WHERE device_key IS NOT NULL AND event_ms IS NOT NULL AND trim(city, ' ') <> ''
), m AS (
  SELECT *, lag(place) OVER w IS DISTINCT FROM place AS moved FROM s WINDOW w AS (PARTITION BY device_key ORDER BY event_ms, site_event_id)
), n AS (
  SELECT *, sum(moved::INT) OVER (PARTITION BY device_key ORDER BY event_ms, site_event_id ROWS UNBOUNDED PRECEDING) AS stay_no FROM m
), t AS (
  SELECT device_key, stay_no, arg_min(city, (event_ms, site_event_id)) AS city, min(event_ms) AS from_ms, count(*) AS n_reports
  FROM n GROUP BY ALL
), u AS (SELECT *, lead(from_ms) OVER (PARTITION BY device_key ORDER BY stay_no) AS until_ms FROM t),
r AS (SELECT DISTINCT reading_id, device_key, event_ms FROM sensor_readings WHERE event_ms IS NOT NULL)
SELECT u.device_key, CAST(stay_no AS BIGINT) AS stay_no, city, from_ms, until_ms, n_reports, count(r.reading_id) AS n_readings
FROM u LEFT JOIN r ON r.device_key = u.device_key AND r.event_ms >= from_ms AND (until_ms IS NULL OR r.event_ms < until_ms)
GROUP BY ALL
"""
