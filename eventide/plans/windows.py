"""Windowed aggregates over the readings: processing-time windows, ordered folds, approximate
statistics and per-city event-time windows.

Readings are deduplicated by reading_id; a value counts when it spells an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.time import utc_day, window_start
from eventide.functions.values import strict_int
from eventide.operators.windows import ordered_average_fold, window_starts

_V = "CASE WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN CAST(value AS BIGINT) END"
_DEDUP = "(SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)"


def _with_v(spark, root, *cols):
    return tables.readings(spark, root, *cols, "value").withColumn("v", strict_int(F.col("value")))


def global_window_sum(spark: SparkSession, root: str, size_ms: int = 2_000) -> DataFrame:
    """Unkeyed sum and count of integer values per 2-second window of arrival time."""
    r = _with_v(spark, root, "reading_id", "ingest_ms").filter(F.col("v").isNotNull())
    out = r.groupBy(window_start(F.col("ingest_ms"), size_ms).alias("window_start")).agg(
        F.sum("v").alias("total"), F.count("v").alias("n_values")
    )
    return out.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "total", "n_values")


GLOBAL_WINDOW_SUM_SQL = f"""
SELECT (ingest_ms // 2000) * 2000 AS window_start, (ingest_ms // 2000) * 2000 + 2000 AS window_end,
       sum(v)::BIGINT AS total, count(v) AS n_values
FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE v IS NOT NULL GROUP BY 1, 2
"""


def gapped_sliding_window(spark: SparkSession, root: str, size_ms: int = 2_000, slide_ms: int = 10_000) -> DataFrame:
    """Per device: readings and value sums over ``size``-long windows starting every ``slide``."""
    r = _with_v(spark, root, "reading_id", "device_key", "ingest_ms").filter(F.col("device_key").isNotNull())
    placed = r.withColumn("window_start", F.explode(window_starts(F.col("ingest_ms"), size_ms, slide_ms)))
    out = placed.groupBy("device_key", "window_start").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("v").alias("total"))
    return out.select("device_key", "window_start", (F.col("window_start") + size_ms).alias("window_end"), "n_rows", "total")


GAPPED_SLIDING_WINDOW_SQL = f"""
SELECT device_key, (ingest_ms // 10000) * 10000 AS window_start, (ingest_ms // 10000) * 10000 + 2000 AS window_end,
       count(*) AS n_rows, sum(v)::BIGINT AS total
FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE device_key IS NOT NULL AND ingest_ms % 10000 < 2000 GROUP BY 1, 2, 3
"""


def window_ordered_fold(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Per device and 10-second arrival window: the order-dependent 'average' fold."""
    r = _with_v(spark, root, "reading_id", "device_key", "ingest_ms").filter(
        F.col("device_key").isNotNull() & F.col("v").isNotNull()
    )
    grouped = r.groupBy("device_key", window_start(F.col("ingest_ms"), size_ms).alias("window_start")).agg(
        F.sort_array(F.collect_list(F.struct("ingest_ms", "reading_id", "v"))).alias("_rows")
    )
    folded = ordered_average_fold(F.transform(F.col("_rows"), lambda x: x["v"]))
    return grouped.select("device_key", "window_start", folded["a"].alias("folded_value"), folded["c"].alias("n_values"))


def lateness_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: rows, largest delay and approximate delay quantiles.

    ``percentile_approx`` keeps a mergeable sketch per day (rank error about n / accuracy), so
    no day's delays are ever gathered in one place.
    """
    r = tables.readings(spark, root, "reading_id", "event_ms", "ingest_ms", with_event_time=True)
    delay = (F.col("ingest_ms") - F.col("event_ms")).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99, 0.999], accuracy)
    out = r.select(utc_day(F.col("ingest_ms")).alias("day"), delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("delay").alias("max_delay_ms"), q.alias("_q")
    )
    return out.select("day", "n_rows", "max_delay_ms",
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99", "p999"))])


def approx_distinct_devices(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per one-hour event-time window: readings and an estimate of distinct devices (HLL++)."""
    r = tables.readings(spark, root, "reading_id", "device_key", "event_ms", with_event_time=True).filter(
        F.col("device_key").isNotNull()
    )
    return r.groupBy(window_start(F.col("event_ms"), 3_600_000).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.approx_count_distinct("device_key", rsd).alias("approx_devices")
    )


def device_cities(spark: SparkSession, root: str) -> DataFrame:
    """device_key -> city of its latest site report (largest event_ms, then site_event_id)."""
    s = tables.sites(spark, root, "site_event_id", "device_key", "city", "event_ms").filter(F.col("device_key").isNotNull())
    return s.groupBy("device_key").agg(
        F.max(F.struct("event_ms", "site_event_id", "city")).getField("city").alias("city")
    )


def sensor_window_stats_by_city(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Per city and one-minute event-time window: readings, devices and value statistics."""
    r = _with_v(spark, root, "reading_id", "device_key", "event_ms").filter(
        F.col("device_key").isNotNull() & F.col("event_ms").isNotNull()
    )
    # Folded per device first: a device with very many readings joins its city with one row a window.
    per_device = r.groupBy("device_key", window_start(F.col("event_ms"), size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum("v").alias("total"),
    )
    return per_device.join(device_cities(spark, root), "device_key", "left").groupBy("city", "window_start").agg(
        F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("n_devices"),
        F.min("low").alias("min_value"), F.max("high").alias("max_value"), F.sum("total").alias("sum_value"),
    )


SENSOR_WINDOW_STATS_BY_CITY_SQL = f"""
WITH c AS (SELECT device_key, city FROM (
             SELECT *, row_number() OVER (PARTITION BY device_key ORDER BY event_ms DESC NULLS LAST, site_event_id DESC) AS rn
             FROM sensor_sites WHERE device_key IS NOT NULL) WHERE rn = 1),
     r AS (SELECT *, {_V} AS v FROM {_DEDUP} WHERE device_key IS NOT NULL AND event_ms IS NOT NULL)
SELECT c.city, (r.event_ms // 60000) * 60000 AS window_start, count(*) AS n_readings,
       count(DISTINCT r.device_key) AS n_devices, min(v) AS min_value, max(v) AS max_value, sum(v)::BIGINT AS sum_value
FROM r LEFT JOIN c USING (device_key) GROUP BY 1, 2
"""
