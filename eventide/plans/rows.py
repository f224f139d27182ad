"""Row-wise jobs over readings and sites: maps, filters, routing, partitioning, text building.

``v`` is a reading's value when it spells an integer (optional '-', 1..18 ASCII digits).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.values import strict_int
from eventide.operators import relational
from eventide.operators.udfs import reduce_by_key

_V = "CASE WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN CAST(value AS BIGINT) END"
_DEDUP = "(SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)"


def _with_v(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return tables.readings(spark, root, *cols, "value").withColumn("v", strict_int(F.col("value")))


def map_project(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading: v + 1 and a record of (device_key, v, event_ms)."""
    r = _with_v(spark, root, "reading_id", "device_key", "event_ms")
    return r.select(
        "reading_id",
        (F.col("v") + 1).alias("plus_one"),
        F.struct("device_key", "v", "event_ms").alias("rec"),
    )


MAP_PROJECT_SQL = f"""
SELECT reading_id, v + 1 AS plus_one, {{'device_key': device_key, 'v': v, 'event_ms': event_ms}} AS rec
FROM (SELECT *, {_V} AS v FROM {_DEDUP})
"""


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose integer value is even."""
    r = _with_v(spark, root, "reading_id", "device_key")
    return r.filter(F.pmod(F.col("v"), F.lit(2)) == 0).select("reading_id", "device_key", "v")


FILTER_ROWS_SQL = f"""
SELECT reading_id, device_key, v FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE v % 2 = 0
"""


def split_select(spark: SparkSession, root: str, wanted=("odd",)) -> DataFrame:
    """Tag readings by value parity and keep those whose tags meet ``wanted``."""
    r = _with_v(spark, root, "reading_id")
    return relational.split_select(r, relational.parity_tags(F.col("v")), list(wanted)).select(
        "reading_id", "v", "tags"
    )


SPLIT_SELECT_SQL = f"""
SELECT reading_id, v, ['odd'] AS tags FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE v % 2 <> 0
"""


def connect_comap(spark: SparkSession, root: str) -> DataFrame:
    """Readings and site reports, each side mapped by its own function, merged unmatched."""
    r = _with_v(spark, root, "reading_id").select(
        F.lit("reading").alias("side"), F.col("reading_id").alias("id"), F.col("v").alias("num"),
        F.lit(None).cast("string").alias("text"),
    )
    s = tables.sites(spark, root, "site_event_id", "city").select(
        F.lit("site").alias("side"), F.col("site_event_id").alias("id"), F.lit(None).cast("long").alias("num"),
        F.concat(F.lit("str_"), F.col("city")).alias("text"),
    )
    return r.unionByName(s)


CONNECT_COMAP_SQL = f"""
SELECT 'reading' AS side, reading_id AS id, v AS num, NULL::VARCHAR AS text FROM (SELECT *, {_V} AS v FROM {_DEDUP})
UNION ALL
SELECT 'site', site_event_id, NULL::BIGINT, 'str_' || city FROM sensor_sites
"""


def observe_tap(spark: SparkSession, root: str) -> DataFrame:
    """Counts and value sums before and after the even-value filter, measured in the same run
    that writes the filtered rows to their sink."""
    from eventide.session import work_dir

    r = _with_v(spark, root, "reading_id", "device_key")
    sink = work_dir(spark, "observe_tap")
    return relational.tap_filter_to_sink(
        r, F.pmod(F.col("v"), F.lit(2)) == 0, F.col("v"), sink, ["reading_id", "device_key", "v"]
    )


OBSERVE_TAP_SQL = f"""
WITH r AS (SELECT *, {_V} AS v FROM {_DEDUP})
SELECT 'before' AS stage, count(*) AS n_rows, sum(v)::BIGINT AS total FROM r
UNION ALL
SELECT 'after', count(*), sum(v)::BIGINT FROM r WHERE v % 2 = 0
"""


def partition_custom(spark: SparkSession, root: str) -> DataFrame:
    """Readings placed by a user rule: even values in partition 0, odd in partition 1."""
    r = _with_v(spark, root, "reading_id").filter(F.col("v").isNotNull())
    part = F.when(F.pmod(F.col("v"), F.lit(2)) == 0, F.lit(0)).otherwise(F.lit(1))
    return relational.place_by(r.select("reading_id", "v", part.alias("part")), F.col("part"), 2)


PARTITION_CUSTOM_SQL = f"""
SELECT reading_id, v, CASE WHEN v % 2 = 0 THEN 0 ELSE 1 END AS part
FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE v IS NOT NULL
"""


def broadcast_replicate(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Every reading delivered to each of ``n`` tasks, each copy in its task's partition."""
    r = tables.readings(spark, root, "reading_id", "device_key", "value")
    return relational.replicate(r, n).select("task", "reading_id", "device_key", "value")


BROADCAST_REPLICATE_SQL = f"""
SELECT t.task::INTEGER AS task, reading_id, device_key, value FROM {_DEDUP}, range(4) t(task)
"""


def string_build(spark: SparkSession, root: str) -> DataFrame:
    """Texts and bytes built from reading fields."""
    r = _with_v(spark, root, "reading_id", "device_key", "event_ms")
    key_bytes = F.encode(F.col("device_key"), "UTF-8")
    return r.select(
        "reading_id",
        F.concat(F.lit("str_"), F.col("value")).alias("label"),
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("device_key", "value", "event_ms")]).alias("line"),
        key_bytes.alias("key_bytes"),
        F.decode(key_bytes, "UTF-8").alias("key_back"),
        F.col("v").cast("string").alias("v_text"),
    )


STRING_BUILD_SQL = f"""
SELECT reading_id, 'str_' || value AS label,
       concat_ws(',', coalesce(device_key, ''), coalesce(value, ''), coalesce(CAST(event_ms AS VARCHAR), '')) AS line,
       encode(device_key) AS key_bytes, device_key AS key_back, CAST(v AS VARCHAR) AS v_text
FROM (SELECT *, {_V} AS v FROM {_DEDUP})
"""


def arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Parity, truncating halving, the later clock and a floating ratio per reading."""
    r = _with_v(spark, root, "reading_id", "event_ms", "ingest_ms")
    v = F.col("v")
    return r.select(
        "reading_id",
        (F.pmod(v, F.lit(2)) == 1).alias("odd"),
        F.expr("v div 2").alias("half"),
        F.greatest(F.col("event_ms"), F.col("ingest_ms")).alias("later_ms"),
        (v.cast("double") / F.lit(2.0)).alias("ratio"),
    )


ARITHMETIC_SQL = f"""
SELECT reading_id, v % 2 <> 0 AS odd, CAST(trunc(v / 2) AS BIGINT) AS half,
       greatest(event_ms, ingest_ms) AS later_ms, v / 2.0 AS ratio
FROM (SELECT *, {_V} AS v FROM {_DEDUP})
"""


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Readings and site reports as one stream of device events, every row kept."""
    r = tables.table(spark, root, "sensor_readings", "reading_id", "device_key", "event_ms", "ingest_ms")
    s = tables.table(spark, root, "sensor_sites", "site_event_id", "device_key", "event_ms", "ingest_ms")
    return relational.union_sides(
        {"reading": r.withColumnRenamed("reading_id", "id"), "site": s.withColumnRenamed("site_event_id", "id")}
    ).select("side", "id", "device_key", "event_ms", "ingest_ms")


UNION_ALL_SQL = """
SELECT 'reading' AS side, reading_id AS id, device_key, event_ms, ingest_ms FROM sensor_readings
UNION ALL
SELECT 'site', site_event_id, device_key, event_ms, ingest_ms FROM sensor_sites
"""


def first_n(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` earliest readings in arrival order, with their rank."""
    r = tables.readings(spark, root, "reading_id", "device_key", "value", "event_ms", "ingest_ms")
    return relational.first_n(r, ["ingest_ms", "reading_id"], n, "arrival_rank").select(
        "arrival_rank", "reading_id", "device_key", "value", "event_ms", "ingest_ms"
    )


FIRST_N_SQL = f"""
SELECT row_number() OVER (ORDER BY ingest_ms, reading_id) AS arrival_rank, reading_id, device_key, value, event_ms, ingest_ms
FROM {_DEDUP} ORDER BY ingest_ms, reading_id LIMIT 100
"""


def group_first_n(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` readings of each device in arrival order."""
    r = tables.readings(spark, root, "reading_id", "device_key", "value", "ingest_ms").filter(
        F.col("device_key").isNotNull()
    )
    return relational.group_first_n(r, ["device_key"], [F.col("ingest_ms"), F.col("reading_id")], n).select(
        "device_key", "pos", "reading_id", "value"
    )


GROUP_FIRST_N_SQL = f"""
SELECT device_key, pos, reading_id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY device_key ORDER BY ingest_ms, reading_id)::INTEGER AS pos
  FROM {_DEDUP} WHERE device_key IS NOT NULL) WHERE pos <= 2
"""


def group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, integer values and their sum."""
    r = _with_v(spark, root, "reading_id", "device_key").filter(F.col("device_key").isNotNull())
    return r.groupBy("device_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("n_values"), F.sum("v").alias("total")
    )


GROUP_SUM_SQL = f"""
SELECT device_key, count(*) AS n_rows, count(v) AS n_values, sum(v)::BIGINT AS total
FROM (SELECT *, {_V} AS v FROM {_DEDUP}) WHERE device_key IS NOT NULL GROUP BY device_key
"""


def sort_within_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Readings sorted inside each partition by device ascending, then event time descending,
    then reading_id ascending - a local order, no global sort and no shuffle."""
    r = tables.table(spark, root, "sensor_readings", "reading_id", "device_key", "event_ms", "ingest_ms")
    return r.sortWithinPartitions(F.col("device_key").asc(), F.col("event_ms").desc(), F.col("reading_id").asc())


def rebalance(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Topic messages spread evenly over ``n`` tasks (sizes differ by at most one row)."""
    from eventide.sources import topic

    msgs = topic.read_topic_files(spark, f"{root.rstrip('/')}/speed_topic.parquet")
    return relational.rebalance(msgs, n)


REBALANCE_SQL = "SELECT * FROM speed_topic"


def device_value_step(spark: SparkSession, root: str) -> DataFrame:
    """The step in which each device counts: the greatest common divisor of its integer values."""
    rows = tables.readings(spark, root, "reading_id", "device_key", "value").where("device_key IS NOT NULL")
    steps = rows.select("device_key", F.abs(strict_int(F.col("value"))).alias("value_step"))
    return reduce_by_key(steps, ["device_key"], "value_step", math.gcd)


DEVICE_VALUE_STEP_SQL = """
SELECT device_key, list_reduce(list(abs(CAST(value AS BIGINT))), lambda a, b: gcd(a, b)) AS value_step
FROM (SELECT DISTINCT reading_id, device_key, value FROM sensor_readings)
WHERE device_key IS NOT NULL AND regexp_full_match(value, '-?[0-9]{1,18}') GROUP BY device_key
"""
