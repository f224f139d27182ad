"""Loading the input tables and the clean-up every job starts from.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers select only the columns
a job needs, so the scan's ``ReadSchema`` stays narrow, and filters written after them are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def once_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id, which must be among the columns. Repeated deliveries are exact copies, so
    distinct rows are distinct ids.

    Plans as a hash aggregate with a map-side partial step, so a reading delivered many times
    is collapsed before the shuffle.
    """
    if id_col not in df.columns:
        raise ValueError(f"{id_col} is not among the columns {df.columns}")
    return df.distinct()


def readings(spark: SparkSession, root: str, *columns: str, with_event_time: bool = False) -> DataFrame:
    """Sensor readings, each reading_id once; optionally only rows with an event time."""
    cols = columns or ("reading_id", "source_task", "device_key", "value", "event_ms", "ingest_ms")
    df = table(spark, root, "sensor_readings", *cols)
    if with_event_time:
        df = df.filter(F.col("event_ms").isNotNull())
    return once_per_id(df, "reading_id")


def sites(spark: SparkSession, root: str, *columns: str, with_event_time: bool = False) -> DataFrame:
    cols = columns or ("site_event_id", "device_key", "city", "event_ms", "ingest_ms")
    df = table(spark, root, "sensor_sites", *cols)
    if with_event_time:
        df = df.filter(F.col("event_ms").isNotNull())
    return df


def actions(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Engagement actions, each action_id once, with ``kind`` = trimmed, lower-cased action."""
    cols = columns or ("action_id", "user_id", "feed_id", "action", "action_ms")
    df = once_per_id(table(spark, root, "feed_actions", *cols), "action_id")
    if "action" in df.columns:
        df = df.withColumn("kind", F.lower(F.trim(F.col("action"))))
    return df
