"""Windows of a stream whose own watermark loses late readings, and their repair afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators import lateness
from eventide.operators.scan import prefix_scan
from eventide.plans.event_time import DELAY_MS, SIZE_MS
from eventide.session import settings, work_dir
from eventide.sources.tables_io import materialize
from eventide.sources.versions import VersionedTable
from eventide.streaming.event_time import end_marker, window_reduce_stream, without_marker
from eventide.streaming.replay import Replay, run_with_restart

ROWS_PER_BATCH = 10_000
# Micro-batches this small cost what Spark does around them: few partitions of state to commit, no batches without data.
# Such a batch would otherwise be needed for late readings to be judged by the newest watermark, not the one before.
SMALL_BATCHES = {"spark.sql.shuffle.partitions": "4", "spark.sql.streaming.noDataMicroBatches.enabled": "false",
                 "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
READING = ("reading_id", "device_key", "value", "event_ms", "ingest_ms")
WINDOWS = "device_key string, window_start long, window_end long, n_rows long, values array<string>, reduced string"
WINDOW = ["device_key", "window_start"]


def sensor_window_reduce_stream(spark: SparkSession, root: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Per device and 10-second window, the readings that the stream itself keeps, each window once.

    Deliveries arrive in order, ``rows_per_batch`` in a micro-batch. The stream's watermark trails the largest
    event time of all earlier micro-batches by 5 seconds and drops readings whose window it has passed.
    Repeated deliveries meet in their window's state and count once. An end marker lifts the watermark
    over the last windows, and its copy in a micro-batch of its own closes them. The query is stopped midway and resumes from its checkpoint.
    """
    raw = tables.table(spark, root, "sensor_readings", *READING)
    order = ["ingest_ms", "reading_id", "_tie"]
    ranked = prefix_scan(raw.withColumn("_tie", F.monotonically_increasing_id()), order, rank="_rank").drop("_tie")
    last = ranked.agg(F.coalesce(F.max("_rank"), F.lit(0)).alias("_last"))
    ends = F.explode(F.array(F.col("_last") + 1, F.col("_last") + 1 + rows_per_batch))
    end = end_marker(spark, ranked.schema).drop("_rank").crossJoin(last).withColumn("_rank", ends).drop("_last")
    replay = Replay.cut(ranked.unionByName(end), rows_per_batch, "_rank", "sensor_window_reduce")
    folder = work_dir(spark, "sensor_window_reduce_stream")

    def start(stream: DataFrame):
        windows = window_reduce_stream(stream.select(*READING), DELAY_MS, SIZE_MS)
        with settings(spark, SMALL_BATCHES):
            return (
                windows.writeStream.format("parquet").option("path", f"{folder}/windows")
                .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append").start()
            )

    run_with_restart(replay, start, stop_after=max(1, len(replay.slices) // 2))
    return without_marker(spark.read.schema(WINDOWS).parquet(f"{folder}/windows")).where("device_key IS NOT NULL")


SENSOR_WINDOW_REDUCE_STREAM_SQL = """
WITH d AS (
  SELECT *, (row_number() OVER (ORDER BY ingest_ms, reading_id) - 1) // 10000 AS batch FROM sensor_readings
), b AS (
  SELECT batch, max(max(event_ms)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
  FROM d GROUP BY batch
), f AS (
  SELECT *, event_ms // 10000 * 10000 AS window_start FROM d WHERE event_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY batch) = 1
), k AS (
  SELECT f.* FROM f JOIN b USING (batch) WHERE device_key IS NOT NULL AND coalesce(watermark < window_start + 10000, true)
)
SELECT device_key, window_start, window_start + 10000 AS window_end, count(*) AS n_rows,
       list(value ORDER BY ingest_ms, reading_id) AS values,
       list_reduce(list(coalesce(value, 'null') ORDER BY ingest_ms, reading_id), lambda acc, x: '[' || acc || ',' || x || ']') AS reduced
FROM k GROUP BY device_key, window_start
"""


def correct(table: VersionedTable, corrections: DataFrame) -> int:
    """Put ``corrections`` (device, window and all its values) in place of the table's windows, as a new
    version; returns its number. Corrections that the table has already add no version."""
    now = table.read()
    new = corrections.select(*WINDOW, "values")
    changed = new.join(now.withColumnRenamed("values", "_old"), WINDOW, "left").where(~F.col("values").eqNullSafe(F.col("_old")))
    if changed.isEmpty():
        return table.newest
    return table.add(now.join(new, WINDOW, "left_anti").unionByName(new))


def late_window_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Device windows that lost readings to lateness, with all their values, after correcting them in the
    table of emitted windows in ``folder``.

    That table starts with the windows as emitted, without their late readings. A run with the same
    readings and folder changes nothing.
    """
    readings = tables.readings(spark, root, *READING, with_event_time=True)
    classified = lateness.classify(readings, DELAY_MS, SIZE_MS).where("device_key IS NOT NULL")
    row = F.struct("ingest_ms", "reading_id", "value", (F.col("class") == lateness.DROPPED).alias("late"))
    grouped = classified.groupBy(*WINDOW).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    kept = F.filter("rows", lambda r: ~r["late"])
    windows = materialize(grouped.select(
        *WINDOW, F.transform("rows", lambda r: r["value"]).alias("values"), F.transform(kept, lambda r: r["value"]).alias("emitted"),
    ), "late_window_repair")

    table = VersionedTable(spark, folder or work_dir(spark, "emitted_windows"))
    if not table.newest:
        table.add(windows.where(F.size("emitted") > 0).select(*WINDOW, F.col("emitted").alias("values")))
    n_emitted = F.size("emitted").cast("long")
    corrections = windows.where(F.size("emitted") < F.size("values")).select(
        *WINDOW, n_emitted.alias("n_emitted"), (F.size("values") - n_emitted).alias("n_dropped"),
        F.when(n_emitted == 0, "insert").otherwise("update").alias("change"), "values",
    )
    correct(table, corrections)
    return corrections


LATE_WINDOW_REPAIR_SQL = """
WITH c AS (
  SELECT *, max(event_ms) OVER (ORDER BY ingest_ms, reading_id ROWS UNBOUNDED PRECEDING) - 5000 AS watermark,
         event_ms // 10000 * 10000 AS window_start
  FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings WHERE event_ms IS NOT NULL ORDER BY reading_id)
)
SELECT device_key, window_start, count(*) FILTER (WHERE watermark < window_start + 10000) AS n_emitted,
       count(*) FILTER (WHERE watermark >= window_start + 10000) AS n_dropped,
       CASE WHEN n_emitted = 0 THEN 'insert' ELSE 'update' END AS change, list(value ORDER BY ingest_ms, reading_id) AS values
FROM c WHERE device_key IS NOT NULL GROUP BY device_key, window_start HAVING n_dropped > 0
"""
