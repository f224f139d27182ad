"""A stream that loses late readings by its own watermark, and the repair of its windows."""

import os

from pyspark.sql import functions as F

from eventide.plans import window_repair as repair
from eventide.sources.versions import VersionedTable
from tests.helpers import assert_same_as_sql


def test_stream_drops_what_its_own_watermark_passed(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    sql = repair.SENSOR_WINDOW_REDUCE_STREAM_SQL.replace("- 1) // 10000", "- 1) // 400")
    windows = repair.sensor_window_reduce_stream(spark, root, rows_per_batch=400)
    assert_same_as_sql(windows, root, sql)


def test_repair_completes_the_emitted_windows_once(spark, data_root, tmp_path):
    root, folder = os.path.join(data_root, "sf0.001"), f"{tmp_path}/windows"
    assert_same_as_sql(repair.late_window_repair(spark, root, folder), root, repair.LATE_WINDOW_REPAIR_SQL)
    table = VersionedTable(spark, folder)
    assert table.newest == 2
    whole = """SELECT device_key, event_ms // 10000 * 10000 AS window_start, list(value ORDER BY ingest_ms, reading_id) AS values
               FROM (SELECT DISTINCT * FROM sensor_readings) WHERE event_ms IS NOT NULL AND device_key IS NOT NULL GROUP BY ALL"""
    assert_same_as_sql(table.read().select("device_key", "window_start", "values"), root, whole)
    repair.late_window_repair(spark, root, folder)
    assert table.newest == 2


def test_versions(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table")
    assert table.newest == 0
    assert table.add(spark.range(3)) == 1
    assert table.add(table.read().where(F.col("id") > 0)) == 2
    assert table.read().count() == 2
