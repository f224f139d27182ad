"""Structured Streaming forms, fed one arrival per micro-batch, against the recorded cases."""

import os
from datetime import datetime

import pandas as pd
import pytest

from eventide.plans import silence, streams
from eventide.plans.streams import stream_window_join, stream_window_reduce
from eventide.session import work_dir
from tests.helpers import assert_same_as_sql
from tests.test_goldens import BASE, KEYS, T2, T3, T4

SCHEMA = "reading_id long, device_key string, value string, event_ms long, ingest_ms long"


def feed_one_by_one(spark, rows, schema, start):
    """Append each row to the stream's folder and let the query finish it before the next."""
    live = work_dir(spark, "stream-steps")
    spark.createDataFrame([], schema).write.parquet(live)
    q = start(spark.readStream.schema(schema).parquet(live))
    try:
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(live)
            q.processAllAvailable()
    finally:
        q.stop()


@pytest.mark.parametrize("rows_per_slice", [1, 4])
@pytest.mark.parametrize("delay", [5100, 5000])
def test_streamed_window_join_loses_what_each_record_loses(spark, delay, rows_per_slice):
    schema = "id long, device_key string, payload string, event_ms long, ingest_ms long"
    arrival = {1: 2, 2: 3, 3: 5, 4: 6, 5: 7, 6: 8}
    rows = [(i, KEYS[i - 1], str(i), BASE + T4[i - 1], arrival[i]) for i in range(1, 7)]
    rows.append(rows[1])  # a repeated delivery
    left = spark.createDataFrame(rows, schema)
    right = spark.createDataFrame(
        [(1, "a", "hangzhou", BASE + 59000, 1), (2, "b", "beijing", BASE + 105000, 4)], schema)
    pairs = stream_window_join(left, right, delay, 10000, rows_per_slice, name=f"join-job-{delay}").collect()
    expected = [("1", "hangzhou"), ("2", "hangzhou")] + [("5", "beijing"), ("6", "beijing")] * (delay == 5100)
    assert sorted((r.l_payload, r.r_payload) for r in pairs) == expected


@pytest.mark.parametrize("rows_per_slice", [1, 3])
@pytest.mark.parametrize("times,delay,expected", [
    (T2, 5000, {("a", 50000): "[1,2]", ("a", 70000): "3", ("b", 110000): "5", ("a", 120000): "4"}),
    (T3, 5000, {("a", 50000): "[1,2]", ("a", 70000): "3", ("a", 120000): "4"}),
    (T4, 5100, {("a", 50000): "[1,2]", ("a", 70000): "3", ("b", 100000): "[5,6]", ("a", 110000): "4"}),
])
def test_streamed_window_reduce_keeps_what_each_record_keeps(spark, times, delay, expected, rows_per_slice):
    rows = [(i + 1, KEYS[i], str(i + 1), BASE + t, i + 1) for i, t in enumerate(times)]
    rows.append(rows[1])  # a repeated delivery
    out = stream_window_reduce(spark.createDataFrame(rows, SCHEMA), delay, 10000, rows_per_slice, f"reduce-job-{times[4]}")
    assert sorted(((r.device_key, r.window_start - BASE), r.reduced) for r in out.collect()) == sorted(expected.items())


def test_running_sum_stays_exact_beyond_64_bits_and_a_restart(spark, tmp_path):
    rows = [(i, 0, "ab"[i % 3 == 0], str((-1) ** (i % 7 == 0) * (10**18 - 1 - i)), None, 1000 + i // 2) for i in range(60)]
    rows += rows[5:9] + [(60, 0, None, "1", 5, 1), (61, 0, "a", "x", 5, 1)]
    spark.createDataFrame(rows, "reading_id long, source_task int, device_key string, value string, event_ms long, ingest_ms long") \
        .write.parquet(f"{tmp_path}/sensor_readings.parquet")
    totals, want = {"a": 0, "b": 0}, {}
    for reading_id, _, key, value, _, _ in rows[:60]:
        totals[key] += int(value)
        want[reading_id] = (key, int(value), totals[key])
    found = streams.running_key_sum(spark, str(tmp_path), rows_per_slice=11)
    assert dict(found.dtypes)["running_total"] == "decimal(38,0)"
    assert {r.reading_id: (r.device_key, r.v, int(r.running_total)) for r in found.collect()} == want
    assert max(totals.values()) > 2**63


@pytest.mark.parametrize("rows_per_slice", [3, 100])
def test_silence_is_reported_to_the_millisecond(spark, tmp_path, rows_per_slice):
    hour = 3_600_000
    times = {"a": [5, 5, hour + 4, 2 * hour + 4, 2 * hour + 4], "b": [1000, 3 * hour - 1], "c": [3 * hour + 1], "d": [3 * hour], None: [7, 4 * hour]}
    rows = sorted((t, key or "") for key, at in times.items() for t in at)
    rows = [(i, key or None, t) for i, (t, key) in enumerate(rows)]
    rows += rows[::2]   # repeated deliveries
    spark.createDataFrame(rows, "reading_id long, device_key string, ingest_ms long").coalesce(1).write.parquet(f"{tmp_path}/t")
    os.rename(next(os.path.join(tmp_path, "t", f) for f in os.listdir(tmp_path / "t") if f.startswith("part")), tmp_path / "sensor_readings.parquet")
    os.rename(tmp_path / "t", tmp_path / "rest")
    found = silence.device_silence_alerts(spark, str(tmp_path), rows_per_slice)
    assert_same_as_sql(found, str(tmp_path), silence.DEVICE_SILENCE_ALERTS_SQL)
    assert sorted(r.silent_from_ms for r in found.collect()) == [1000, hour + 4, 2 * hour + 4, 3 * hour - 1, 3 * hour]


def readings_with_copies() -> tuple[list[tuple], list[tuple]]:
    """Readings of 40 devices in arrival order, and their deliveries: every fifth comes four times."""
    rows = [(i, 0, f"d{i * 7 % 40}", str(i * 31 % 17 - 8), None, 1000 + i // 3) for i in range(400)]
    return rows, [r for r in rows for _ in range(1 if r[0] % 5 else 4)]


READINGS = "reading_id long, source_task int, device_key string, value string, event_ms long, ingest_ms long"
