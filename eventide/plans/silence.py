"""Devices that have fallen silent, reported while the readings stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from eventide import tables
from eventide.session import work_dir
from eventide.streaming.replay import Replay, run_with_restart
from eventide.streaming.state import group_of, in_arrival_order, packed, unpacked

SILENCE_MS = 3_600_000
ALERTS = "device_key string, last_reading_id long, silent_from_ms long, active_from_ms long, n_readings long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Silences(StatefulProcessor):
    """Keeps, for each device of a group that is not silent, when it began to send, its last reading and their
    number. A timer for the device that is due first raises the alerts of all devices whose time is over and
    removes their state."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.active = handle.getValueState("active", "devices binary, due long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True)[["device_key", "reading_id", "ingest_ms"]].dropna(subset="device_key")
        if new.empty:
            return
        known = self._forget()
        rows = in_arrival_order(known, new.assign(since=new["ingest_ms"], n=1), "device_key")
        woke = (rows["_key"].diff() != 0) | (rows["ingest_ms"].diff() >= SILENCE_MS)
        runs = rows.groupby(woke.cumsum())
        last = runs.tail(1).assign(since=runs["since"].first().to_numpy(), n=runs["n"].sum().to_numpy())
        active = ~last["_key"].duplicated(keep="last")
        self._keep(last[active])
        yield self._alerts(last[~active])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known = self._forget(timer=False)
        over = self._due(known["ingest_ms"]) <= timerValues.getCurrentWatermarkInMs()
        self._keep(known[~over])
        yield self._alerts(known[over])

    def close(self) -> None:
        pass

    def _forget(self, timer: bool = True) -> pd.DataFrame | None:
        """Take the devices out of the state, and their timer unless it has expired."""
        if not self.active.exists():
            return None
        devices, due = self.active.get()
        if timer:
            self.handle.deleteTimer(due)
        self.active.clear()
        return unpacked(devices)

    def _keep(self, devices: pd.DataFrame) -> None:
        if len(devices):
            due = int(self._due(devices["ingest_ms"].min()))
            self.active.update((packed(devices[["device_key", "reading_id", "ingest_ms", "since", "n"]]), due))
            self.handle.registerTimer(due)

    @staticmethod
    def _alerts(silent: pd.DataFrame) -> pd.DataFrame:
        return silent[["device_key", "reading_id", "ingest_ms", "since", "n"]].set_axis(
            ["device_key", "last_reading_id", "silent_from_ms", "active_from_ms", "n_readings"], axis=1)

    @staticmethod
    def _due(last_ms):
        """The watermark trails the clock by 1 ms, so that readings of the same millisecond are not late."""
        return last_ms + SILENCE_MS - 1


def silence_alerts(readings: DataFrame, folder: str) -> StreamingQuery:
    """Start writing alerts for a stream of readings (``reading_id, device_key, ingest_ms``) in arrival order
    to ``folder/alerts``. Started again with the same folder, the query goes on from its checkpoint."""
    spark = readings.sparkSession
    timed = readings.withColumn("_clock", F.timestamp_millis(F.col("ingest_ms"))).withWatermark("_clock", "1 millisecond")
    # Readings without a device move the clock too. A filter would be carried out ahead of it.
    alerts = timed.withColumn("_group", group_of("device_key")).groupBy("_group").transformWithStateInPandas(Silences(), ALERTS, "Append", "EventTime")
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)   # timers need it; a query keeps the settings it starts with
    try:
        return (
            alerts.writeStream.format("parquet").option("path", f"{folder}/alerts")
            .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append").start()
        )
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def device_silence_alerts(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Every time a device sent nothing for an hour, with what it sent since its silence before."""
    raw = tables.table(spark, root, "sensor_readings", "reading_id", "device_key", "ingest_ms")
    replay = Replay.stage(raw, ["ingest_ms", "reading_id"], rows_per_slice, name="device_silence")
    folder = work_dir(spark, "device_silence_alerts")
    run_with_restart(replay, lambda stream: silence_alerts(stream.drop("arrival_rank"), folder))
    return spark.read.schema(ALERTS).parquet(f"{folder}/alerts")


DEVICE_SILENCE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, device_key, ingest_ms FROM sensor_readings WHERE device_key IS NOT NULL),
n AS (
  SELECT *, coalesce(lead(ingest_ms) OVER w, (SELECT max(ingest_ms) FROM sensor_readings)) - ingest_ms >= 3600000 AS silent,
         coalesce(ingest_ms - lag(ingest_ms) OVER w >= 3600000, true) AS woke
  FROM r WINDOW w AS (PARTITION BY device_key ORDER BY ingest_ms, reading_id)
), g AS (
  SELECT *, sum(woke::INT) OVER (PARTITION BY device_key ORDER BY ingest_ms, reading_id ROWS UNBOUNDED PRECEDING) AS run FROM n
)
SELECT device_key, arg_max(reading_id, (ingest_ms, reading_id)) AS last_reading_id, max(ingest_ms) AS silent_from_ms,
       min(ingest_ms) AS active_from_ms, count(*) AS n_readings
FROM g GROUP BY device_key, run HAVING bool_or(silent)
"""
