"""Streaming jobs: the readings and the speed topic replayed in arrival order through
Structured Streaming, with per-key state, checkpoints, a stop and a restart.

Each job stages its input as ordered slices (:mod:`eventide.streaming.replay`), runs the
streaming query over part of them, stops, starts again from the checkpoint and consumes the
rest; the returned DataFrame reads what the sink holds at the end.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide import tables
from eventide.functions.time import window_end
from eventide.functions.values import strict_int
from eventide.operators import keyed_table as kt
from eventide.operators.scan import prefix_scan
from eventide.operators.window_join import merged_loss
from eventide.plans.event_time import DELAY_MS
from eventide.plans.keyed import FAMILY, QUALIFIER, ROW_PREFIX
from eventide.plans.keyed import SPEED_TOPIC_TO_KEYED_TABLE_SQL as SPEED_TOPIC_TO_KEYED_TABLE_SQL
from eventide.plans.sensor_joins import JOIN_DELAY_MS, SIZE_MS, as_sides
from eventide.session import work_dir
from eventide.sources import topic
from eventide.streaming import state
from eventide.streaming.event_time import END_KEY, END_MS, window_reduce_stream, without_marker
from eventide.streaming.replay import Replay, run_with_restart

ARRIVAL = ["ingest_ms", "reading_id"]
READING_COLS = ("reading_id", "source_task", "device_key", "value", "event_ms", "ingest_ms")


def _reading_replay(spark: SparkSession, root: str, name: str, rows_per_slice: int | None) -> Replay:
    raw = tables.table(spark, root, "sensor_readings", *READING_COLS)
    return Replay.stage(raw, ARRIVAL, rows_per_slice, name=name)


@contextmanager
def _without_idle_batches(spark: SparkSession):
    """Start queries that skip watermark-only micro-batches.

    The keyed-state jobs emit their rows in data batches; an idle batch would only evict
    deduplication state one trigger earlier. A query copies the session settings when it
    starts, so the setting is restored right after ``start()``.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _file_sink(df: DataFrame, out: str, checkpoint: str):
    with _without_idle_batches(df.sparkSession):
        return (
            df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(processingTime="1 second").start()
        )


def replay_source(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Every reading row once as stored, with its arrival rank, delivered through a stream in
    arrival order and written to a sink across a stop and a restart."""
    replay = _reading_replay(spark, root, "replay_source", rows_per_slice)
    out, ckpt = work_dir(spark, "replay_source-out"), work_dir(spark, "replay_source-ckpt")
    run_with_restart(replay, lambda s: _file_sink(s, out, ckpt))
    return spark.read.schema(replay.schema).parquet(out).select(*READING_COLS, "arrival_rank")


def running_key_count(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """After every reading, the running count of its device key, kept in streaming state."""
    replay = _reading_replay(spark, root, "running_key_count", rows_per_slice)
    out, ckpt = work_dir(spark, "running_key_count-out"), work_dir(spark, "running_key_count-ckpt")

    def start(stream):
        return _file_sink(state.running_count(stream), out, ckpt)

    run_with_restart(replay, start)
    return spark.read.schema(state.RUNNING_COUNT_OUT).parquet(out).select("reading_id", "device_key", "running_count")


RUNNING_KEY_COUNT_SQL = """
SELECT reading_id, device_key, row_number() OVER (PARTITION BY device_key ORDER BY ingest_ms, reading_id) AS running_count
FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id) WHERE device_key IS NOT NULL
"""


def running_key_sum(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """After every reading with an integer value, the running sum of its device's values, kept in streaming state."""
    replay = _reading_replay(spark, root, "running_key_sum", rows_per_slice)
    out, ckpt = work_dir(spark, "running_key_sum-out"), work_dir(spark, "running_key_sum-ckpt")

    def start(stream):
        rows = stream.withColumn("v", strict_int(F.col("value"))).where("v IS NOT NULL")
        return _file_sink(state.running_sum(rows), out, ckpt)

    run_with_restart(replay, start)
    return spark.read.schema(state.RUNNING_SUM_OUT).parquet(out).select("reading_id", "device_key", "v", "running_total")


RUNNING_KEY_SUM_SQL = """
SELECT reading_id, device_key, CAST(value AS BIGINT) AS v,
       CAST(sum(CAST(value AS BIGINT)) OVER (PARTITION BY device_key ORDER BY ingest_ms, reading_id) AS DECIMAL(38, 0)) AS running_total
FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)
WHERE device_key IS NOT NULL AND regexp_full_match(value, '-?[0-9]{1,18}')
"""


def count_window_average(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Per device, the truncated mean of every two valid integer readings, from state kept
    across micro-batches and a restart."""
    replay = _reading_replay(spark, root, "count_window_average", rows_per_slice)
    out, ckpt = work_dir(spark, "count_window_average-out"), work_dir(spark, "count_window_average-ckpt")

    def start(stream):
        rows = stream.withColumn("v", strict_int(F.col("value"))).where("v IS NOT NULL")
        return _file_sink(state.pair_average(rows), out, ckpt)

    run_with_restart(replay, start)
    return spark.read.schema(state.PAIR_AVG_OUT).parquet(out)


COUNT_WINDOW_AVERAGE_SQL = """
WITH r AS (SELECT *, CAST(value AS BIGINT) AS v, row_number() OVER (PARTITION BY device_key ORDER BY ingest_ms, reading_id) AS k
           FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)
           WHERE device_key IS NOT NULL AND regexp_full_match(value, '-?[0-9]{1,18}')),
     p AS (SELECT device_key, (k + 1) // 2 AS pair_no, count(*) AS n, sum(v) AS total, max_by(reading_id, k) AS last_reading_id
           FROM r GROUP BY 1, 2)
SELECT device_key, pair_no, last_reading_id, CAST(trunc(total / 2) AS BIGINT) AS avg_value FROM p WHERE n = 2
"""


def checkpointed_running_count(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Per device: readings and the last arrival, from a running-count stream that
    checkpoints every second and is stopped and restarted midway.

    Each micro-batch overwrites its own output folder, so a replayed batch leaves one copy.
    """
    replay = _reading_replay(spark, root, "checkpointed_running_count", rows_per_slice)
    out, ckpt = work_dir(spark, "checkpointed_running_count-out"), work_dir(spark, "checkpointed_running_count-ckpt")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    def start(stream):
        with _without_idle_batches(spark):
            return (
                state.running_count(stream).writeStream.foreachBatch(write_batch)
                .option("checkpointLocation", ckpt).trigger(processingTime="1 second").start()
            )

    run_with_restart(replay, start)
    counts = spark.read.schema(state.RUNNING_COUNT_OUT).parquet(out)
    latest = counts.groupBy("device_key").agg(F.max(F.struct("running_count", "reading_id")).alias("_m"))
    return latest.select("device_key", F.col("_m.running_count").alias("n_readings"),
                         F.col("_m.reading_id").alias("last_reading_id"))


CHECKPOINTED_RUNNING_COUNT_SQL = """
SELECT device_key, count(*) AS n_readings, arg_max(reading_id, (ingest_ms, reading_id)) AS last_reading_id
FROM (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id) WHERE device_key IS NOT NULL
GROUP BY device_key
"""


def topic_to_keyed_table(messages: DataFrame, folder: str) -> StreamingQuery:
    """Start the upsert of a stream of messages in the broker's layout into the keyed table in ``folder``.

    Per micro-batch: messages with a null or non-UTF-8 value go to the quarantine folder with
    their position; the others become cells, written with their message identity to the batch's
    own folder, so repeating a batch rewrites the same folder. Started again with the same
    ``folder``, the query resumes from its checkpoint there.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        decoded = topic.once_per_message(batch).withColumn("text", topic.utf8_text(F.col("value"))).persist()
        decoded.filter(F.col("text").isNull()).select(*topic.MESSAGE_ID).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}"
        )
        good = decoded.filter(F.col("text").isNotNull())
        cells = kt.cells_from_texts(good.select(*topic.MESSAGE_ID, "text", "timestamp"), F.col("text"),
                                    F.unix_millis(F.col("timestamp")), ROW_PREFIX, FAMILY, QUALIFIER,
                                    keep=topic.MESSAGE_ID)
        cells.write.mode("overwrite").parquet(f"{folder}/cells/batch={batch_id}")
        decoded.unpersist()

    return (
        messages.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(processingTime="1 second").start()
    )


def keyed_table_view(spark: SparkSession, folder: str) -> DataFrame:
    """Newest value of every row key that :func:`topic_to_keyed_table` wrote; each message counts once."""
    written = spark.read.schema(
        "topic string, partition int, offset long, row_key string, family string, qualifier string, version long, value string"
    ).parquet(f"{folder}/cells")
    once = written.dropDuplicates(list(topic.MESSAGE_ID))
    return once.groupBy("row_key").agg(
        F.max(F.struct("version", "value")).alias("_v"), F.count(F.lit(1)).alias("n_writes")
    ).select("row_key", F.col("_v.value").alias("value"), F.col("_v.version").alias("version"), "n_writes")


def speed_topic_to_keyed_table(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """The speed topic replayed from its earliest offsets and upserted into the keyed table;
    returns the table's current view of the written row keys."""
    msgs = topic.read_topic_files(spark, f"{root.rstrip('/')}/speed_topic.parquet")
    replay = Replay.stage(msgs, ["timestamp", "partition", "offset"], rows_per_slice,
                          rank_col="_rank", name="speed_topic")
    folder = work_dir(spark, "speed_topic_to_keyed_table")
    run_with_restart(replay, lambda stream: topic_to_keyed_table(stream, folder))
    return keyed_table_view(spark, folder)


REPLAY_SOURCE_SQL = """
SELECT *, row_number() OVER (ORDER BY ingest_ms, reading_id) AS arrival_rank FROM sensor_readings
"""


PAIRS = ("device_key string, window_start long, l_id long, l_payload string, l_event_ms long, "
         "r_id long, r_payload string, r_event_ms long")


def stream_window_join(left: DataFrame, right: DataFrame, delay_ms: int, size_ms: int,
                       rows_per_slice: int | None = None, name: str = "window_join") -> DataFrame:
    """Streamed join of two replayed inputs on device and event-time window.

    Both inputs (``id, device_key, event_ms, ingest_ms, payload``) arrive as one stream in arrival
    order. Every row carries the flag whether the per-record watermark loses it, because a stream's
    own watermark moves only between micro-batches: the query drops flagged rows itself, and its
    watermark, which is never ahead of the per-record one, only clears state. So the pairs are the
    same for every slice size. Repeated deliveries on the left count once. Pairs are appended to
    a table; the query is stopped midway and resumes from its checkpoint.
    """
    spark = left.sparkSession
    flagged = merged_loss(left, right, delay_ms, size_ms, rank="_rank").drop("window_start")
    replay = Replay.cut(flagged, rows_per_slice, "_rank", name)
    out, ckpt = work_dir(spark, f"{name}-out"), work_dir(spark, f"{name}-ckpt")

    def side(stream, number, prefix):
        timed = (
            stream.where((F.col("side") == number) & ~F.col("lost"))
            .withColumn("_ts", F.timestamp_millis(F.col("event_ms")))
            .withWatermark("_ts", f"{delay_ms} milliseconds")
            .withColumn("window", F.window("_ts", f"{size_ms} milliseconds"))
        )
        if number == 0:
            timed = timed.dropDuplicates(["id", "window"])
        return timed.where("device_key IS NOT NULL").select(
            "device_key", "window", *[F.col(c).alias(f"{prefix}{c}") for c in ("id", "payload", "event_ms")],
        )

    def start(stream):
        pairs = side(stream, 0, "l_").join(side(stream, 1, "r_"), ["device_key", "window"])
        return _file_sink(pairs.select(
            "device_key", F.unix_millis(F.col("window.start")).alias("window_start"),
            "l_id", "l_payload", "l_event_ms", "r_id", "r_payload", "r_event_ms",
        ), out, ckpt)

    run_with_restart(replay, start, stop_after=max(1, len(replay.slices) // 2))
    return spark.read.schema(PAIRS).parquet(out)


def sensor_site_window_stream(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Pairs of a kept reading and a kept site report with equal key and 10-second window, joined as streams."""
    left, right = as_sides(tables.table(spark, root, "sensor_readings", *READING_COLS), tables.sites(spark, root))
    pairs = stream_window_join(left, right, JOIN_DELAY_MS, SIZE_MS, rows_per_slice, "sensor_site_window")
    return pairs.toDF("device_key", "window_start", "reading_id", "value", "reading_ms", "site_event_id", "city", "site_ms")


WINDOWS = "device_key string, window_start long, window_end long, n_rows long, values array<string>, reduced string"


def stream_window_reduce(readings: DataFrame, delay_ms: int, size_ms: int,
                         rows_per_slice: int | None = None, name: str = "window_reduce") -> DataFrame:
    """Streamed reduce of replayed readings per device and event-time window.

    The readings (``reading_id, device_key, value, event_ms, ingest_ms``) arrive in arrival order,
    flagged as in :func:`stream_window_join`, so the windows are the same for every slice size. An
    end marker after the last arrival closes the windows still open. Copies count once. Each window
    is appended to a table once, when the watermark passes its end; the query is stopped midway
    and resumes from its checkpoint.
    """
    spark = readings.sparkSession
    tied = readings.where("event_ms IS NOT NULL").withColumn("_tie", F.monotonically_increasing_id())
    scanned = prefix_scan(tied, [*ARRIVAL, "_tie"], {"_max": "event_ms"}, rank="_rank")
    lost = F.col("_max") - delay_ms >= window_end(F.col("event_ms"), size_ms)
    columns = ["reading_id", "device_key", "value", "event_ms", "ingest_ms"]
    flagged = scanned.select(*columns, "_rank", lost.alias("lost"))
    marker = flagged.agg(F.max("ingest_ms").alias("ingest_ms"), (F.coalesce(F.max("_rank"), F.lit(0)) + 1).alias("_rank")).select(
        F.lit(2**63 - 1).alias("reading_id"), F.lit(END_KEY).alias("device_key"), F.lit(None).cast("string").alias("value"),
        F.lit(END_MS).alias("event_ms"), "ingest_ms", "_rank", F.lit(False).alias("lost"),
    )
    replay = Replay.cut(flagged.unionByName(marker), rows_per_slice, "_rank", name)
    out, ckpt = work_dir(spark, f"{name}-out"), work_dir(spark, f"{name}-ckpt")

    def start(stream):
        windows = window_reduce_stream(stream.where("NOT lost").select(columns), delay_ms, size_ms)
        return (
            windows.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .outputMode("append").trigger(processingTime="1 second").start()
        )

    run_with_restart(replay, start, stop_after=max(1, len(replay.slices) // 2))
    return without_marker(spark.read.schema(WINDOWS).parquet(out)).where("device_key IS NOT NULL")


def sensor_window_stream(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Per device and 10-second window, the readings a 5-second delay keeps, reduced as a stream."""
    readings = tables.table(spark, root, "sensor_readings", *READING_COLS)
    return stream_window_reduce(readings, DELAY_MS, SIZE_MS, rows_per_slice, "sensor_window")
