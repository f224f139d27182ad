"""Two-stream joins on key and window.

An event-time window join pairs rows that share a key and a tumbling window (not rows that
are merely close in time). Its watermark is the smaller of the two input watermarks; an input
has no watermark (minus infinity) before its first row and stops holding the join back (plus
infinity) after its last. A row whose window end the join watermark has already reached when
it arrives is lost and joins nothing.

The batch form below computes those watermarks exactly over the merged arrival order with
one prefix scan; the streaming form is in :mod:`eventide.streaming.event_time`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.scan import prefix_scan

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1


def _side_watermark(running_max: Column, after_last: Column, delay_ms: int) -> Column:
    return (
        F.when(after_last, F.lit(LONG_MAX))
        .when(running_max.isNull(), F.lit(LONG_MIN))
        .otherwise(running_max - F.lit(delay_ms))
    )


def merged_loss(left: DataFrame, right: DataFrame, delay_ms: int, size_ms: int,
                key: str = "device_key", buckets: int | None = None, rank: str | None = None) -> DataFrame:
    """Merge two inputs in arrival order and flag rows lost to the join watermark.

    Both inputs have ``id, key, event_ms, ingest_ms, payload``. Arrival order is ingest time,
    then left before right, then id. Returns ``side`` (0 left, 1 right), the input columns,
    ``window_start`` and ``lost``, and with ``rank`` a column of that name holding the place in the
    arrival order. Copies of a row get the same flag.
    """
    cols = ["id", key, "event_ms", "ingest_ms", "payload"]
    merged = left.select(*cols).withColumn("side", F.lit(0)).unionByName(
        right.select(*cols).withColumn("side", F.lit(1))
    )
    merged = merged.withColumn("l_ev", F.when(F.col("side") == 0, F.col("event_ms"))).withColumn(
        "r_ev", F.when(F.col("side") == 1, F.col("event_ms"))
    )
    arrival = F.struct("ingest_ms", "side", "id")
    # The tiebreak lets a large group of copies spread over several ranges.
    merged = merged.withColumn("_tie", F.monotonically_increasing_id())
    scanned = prefix_scan(merged, ["ingest_ms", "side", "id", "_tie"], {"l_max": "l_ev", "r_max": "r_ev"},
                          rank=rank, buckets=buckets)
    # The last arrival of each input, read from the written scan: one scalar subquery.
    last = scanned.agg(F.struct(
        F.max(F.when(F.col("side") == 0, arrival)).alias("l"),
        F.max(F.when(F.col("side") == 1, arrival)).alias("r"),
    ).alias("last")).scalar()
    last_left, last_right = last.getField("l"), last.getField("r")
    join_wm = F.least(
        _side_watermark(F.col("l_max"), arrival > last_left, delay_ms),
        _side_watermark(F.col("r_max"), arrival > last_right, delay_ms),
    )
    start = window_start(F.col("event_ms"), size_ms)
    return scanned.select(
        "side", *cols,
        start.alias("window_start"),
        (join_wm >= start + F.lit(size_ms)).alias("lost"),
        *([rank] if rank else []),
    )


def pair_candidates(flagged: DataFrame, key: str = "device_key") -> DataFrame:
    """All pairs of a left and a right row with equal non-null key and equal window, each
    carrying its side's ``lost`` flag (lateness ignored)."""
    left = flagged.filter((F.col("side") == 0) & F.col(key).isNotNull()).select(
        F.col("id").alias("l_id"), key, "window_start", F.col("event_ms").alias("l_ms"),
        F.col("payload").alias("l_payload"), F.col("lost").alias("l_lost"),
    )
    right = flagged.filter((F.col("side") == 1) & F.col(key).isNotNull()).select(
        F.col("id").alias("r_id"), key, "window_start", F.col("event_ms").alias("r_ms"),
        F.col("payload").alias("r_payload"), F.col("lost").alias("r_lost"),
    )
    return left.join(right, [key, "window_start"], "inner")


def window_join(left: DataFrame, right: DataFrame, key: str, size_ms: int,
                left_time: str, right_time: str) -> DataFrame:
    """Inner join of two inputs on key and the tumbling window of each side's clock column
    (no lateness). Used for processing-time windows, where the clock is the arrival time and
    nothing is late. Rows with a null key join nothing; the output has ``window_start``."""
    lw = left.filter(F.col(key).isNotNull()).withColumn("window_start", window_start(F.col(left_time), size_ms))
    rw = right.filter(F.col(key).isNotNull()).withColumn("window_start", window_start(F.col(right_time), size_ms))
    return lw.join(rw, [key, "window_start"], "inner")
