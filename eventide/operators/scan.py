"""Prefix scans along a global total order, without a single-partition window.

A per-record watermark needs, for every row, the largest event time among all rows that
arrived up to it; a replay needs every row's global arrival rank. ``Window.orderBy(...)`` with
no partition would put the whole input in one task. Instead:

1. ``repartitionByRange`` on the order columns gives balanced, ordered buckets (ties on the
   leading column are split by the later ones, so a burst at one instant still spreads out);
2. each bucket is sorted and scanned in one pass with Arrow/numpy (running max, local count);
3. the scanned buckets are written once to the work folder; a summary of one row per bucket
   (its max and row count) is read from that table, turned into an exclusive carry with a
   window over those few rows, and broadcast back. Its size is bounded by the bucket count,
   which the caller chooses.

The result is exact and deterministic: rows and carries come from the same written buckets,
whatever the range sampler chose, and a lost executor recomputes from the written table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.sources.tables_io import materialize

_INT64_MIN = -(2**63)


def _local_scan(max_pairs: list[tuple[str, str]], rank_out: str | None):
    """Per-partition scan: running maxima (nulls skipped) and a running row count.

    Self-contained closure, so executors need nothing but numpy and pyarrow.
    """

    def scan(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        running = {out: _INT64_MIN for out, _ in max_pairs}
        seen = 0
        for batch in batches:
            n = batch.num_rows
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            for out, src in max_pairs:
                col = batch.column(names.index(src)).cast(pa.int64())
                vals = pc.fill_null(col, _INT64_MIN).to_numpy(zero_copy_only=False)
                acc = np.maximum.accumulate(np.maximum(vals, running[out])) if n else vals
                if n:
                    running[out] = int(acc[-1])
                arrays.append(pa.array(acc, type=pa.int64(), mask=acc == _INT64_MIN))
                names.append(f"_local_{out}")
            if rank_out is not None:
                arrays.append(pa.array(np.arange(seen + 1, seen + n + 1, dtype=np.int64)))
                names.append("_local_rank")
            seen += n
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return scan


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[str],
    max_of: Mapping[str, str] | None = None,
    rank: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add global running maxima and/or a 1-based rank along the total order ``order_by``.

    ``max_of`` maps an output column to a long source column: the output is the largest
    non-null source value among rows at or before this one (null before the first). ``rank``
    names a column receiving the row's 1-based position. ``order_by`` must give a total order
    (rows tied on all columns get consecutive ranks in an arbitrary order). ``buckets`` fixes
    the number of ranges; by default it follows ``spark.sql.shuffle.partitions`` and AQE.
    """
    max_pairs = list((max_of or {}).items())
    bucket = "_scan_bucket"
    # Without an explicit count the range exchange uses the session's shuffle partitions and
    # adaptive execution may merge adjacent small ranges; merged ranges stay in order.
    ranged = df.repartitionByRange(buckets, *order_by) if buckets else df.repartitionByRange(*order_by)
    ranged = ranged.withColumn(bucket, F.spark_partition_id())

    fields = list(ranged.schema.fields)
    fields += [T.StructField(f"_local_{out}", T.LongType(), True) for out, _ in max_pairs]
    fields.append(T.StructField("_local_rank", T.LongType(), False))
    local = ranged.sortWithinPartitions(*order_by).mapInArrow(
        _local_scan(max_pairs, "_local_rank"), T.StructType(fields)
    )
    # Written once: the carry below and the rows must see the very same buckets, and the
    # written table also cuts the lineage ahead of the (cheap) carry join.
    stored = materialize(local, "prefix-scan")

    # One row per bucket: its last running values are the bucket's maxima and row count.
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = stored.groupBy(bucket).agg(
        *[F.max(f"_local_{out}").alias(f"_bmax_{out}") for out, _ in max_pairs],
        F.max("_local_rank").alias("_bcount"),
    )
    carry = summary.select(
        bucket,
        *[F.max(f"_bmax_{out}").over(before).alias(f"_carry_{out}") for out, _ in max_pairs],
        F.coalesce(F.sum("_bcount").over(before), F.lit(0)).alias("_carry_rank"),
    )

    # The carry table has one row per bucket, a bound fixed by ``buckets``.
    joined = stored.join(F.broadcast(carry), bucket, "left")
    extra = {out: F.greatest(F.col(f"_carry_{out}"), F.col(f"_local_{out}")) for out, _ in max_pairs}
    if rank:
        extra[rank] = F.col("_carry_rank") + F.col("_local_rank")
    return joined.select(*df.columns, *[e.alias(k) for k, e in extra.items()])
