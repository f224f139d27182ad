"""Projections, routing, partitioning, top-n and set operators on DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import default_parallelism


def parity_tags(v: Column) -> Column:
    """['even'] or ['odd'] by the parity of ``v``; [] when ``v`` is null."""
    return (
        F.when(v.isNull(), F.array().cast("array<string>"))
        .when(F.pmod(v, F.lit(2)) == 0, F.array(F.lit("even")))
        .otherwise(F.array(F.lit("odd")))
    )


def split_select(df: DataFrame, tags: Column, wanted: Sequence[str]) -> DataFrame:
    """Tag each row with a list of names and keep rows carrying any of ``wanted``."""
    wanted_arr = F.array(*[F.lit(w) for w in wanted]).cast("array<string>")
    return df.withColumn("tags", tags).filter(F.arrays_overlap(F.col("tags"), wanted_arr))


def union_sides(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Union of several inputs by column name, each row tagged with its input's name."""
    frames = [df.withColumn("side", F.lit(name)) for name, df in sides.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def place_by(df: DataFrame, partition_id: Column, n: int) -> DataFrame:
    """Put each row in the partition a user rule names (0..n-1), without hashing the value."""
    return df.repartitionById(n, partition_id)


def _pack(block_bytes: int):
    """Per-partition step: rows gathered into Parquet blocks, one binary value each.

    Self-contained closure, so executors need nothing but pyarrow; so is the one in ``_unpack``.
    """

    def pack(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        def block(held):
            rows = pa.Table.from_batches(held)
            integers = [f.name for f in rows.schema if pa.types.is_integer(f.type)]
            sink = pa.BufferOutputStream()
            pq.write_table(
                rows, sink, compression="zstd", write_statistics=False,
                use_dictionary=[name for name in rows.schema.names if name not in integers],
                column_encoding={name: "DELTA_BINARY_PACKED" for name in integers},
            )
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block"])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= block_bytes:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    return pack


def _unpack():
    """Per-partition step: the rows of packed blocks, each with its copy's task."""

    def unpack(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            for task, block in zip(batch.column("task"), batch.column("block")):
                for rows in pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches():
                    yield rows.append_column("task", pa.repeat(task, rows.num_rows))

    return unpack


def replicate(df: DataFrame, n: int, block_bytes: int = 4 << 20) -> DataFrame:
    """Deliver every row to each of ``n`` tasks: ``n`` copies, copy ``t`` in partition ``t``.

    Each task has to read the whole input, so rows travel in compressed blocks, packed once from
    about ``block_bytes`` of rows and unpacked by the task that receives them. Columns may have
    any type that Arrow and Parquet hold.
    """
    rows = df.drop("task")
    blocks = rows.mapInArrow(_pack(block_bytes), "block binary")
    copies = blocks.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    schema = T.StructType([*rows.schema.fields, T.StructField("task", T.IntegerType(), False)])
    return copies.repartitionById(n, F.col("task")).mapInArrow(_unpack(), schema)


def rebalance(df: DataFrame, n: int | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions whose sizes differ by at most one row.

    Each row's global position is its input partition's offset (a per-partition count, one
    row per input partition, turned into a running total) plus its position inside the
    partition (the low bits of ``monotonically_increasing_id``); the row goes to partition
    ``position mod n``. One shuffle, and no order is imposed on the data. The input must be
    deterministic (a table scan is), since the count and the rows are read in separate passes.
    """
    n = n or default_parallelism(df.sparkSession)
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per input partition: a size bound set by the input's split count.
    placed = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        "_slot", F.pmod(F.col("_offset") + F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), 33), F.lit(n)).cast("int")
    )
    return placed.repartitionById(n, F.col("_slot")).drop("_pid", "_row", "_offset", "_slot")


def first_n(df: DataFrame, order_by: Sequence[str], n: int, rank_col: str) -> DataFrame:
    """The first ``n`` rows in a total order, numbered 1..n.

    ``orderBy().limit()`` plans as a per-partition top-n merged once (TakeOrderedAndProject),
    so only n rows per partition ever move; numbering them is a window over n rows.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long"))


def group_first_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  pos_col: str = "pos") -> DataFrame:
    """First ``n`` rows of each group in ``order``, numbered 1..n.

    ``row_number() <= n`` plans as a WindowGroupLimit, which also runs before the shuffle, so
    a hot group sends at most n rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= n)


def tap_filter_to_sink(df: DataFrame, keep: Column, value: Column, sink_path: str,
                       columns: Sequence[str]) -> DataFrame:
    """Write ``df.filter(keep)`` to ``sink_path`` while measuring row counts and value sums
    before and after the filter in the same job (``observe``), then report the two stages."""
    before, after = Observation("before"), Observation("after")
    metrics = [F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("total")]
    tapped = df.observe(before, *metrics).filter(keep).observe(after, *metrics)
    tapped.select(*columns).write.mode("overwrite").parquet(sink_path)
    rows = [("before", before.get["n_rows"], before.get["total"]),
            ("after", after.get["n_rows"], after.get["total"])]
    return df.sparkSession.createDataFrame(rows, "stage string, n_rows long, total long")
