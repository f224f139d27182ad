"""Jobs that talk to outside systems: a number service, a bulk store and the console."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide import tables
from eventide.functions.time import utc_day
from eventide.functions.values import strict_int
from eventide.operators.enrich import call_service, write_in_batches
from eventide.plans.keyed import keyed_current_view
from eventide.session import work_dir


def fibonacci_client():
    """Client factory for a local number service: fib(0) = fib(1) = 1,
    fib(n) = fib(n-1) + fib(n-2) for 2 <= n <= 90; any other n is an error."""

    def make():
        class FibonacciClient:
            def __init__(self):
                self.table = [1, 1]
                for _ in range(2, 91):
                    self.table.append(self.table[-1] + self.table[-2])

            def call(self, n: int) -> int:
                if not 0 <= n <= 90:
                    raise ValueError(f"no answer for {n}")
                return self.table[n]

        return FibonacciClient()

    return make


def reading_service_enrich(spark: SparkSession, root: str, client_factory=None) -> DataFrame:
    """Each reading with the number service's answer for its value, or the error."""
    r = tables.readings(spark, root, "reading_id", "device_key", "value")
    args = r.withColumn("_n", strict_int(F.col("value"), max_digits=9).cast("long"))
    out = call_service(args, "_n", client_factory or fibonacci_client())
    return out.select("reading_id", "device_key", "value", "result", "error")


class FolderStore:
    """A store of Parquet files below ``folder``. A load is written to a hidden folder, which commit renames."""

    def __init__(self, folder: str):
        self.folder, self.load = folder, uuid.uuid4().hex

    def _place(self, name: str) -> tuple[fs.FileSystem, str]:
        files, root = fs.FileSystem.from_uri(self.folder)
        return files, f"{root}/{name}{self.load}"

    def connect(self) -> FolderStore:
        return self

    def write(self, task: str, number: int, rows: pa.Table) -> None:
        files, written = self._place("_load-")
        files.create_dir(f"{written}/{task}", recursive=True)
        pq.write_table(rows, f"{written}/{task}/{number:06d}.parquet", filesystem=files)

    def commit(self, tasks: list[str]) -> None:
        files, written = self._place("_load-")
        files.create_dir(written, recursive=True)
        for entry in files.get_file_info(fs.FileSelector(written)):
            if entry.base_name not in tasks:   # left by a task that was run again
                files.delete_dir(entry.path)
        files.move(written, self._place("load-")[1])

    def abort(self) -> None:
        files, written = self._place("_load-")
        if files.get_file_info(written).type != fs.FileType.NotFound:
            files.delete_dir(written)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """All rows of committed loads."""
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.folder)


def batched_retry_sink(spark: SparkSession, root: str, batch_rows: int = 5_000) -> DataFrame:
    """The keyed table's current cells bulk-written to a store in batches with retries, whole or not at all;
    returns what the store holds afterwards."""
    cells = keyed_current_view(spark, root)
    store = FolderStore(work_dir(spark, "batched_retry_sink"))
    write_in_batches(cells, store, batch_rows)
    return store.read(spark, cells.schema)


def console_sink(spark: SparkSession, root: str, rows_per_slice: int | None = None) -> DataFrame:
    """Readings per source task and UTC day of arrival, printed to the console after every
    micro-batch, every row of them, by a streaming query over the replayed readings; returns the same figures as
    a table."""
    from eventide.streaming.replay import Replay

    raw = tables.table(spark, root, "sensor_readings", "reading_id", "source_task", "ingest_ms")
    replay = Replay.stage(raw, ["ingest_ms", "reading_id"], rows_per_slice, name="console_sink")

    def counts(df: DataFrame) -> DataFrame:
        return df.groupBy("source_task", utc_day(F.col("ingest_ms")).alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )

    q = (
        counts(replay.stream()).writeStream.format("console").outputMode("complete").option("numRows", 2**31 - 2)
        .option("truncate", False).option("checkpointLocation", work_dir(spark, "console_sink-ckpt"))
        .start()
    )
    try:
        replay.feed(q)
    finally:
        q.stop()
    return counts(raw)
