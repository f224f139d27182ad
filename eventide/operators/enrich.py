"""Calling an external service from inside a job, and writing to an external store.

Both run per partition: one client per task, set up once, with a bounded number of attempts per
call. A failed call is recorded in an ``error`` column and never stops the job; a write that
exhausts its attempts fails the task (and so the job), since silently losing data is worse.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


def call_service(df: DataFrame, arg_col: str, client_factory: Callable[[], object],
                 attempts: int = 3, concurrency: int = 4, backoff_s: float = 0.05,
                 transient: tuple = (ConnectionError, TimeoutError)) -> DataFrame:
    """Add ``result`` (long) and ``error`` (string) by calling ``client.call(arg)`` per row.

    ``client_factory`` runs once per task. Rows with a null argument get error
    'invalid_argument' and no call. A call raising one of the ``transient`` errors is retried
    up to ``attempts`` times; any other error is the service's answer. Either way a failed
    call gets 'service_error'.
    Up to ``concurrency`` calls are in flight per task. Results do not depend on batching or
    order, as long as the service is a function of its argument.
    """
    schema = T.StructType(df.schema.fields + [
        T.StructField("result", T.LongType()), T.StructField("error", T.StringType())
    ])
    idx = df.columns.index(arg_col)

    def run(batches):
        from concurrent.futures import ThreadPoolExecutor

        client = client_factory()  # once per task

        def one(arg):
            if arg is None:
                return None, "invalid_argument"
            for attempt in range(attempts):
                try:
                    return int(client.call(arg)), None
                except transient:
                    if attempt + 1 < attempts:
                        time.sleep(backoff_s * (attempt + 1))
                except Exception:
                    break
            return None, "service_error"

        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                answers = list(pool.map(one, batch.column(idx).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    list(batch.columns) + [pa.array([a[0] for a in answers], pa.int64()),
                                           pa.array([a[1] for a in answers], pa.string())],
                    names=list(batch.schema.names) + ["result", "error"],
                )

    return df.mapInArrow(run, schema)


class Store(Protocol):
    """An outside store that takes a bulk load in parts and shows them only once the load is committed."""

    def connect(self) -> object:
        """A client with ``write(task, number, rows)``, which takes an Arrow table. Writing the same ``task`` and
        ``number`` again must replace what an earlier attempt left."""

    def commit(self, tasks: list[str]) -> None:
        """Show what these tasks wrote, and nothing that others left behind."""

    def abort(self) -> None:
        """Forget everything that was written."""


def write_in_batches(df: DataFrame, store: Store, batch_rows: int = 10_000, attempts: int = 6, wait_s: float = 0.5) -> None:
    """Load ``df`` into ``store`` in batches of ``batch_rows``, whole or not at all.

    Each task connects once. A batch that fails is tried up to ``attempts`` times, ``wait_s`` apart, with a new
    connection each time; when the attempts run out the task fails. Spark runs a failed or lost task again
    under a new name, and the load is committed when every part of ``df`` has been written by one task.
    If the job fails, the load is aborted.
    """

    @dataclass
    class Written(WriterCommitMessage):
        task: str

    class Load(DataSourceArrowWriter):
        def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
            task, client = uuid.uuid4().hex, store.connect()
            for number, rows in enumerate(in_tables(iterator, batch_rows)):
                for attempt in range(1, attempts + 1):
                    try:
                        client.write(task, number, rows)
                        break
                    except Exception:
                        if attempt == attempts:
                            raise
                        time.sleep(wait_s)
                        client = store.connect()
            return Written(task)

        def commit(self, messages: list[Written | None]) -> None:
            store.commit([message.task for message in messages if message])

        def abort(self, messages: list[Written | None]) -> None:
            store.abort()

    class Loads(DataSource):
        @classmethod
        def name(cls) -> str:
            return "store_in_batches"

        def writer(self, schema: T.StructType, overwrite: bool) -> Load:
            return Load()

    df.sparkSession.dataSource.register(Loads)
    df.write.format(Loads.name()).mode("append").save()


def in_tables(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``rows`` rows, the last one shorter."""
    held, missing = [], rows
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, missing))
            batch, missing = batch.slice(missing), missing - held[-1].num_rows
            if not missing:
                yield pa.Table.from_batches(held)
                held, missing = [], rows
    if held:
        yield pa.Table.from_batches(held)
