"""Bulk loads into an outside store: whole after retries, invisible after a failure."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.operators.enrich import in_tables, write_in_batches
from eventide.plans.services import FolderStore
from eventide.session import work_dir


def unsteady_store(folder: str, outages: int, only: int | None = None):
    """A folder store whose every batch, or that with the value ``only``, fails ``outages`` times in each task
    (outages made up for the test)."""

    class Unsteady(FolderStore):
        def connect(self):
            self.failed = getattr(self, "failed", {})
            return self

        def write(self, task, number, rows):
            if only is None or only in rows["id"].to_pylist():
                self.failed[task, number] = self.failed.get((task, number), 0) + 1
                if self.failed[task, number] <= outages:
                    raise OSError("made-up store outage for the test")
            super().write(task, number, rows)

    return Unsteady(folder)


def test_failed_batches_are_tried_again(spark):
    rows = spark.range(0, 1000, 1, 4)
    store = unsteady_store(work_dir(spark, "unsteady"), outages=2)
    write_in_batches(rows, store, batch_rows=70, attempts=3, wait_s=0.001)
    assert sorted(r.id for r in store.read(spark, rows.schema).collect()) == list(range(1000))
    sizes = store.read(spark, rows.schema).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [40] * 4 + [70] * 12


def test_failed_load_leaves_nothing_and_keeps_earlier_ones(spark):
    rows, folder = spark.range(0, 100, 1, 4), work_dir(spark, "aborted")
    write_in_batches(rows, FolderStore(folder))
    with pytest.raises(Exception, match="made-up store outage"):
        write_in_batches(rows, unsteady_store(folder, outages=5, only=99), batch_rows=10, attempts=2, wait_s=0.001)
    assert FolderStore(folder).read(spark, rows.schema).count() == 100
    assert len(os.listdir(folder.removeprefix("file:"))) == 1
    write_in_batches(rows, FolderStore(folder))
    assert FolderStore(folder).read(spark, rows.schema).count() == 200


def test_commit_leaves_out_what_lost_tasks_wrote(spark):
    store = FolderStore(work_dir(spark, "lost"))
    for task in ("lost", "again"):
        store.write(task, 0, pa.table({"id": [1, 2]}))
    store.commit(["again"])
    assert sorted(r.id for r in store.read(spark, "id long").collect()) == [1, 2]


def test_load_of_no_rows(spark):
    rows, store = spark.range(0), FolderStore(work_dir(spark, "nothing"))
    write_in_batches(rows, store)
    assert store.read(spark, rows.schema).count() == 0


def test_tables_have_the_stated_size():
    batches = [pa.record_batch({"n": list(range(a, b))}) for a, b in ((0, 3), (3, 3), (3, 14), (14, 15))]
    assert [t["n"].to_pylist() for t in in_tables(batches, 4)] == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], [12, 13, 14]]
    assert list(in_tables([], 4)) == []
