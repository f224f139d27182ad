"""Slices of several files, console output, message columns and stores with empty columns."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from eventide.functions.time import utc_day
from eventide.functions.text import nonword_tokens_keep_leading, space_tokens
from eventide.operators.enrich import write_in_batches
from eventide.plans import services
from eventide.session import work_dir


CONSOLE = """
import sys
from eventide.plans.services import console_sink
from eventide.session import build_session
console_sink(build_session("local[4]", 4), sys.argv[1])
"""


def test_console_prints_every_row(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{root}/sensor_readings.parquet")
    counts = rows.groupBy("source_task", utc_day("ingest_ms").alias("day")).agg(F.count("*").alias("n_rows")).collect()
    assert len(counts) > 20
    # Spark's console is the output of its own process, so the job runs in a fresh one.
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    printed = subprocess.run([sys.executable, "-c", CONSOLE, root], cwd=top, capture_output=True, text=True, check=True).stdout
    last = printed[printed.rindex("Batch: "):]
    found = {tuple(c.strip() for c in line.strip("|").split("|")) for line in last.splitlines() if line.startswith("|")}
    assert {(str(r.source_task), str(r.day), str(r.n_rows)) for r in counts} <= found


def parsed(value):
    try:
        message = json.loads(bytes(value).decode())
        return message if isinstance(message, dict) else None
    except ValueError:
        return None


def test_store_keeps_types_of_empty_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "k long, v string").coalesce(1)
    store = services.FolderStore(work_dir(spark, "store"))
    write_in_batches(rows, store, batch_rows=1)
    assert sorted(store.read(spark, rows.schema).collect()) == [(1, None), (2, None)]


def test_tokenizers_take_long_runs_in_their_stride(spark):
    # Made-up lines, one of them a run of 100,000 characters that separate words.
    lines = ["", "  ", "a  b ", " a", "x", "中" * 100_000 + "a", "a" + "中" * 100_000, "--"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string").orderBy("i")
    assert [r[0] for r in df.select(nonword_tokens_keep_leading("line")).collect()] == [
        [""], [], ["a", "b"], ["", "a"], ["x"], ["", "a"], ["a"], []
    ]
    assert [r[0] for r in df.where("i < 5").select(space_tokens("line")).collect()] == [[""], [], ["a", "", "b"], ["", "a"], ["x"]]
