"""Small worked cases with known results, on rows built here.

Times are offsets from 1,000,000,000,000 ms; 10-second windows; arrival order = seq.
"""

import pytest
from pyspark.sql import functions as F

from eventide.operators import relational
from eventide.operators import window_join as wj
from eventide.operators.windows import ordered_average_fold
from eventide.functions.text import nonword_tokens_keep_leading, space_tokens
from eventide.session import settings

BASE = 1_000_000_000_000
KEYS = ["a", "a", "a", "a", "b", "b"]
T2 = [50000, 54000, 79900, 120000, 111000, 89000]
T3 = [50000, 54000, 79900, 120000, 100001, 109000]
T4 = [50000, 54000, 79900, 115000, 100000, 108000]


def stream_rows(spark, times):
    rows = [(i + 1, KEYS[i], str(i + 1), BASE + t, i + 1) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, "reading_id long, device_key string, value string, event_ms long, ingest_ms long")


CASES = {
    "T2": (T2, 5000, [45000, 49000, 74900, 115000, 115000, 115000],
           ["on_time"] * 4 + ["late_kept", "dropped"], 30001),
    "T3": (T3, 5000, [45000, 49000, 74900, 115000, 115000, 115000],
           ["on_time"] * 4 + ["dropped", "dropped"], 10001),
    "T4": (T4, 5100, [44900, 48900, 74800, 109900, 109900, 109900],
           ["on_time"] * 4 + ["late_kept", "late_kept"], 5001),
}


def _join_inputs(spark):
    # Arrival order: hangzhou, 1, 2, beijing, 3, 4, 5, 6; the right input ends after beijing.
    left_times = dict(zip(range(1, 7), T4))
    left_arrival = {1: 2, 2: 3, 3: 5, 4: 6, 5: 7, 6: 8}
    left = spark.createDataFrame(
        [(i, KEYS[i - 1], BASE + left_times[i], left_arrival[i], str(i)) for i in range(1, 7)],
        "id long, device_key string, event_ms long, ingest_ms long, payload string",
    )
    right = spark.createDataFrame(
        [(1, "a", BASE + 59000, 1, "hangzhou"), (2, "b", BASE + 105000, 4, "beijing")],
        "id long, device_key string, event_ms long, ingest_ms long, payload string",
    )
    return left, right


@pytest.mark.parametrize("delay,expected", [
    (5100, {("1", "hangzhou"), ("2", "hangzhou"), ("5", "beijing"), ("6", "beijing")}),
    (5000, {("1", "hangzhou"), ("2", "hangzhou")}),
])
def test_window_join_recorded_pairs(spark, delay, expected):
    left, right = _join_inputs(spark)
    pairs = wj.pair_candidates(wj.merged_loss(left, right, delay, 10000, buckets=2))
    kept = {(r.l_payload, r.r_payload) for r in pairs.collect() if not r.l_lost and not r.r_lost}
    assert kept == expected
    assert pairs.count() == 4


def test_ordered_average_fold(spark):
    df = spark.createDataFrame([([2, 4, 6, 8],), ([-3],), ([-3, 0],)], "v array<long>")
    got = [(r[0]["a"], r[0]["c"]) for r in df.select(ordered_average_fold(F.col("v"))).collect()]
    assert got == [(2, 4), (-3, 1), (-1, 2)]


SORT_ROWS = [(1, 2, "zs"), (2, 4, "ls"), (3, 3, "ww"), (4, 1, "xw"), (5, 1, "aw"), (6, 1, "mw")]


def test_first_n_and_group_first_n(spark):
    df = spark.createDataFrame(SORT_ROWS, "seq long, id int, name string")
    top = relational.first_n(df, ["seq"], 3, "rank").orderBy("rank").collect()
    assert [(r.id, r.name) for r in top] == [(2, "zs"), (4, "ls"), (3, "ww")]
    firsts = relational.group_first_n(df, ["id"], [F.col("seq")], 2).collect()
    assert sorted((r.id, r.name) for r in firsts) == [(1, "aw"), (1, "xw"), (2, "zs"), (3, "ww"), (4, "ls")]
    by_name = relational.group_first_n(df, ["id"], [F.col("name"), F.col("seq")], 2).collect()
    assert sorted((r.id, r.name) for r in by_name) == [(1, "aw"), (1, "mw"), (2, "zs"), (3, "ww"), (4, "ls")]
    order = [F.col("id").asc(), F.col("name").desc()]
    glob = df.orderBy(*order).limit(3).collect()
    assert [(r.id, r.name) for r in glob] == [(1, "xw"), (1, "mw"), (1, "aw")]


def test_distinct_words_and_space_counts(spark):
    lines = spark.createDataFrame([("hello you",), ("hello me",)], "line string")
    words = {r[0] for r in lines.select(F.explode(nonword_tokens_keep_leading(F.col("line")))).distinct().collect()}
    assert words == {"hello", "you", "me"}
    dialogue = spark.createDataFrame(
        [("Who's there?",), ("I think I hear them. Stand, ho! Who's there?",),
         ("I think I hear them. Stand, ho! Who's there?",)], "line string")
    counts = dict(dialogue.select(F.explode(space_tokens(F.col("line"))).alias("t")).groupBy("t").count().collect())
    assert counts == {"I": 4, "Who's": 3, "there?": 3, "think": 2, "hear": 2, "them.": 2, "Stand,": 2, "ho!": 2}


def test_replicate_to_every_task(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3)], "value long")
    out = relational.replicate(df, 4).withColumn("pid", F.spark_partition_id())
    rows = out.collect()
    assert len(rows) == 12 and sum(r.value for r in rows) == 24
    assert all(r.pid == r.task for r in rows)


def test_replicate_keeps_every_type_over_many_blocks(spark):
    df = spark.range(0, 40, 1, 2).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") % 5 > 0, F.col("id").cast("short")).alias("small"), (F.col("id") / 7).alias("ratio"),
        F.timestamp_seconds("id").alias("at"), F.col("id").cast("decimal(20,3)").alias("exact"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("raw"), F.lit(None).alias("nothing"),
        F.struct(F.array("id", F.lit(None)).alias("list"), F.create_map(F.lit("k"), "id").alias("map")).alias("nested"),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        out = relational.replicate(df, 3, block_bytes=1)
        rows = out.collect()
    assert out.schema.fields[:-1] == df.schema.fields
    assert [sorted(r[:-1] for r in rows if r.task == t) for t in range(3)] == 3 * [sorted(tuple(r) for r in df.collect())]
    assert relational.replicate(df.filter("id < 0"), 3).collect() == []


def test_replicate_sends_few_bytes_to_each_task(spark):
    n = 100_000
    key, value = F.pmod(F.xxhash64("id"), F.lit(20_000)), F.pmod(F.hash("id"), F.lit(500))
    df = spark.range(0, n, 1, 2).select("id", F.format_string("device-%05d", key).alias("key"), value.cast("string").alias("value"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        out = relational.replicate(df, 4)
        assert len(out.collect()) == 4 * n
        node = out._jdf.queryExecution().executedPlan()
    while "Exchange" not in node.nodeName():
        node = node.children().head()
    assert node.metrics().apply("shuffleBytesWritten").value() < 4 * n * 8


def test_partition_by_parity(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 7)], "v long")
    placed = relational.place_by(df, F.pmod(F.col("v"), F.lit(2)).cast("int"), 2)
    parts = placed.withColumn("pid", F.spark_partition_id()).collect()
    assert sorted(r.v for r in parts if r.pid == 0) == [2, 4, 6]
    assert sorted(r.v for r in parts if r.pid == 1) == [1, 3, 5]
