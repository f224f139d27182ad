"""Laws of the jobs, and brute-force checks where no SQL states the result."""

import json
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventide.operators.scan import prefix_scan
from eventide.plans import engagement, rows, services, windows
from eventide.sources.text_files import read_text_folder, write_text_folder
from eventide.session import work_dir

INT = re.compile(r"-?[0-9]{1,18}")


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def readings(root):
    return pd.read_parquet(f"{root}/sensor_readings.parquet").drop_duplicates("reading_id")


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_prefix_scan_does_not_depend_on_bucket_count(spark, readings, buckets):
    df = spark.createDataFrame(readings[["reading_id", "event_ms", "ingest_ms"]].dropna())
    got = prefix_scan(df, ["ingest_ms", "reading_id"], {"m": "event_ms"}, rank="rk", buckets=buckets).toPandas()
    exp = readings[["reading_id", "event_ms", "ingest_ms"]].dropna().sort_values(["ingest_ms", "reading_id"])
    exp = exp.assign(m=exp.event_ms.cummax(), rk=np.arange(1, len(exp) + 1))
    merged = got.merge(exp, on="reading_id", suffixes=("", "_e"))
    assert len(merged) == len(exp)
    assert (merged.m == merged.m_e).all() and (merged.rk == merged.rk_e).all()


def test_window_ordered_fold_matches_brute_force(spark, root, readings):
    d = readings[readings.device_key.notna()].copy()
    d["v"] = [int(x) if isinstance(x, str) and INT.fullmatch(x) else None for x in d.value]
    d = d[d.v.notna()].sort_values(["ingest_ms", "reading_id"])
    exp = {}
    for (k, ws), g in d.groupby([d.device_key, d.ingest_ms // 10000 * 10000]):
        vals = [int(x) for x in g.v]
        a, c = vals[0], 1
        for x in vals[1:]:
            s = a + x
            a, c = (abs(s) // (c + 1)) * (1 if s >= 0 else -1), c + 1
        exp[(k, ws)] = (a, c)
    got = {(r.device_key, r.window_start): (r.folded_value, r.n_values)
           for r in windows.window_ordered_fold(spark, root).collect()}
    assert got == exp


def test_lateness_quantiles_within_rank_error(spark, root, readings):
    e = readings[readings.event_ms.notna()].copy()
    e["delay"] = e.ingest_ms - e.event_ms.astype("int64")
    e["day"] = e.ingest_ms // 86400000
    for r in windows.lateness_quantiles(spark, root).collect():
        ds = np.sort(e[e.day == (r.day.toordinal() - 719163)].delay.values)
        n = len(ds)
        assert r.n_rows == n and r.max_delay_ms == ds[-1]
        for q, val in zip((0.5, 0.9, 0.99, 0.999), (r.p50, r.p90, r.p99, r.p999)):
            lo, hi = np.searchsorted(ds, val, "left") + 1, np.searchsorted(ds, val, "right")
            assert val in set(ds.tolist())
            assert lo - 0.001 * n <= q * n + 1 and hi + 0.001 * n >= q * n - 1


def test_approx_distinct_devices_within_error(spark, root, readings):
    a = readings[readings.device_key.notna() & readings.event_ms.notna()].copy()
    a["ws"] = a.event_ms.astype("int64") // 3600000 * 3600000
    exp = a.groupby("ws").agg(n=("reading_id", "size"), d=("device_key", "nunique"))
    got = windows.approx_distinct_devices(spark, root).collect()
    assert len(got) == len(exp)
    for r in got:
        row = exp.loc[r.window_start]
        assert row.n == r.n_readings and abs(r.approx_devices - row.d) <= 0.05 * row.d + 1


def test_service_enrich_matches_the_number_service(spark, root, readings):
    fib = [1, 1]
    for _ in range(2, 91):
        fib.append(fib[-1] + fib[-2])
    exp = {}
    for rid, v in zip(readings.reading_id, readings.value):
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]{1,9}", v):
            n = int(v)
            exp[rid] = (fib[n], None) if 0 <= n <= 90 else (None, "service_error")
        else:
            exp[rid] = (None, "invalid_argument")
    got = {r.reading_id: (r.result, r.error) for r in services.reading_service_enrich(spark, root).collect()}
    assert got == exp


def test_service_enrich_retries_transient_failures(spark):
    def flaky():
        class Flaky:
            calls = 0

            def call(self, n):
                self.calls += 1
                if self.calls % 2:
                    raise ConnectionError("made-up transient failure for the test")
                return n * 10

        return Flaky()

    from eventide.operators.enrich import call_service

    df = spark.createDataFrame([(1,), (2,), (None,)], "n long").repartition(1)
    got = sorted(call_service(df, "n", flaky, concurrency=1).collect(), key=lambda r: (r.n is None, r.n))
    assert [(r.result, r.error) for r in got] == [(10, None), (20, None), (None, "invalid_argument")]


def test_batched_store_holds_every_row(spark, root):
    from eventide.plans.keyed import keyed_current_view

    stored = services.batched_retry_sink(spark, root, batch_rows=100)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, keyed_current_view(spark, root).collect()))


def test_json_codec_round_trip(spark, root):
    out = engagement.json_codec(spark, root).collect()
    assert out and all(r.n_keys == 9 and r.same for r in out)


def test_topic_sink_messages_parse_back_to_features(spark, root):
    msgs = engagement.topic_sink(spark, root)
    schema = "feed_id long, " + ", ".join(
        f"{f} {'double' if f.endswith('rpt') else 'long'}" for f in engagement.FEED_FIELDS)
    parsed = sorted(map(tuple, msgs.select(F.from_json(F.col("value").cast("string"), schema).alias("r"))
                        .select("r.*").collect()))
    assert parsed == sorted(map(tuple, engagement.engagement_features(spark, root).collect()))
    assert msgs.filter(F.col("key").isNotNull() | (F.col("topic") != "feed-features")).count() == 0


def test_rebalance_sizes_differ_by_at_most_one(spark, root):
    sizes = rows.rebalance(spark, root, 5).groupBy(F.spark_partition_id()).count().collect()
    counts = [r["count"] for r in sizes]
    assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_sort_within_partitions_is_local(spark, root):
    sorted_rows = rows.sort_within_partitions(spark, root)
    parts = sorted_rows.select(F.spark_partition_id().alias("part"), "device_key", "event_ms", "reading_id").collect()
    placed: dict[int, list] = {}
    for r in parts:   # missing keys first, missing times last
        late = (1, 0) if r.event_ms is None else (0, -r.event_ms)
        placed.setdefault(r.part, []).append((r.device_key is not None, (r.device_key or "").encode(), late, r.reading_id))
    assert sum(map(len, placed.values())) == spark.read.parquet(f"{root}/sensor_readings.parquet").count()
    assert all(keys == sorted(keys) for keys in placed.values())


def test_text_folder_round_trip_keeps_odd_lines(spark):
    # Made-up lines: blank, tabs, trailing spaces, carriage return, non-ASCII.
    lines = [("f a.txt", 1, ""), ("f a.txt", 2, "  x\tY  "), ("f a.txt", 3, "café \r ok"),
             ("b", 1, "only"), ("b", 2, "   ")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    folder = work_dir(spark, "text-round-trip")
    write_text_folder(df, folder, "file_name", "line_no", "line")
    got = sorted(map(tuple, read_text_folder(spark, folder).collect()))
    assert got == sorted(lines)


def _valid_messages(root):
    df = pd.read_parquet(f"{root}/telemetry_topic.parquet").drop_duplicates(["topic", "partition", "offset"])
    out = []
    for r in df.itertuples():
        try:
            m = json.loads(bytes(r.value).decode("utf-8"))
        except Exception:
            continue
        if isinstance(m, dict):
            out.append((r.partition, r.offset, m))
    return out
