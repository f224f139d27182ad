"""Looking back along a key's time line, against plain loops."""

import random

from pyspark.sql import functions as F

from eventide.operators.history import looking_back


def test_counts_and_latest_match_plain_loops_for_any_bucket(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot", "hot", "hot", "cold", None]), rng.choice([None, *range(-3000, 3000, 7)]), rng.randint(0, 3)) for i in range(900)]
    df = spark.createDataFrame(rows, "id long, key string, ms long, n long")
    known = [r for r in rows if r[1] is not None and r[2] is not None]
    found = {"total": (F.sum, F.col("n")), "latest": (F.max, F.when(F.col("n") == 3, F.struct("ms", "id")))}
    for bucket in (1, 100, 10**9):
        for same in (False, True):
            for ties in ((), ("id",)):
                def before(a, b):
                    if ties:
                        return (a[2], a[0]) < (b[2], b[0]) or same and a is b
                    return a[2] < b[2] or same and a[2] == b[2]

                want = {}
                for row in known:
                    past = [r for r in known if r[1] == row[1] and before(r, row)]
                    want[row[0]] = sum(r[3] for r in past), max(((r[2], r[0]) for r in past if r[3] == 3), default=None)
                got = looking_back(df, ["key"], "ms", found, same, ties, bucket).collect()
                assert {r.id: (r.total, r.latest and tuple(r.latest)) for r in got} == want


def test_no_task_looks_at_a_whole_key(spark):
    df = spark.range(100_000).select(F.lit("hot").alias("key"), (F.col("id") * 1000).alias("ms"))
    back = looking_back(df, ["key"], "ms", {"n": (F.sum, F.lit(1))}, False)
    tasks = back.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in tasks) == 100_000
    assert max(r[1] for r in tasks) < 60_000


def test_no_rows(spark):
    df = spark.createDataFrame([], "key string, ms long")
    assert looking_back(df, ["key"], "ms", {"n": (F.sum, F.lit(1))}, False).count() == 0
