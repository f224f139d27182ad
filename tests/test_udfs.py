"""User-function helpers and the counter source on small rows built here."""

from pyspark.sql import functions as F

from eventide.functions.text import nonword_tokens
from eventide.operators.udfs import flat_map, pairwise_reducer, reduce_by_key, table_function, vectorized
from eventide.sources.sequence import sequence


def test_vectorized_map(spark):
    plus_one = vectorized(lambda s: s + 1, "long")
    df = spark.createDataFrame([(10,), (15,), (20,)], "value long")
    assert [r[0] for r in df.select(plus_one("value")).orderBy(1).collect()] == [11, 16, 21]


def test_table_function_matches_expression_tokenizer(spark):
    import re

    def words(line):
        if line is None:
            return
        for i, w in enumerate(p for p in re.split(r"[^A-Za-z0-9_]+", line.lower()) if p):
            yield (i + 1, w)

    tokens = table_function(words, "pos int, word string")
    lines = spark.createDataFrame([(1, "Who's there?"), (2, ""), (3, None), (4, "Café über")], "line_id long, line string")
    got = sorted(map(tuple, flat_map(lines, tokens, "line").select("line_id", "pos", "word").collect()))
    exp = sorted(map(tuple, lines.select("line_id", F.posexplode(nonword_tokens(F.col("line"))).alias("p", "word"))
                     .select("line_id", (F.col("p") + 1).alias("pos"), "word").collect()))
    assert got == exp


def test_pairwise_reducer(spark):
    biggest = pairwise_reducer(max, "long")
    df = spark.createDataFrame([("a", 3), ("a", 9), ("b", 4), ("b", None), ("c", None)], "k string, v long")
    got = dict(df.groupBy("k").agg(biggest(F.col("v")).alias("m")).collect())
    assert got == {"a": 9, "b": 4, "c": None}


def test_sequence_every_instance_emits_all(spark):
    df = sequence(spark, 3, instances=4)
    rows = df.collect()
    assert len(rows) == 12 and sum(r.value for r in rows) == 24
    assert sorted(r.value for r in sequence(spark, 3, prefix="str_").collect()) == ["str_1", "str_2", "str_3"]


def test_reduce_by_key_folds_before_the_shuffle(spark):
    rows = [("hot" if i % 3 else f"k{i % 50}", i % 2 or None, i if i % 7 else None) for i in range(5000)] + [(None, 1, 4), ("empty", 1, None)]
    df = spark.createDataFrame(rows, "k string, part int, v long").repartition(6)
    want = {}
    for k, part, v in rows:
        if v is not None:
            want[k, part] = max(v, want.get((k, part), v))
    assert {(r.k, r.part): r.v for r in reduce_by_key(df, ["k", "part"], "v", max).collect()} == want
    assert reduce_by_key(df.limit(0), ["k"], "v", max).count() == 0
