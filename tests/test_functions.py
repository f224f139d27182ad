"""Column expressions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from eventide.functions.text import nonword_tokens, nonword_tokens_keep_leading, space_tokens
from eventide.functions.time import format_epoch_ms, utc_day, window_end, window_start
from eventide.functions.values import strict_int
from eventide.operators.windows import window_starts


def _one(spark, expr, values, typ):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strict_int_accepts_only_plain_integers(spark):
    values = ["17", "-5", "007", " 17", "17 ", "+3", "17.5", "1e3", "NaN", "", None,
              "１２", "17\n", "-", "123456789012345678", "1234567890123456789", "٣"]
    got = _one(spark, strict_int, values, "string")
    assert got == [17, -5, 7, None, None, None, None, None, None, None, None,
                   None, None, None, 123456789012345678, None, None]


def test_strict_int_digit_limit(spark):
    got = _one(spark, lambda c: strict_int(c, 9), ["123456789", "1234567890", "-5"], "string")
    assert got == [123456789, None, -5]


def test_window_start_floors_negative_times(spark):
    got = _one(spark, lambda c: window_start(c, 10000), [-15000, -10000, -1, 0, 9999, 54000, None], "long")
    assert got == [-20000, -10000, -10000, 0, 0, 50000, None]
    got = _one(spark, lambda c: window_end(c, 10000, 3000), [2999, 3000, 12999], "long")
    assert got == [3000, 13000, 13000]


def test_window_assignment_of_recorded_example(spark):
    base = 1_000_000_000_000
    ts = [base + x for x in (50000, 54000, 79900, 120000, 111000, 89000)]
    got = _one(spark, lambda c: window_start(c, 10000) - base, ts, "long")
    assert got == [50000, 50000, 70000, 120000, 110000, 80000]


def test_format_epoch_ms_at_utc_plus_8(spark):
    got = _one(spark, format_epoch_ms, [1000000050000, 0, 1000000050007, None], "long")
    assert got == ["2001-09-09 09:47:30.000", "1970-01-01 08:00:00.000", "2001-09-09 09:47:30.007", None]
    got = _one(spark, lambda c: format_epoch_ms(c, with_millis=False), [1000000050999], "long")
    assert got == ["2001-09-09 09:47:30"]


def test_format_epoch_ms_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, format_epoch_ms, [1000000050000], "long") == ["2001-09-09 09:47:30.000"]
        assert [str(d) for d in _one(spark, utc_day, [1773014399999], "long")] == ["2026-03-08"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_nonword_tokens(spark):
    lines = ["Café über", "Who's there?", "  hello  you ", "", "?!", "日本語", "A_b9 c"]
    got = _one(spark, nonword_tokens, lines, "string")
    assert got == [["caf", "ber"], ["who", "s", "there"], ["hello", "you"], [], [], [], ["a_b9", "c"]]


def test_nonword_tokens_keep_leading_empty_piece(spark):
    lines = ["  hello  you ", "", "?!", "hello you", "-x-"]
    got = _one(spark, nonword_tokens_keep_leading, lines, "string")
    assert got == [["", "hello", "you"], [""], [], ["hello", "you"], ["", "x"]]


def test_space_tokens_follow_java_split(spark):
    lines = ["Who's there?", " a  b  ", "", "   ", "tab\there"]
    got = _one(spark, space_tokens, lines, "string")
    assert got == [["Who's", "there?"], ["", "a", "", "b"], [""], [], ["tab\there"]]


def test_gapped_window_starts(spark):
    got = _one(spark, lambda c: window_starts(c, 2000, 10000), [0, 1999, 2000, 9999, 10000], "long")
    assert got == [[0], [0], [], [], [10000]]
    got = _one(spark, lambda c: window_starts(c, 10000, 5000), [12000], "long")
    assert got == [[5000, 10000]]
