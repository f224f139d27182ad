"""Window assignment on epoch-millisecond clocks, including gapped sliding windows.

Spark's ``window()`` rejects a slide larger than the size; here a row's windows are computed
directly: the starts ``k * slide`` with ``k*slide <= t < k*slide + size``. With slide > size
some rows fall in no window, with slide < size a row falls in several.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import floor_div


def window_starts(ms: Column, size: int, slide: int) -> Column:
    """Array of the starts of every ``[k*slide, k*slide + size)`` window containing ``ms``."""
    hi = floor_div(ms, slide)
    lo = floor_div(ms - F.lit(size), slide) + 1
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    return F.transform(ks, lambda k: k * F.lit(slide))


def ordered_average_fold(values: Column) -> Column:
    """An order-dependent running 'average': start at (v1, 1); each next v turns (a, c) into
    ((a + v) div (c + 1), c + 1), ``div`` truncating toward zero. Returns struct(a, c)."""
    return F.aggregate(
        F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0))),
        F.struct(F.element_at(values, 1).alias("a"), F.lit(1).cast("long").alias("c")),
        lambda acc, x: F.struct(
            _trunc_div(acc["a"] + x, acc["c"] + 1).alias("a"), (acc["c"] + 1).alias("c")
        ),
    )


def _trunc_div(n: Column, d: Column) -> Column:
    """Integer division truncating toward zero, exact for all longs (no floating point)."""
    q = F.floor(n.cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    # floor equals truncation unless the signs differ and the division is inexact.
    return F.when((n % d != 0) & ((n < 0) != (d < 0)), q + 1).otherwise(q)
