"""What each row finds when it looks back along its key's time line: counts so far, or the latest of a kind.

A plain window per key would put a hot key's whole history in one task. Here each key's time line is
cut into short buckets. A window looks back within the bucket; a carry, made from one row per key and
bucket, adds what came in earlier buckets. So a task holds one bucket of a key at most.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import floor_div

BUCKET_MS = 300_000   # five minutes


def looking_back(rows: DataFrame, keys: Sequence[str], ms: str, found: Mapping[str, tuple[Callable[[Column], Column], Column]],
                 with_same_time: bool, ties: Sequence[str] = (), bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Add a column for each entry of ``found``: the sum (``F.sum``) or maximum (``F.max``) of an
    expression over the rows with equal ``keys`` and an earlier ``ms``, or also an equal one
    ``with_same_time``. Where ``ties`` put rows of one time in a total order, "earlier" follows it, and
    ``with_same_time`` adds only the row itself. A sum over nothing is 0, a maximum null. Rows with a null
    key or time are left out.
    """
    bucket = "_bucket"
    named = {f"_{name}": column for name, (_, column) in found.items()}
    there = F.lit(True)
    for column in (*keys, ms):
        there = there & F.col(column).isNotNull()
    rows = rows.where(there).withColumns({bucket: floor_div(F.col(ms), bucket_ms), **named})

    by_time = Window.partitionBy(*keys, bucket).orderBy(ms, *ties)
    until = Window.unboundedPreceding, 0 if with_same_time else -1
    by_time = by_time.rowsBetween(*until) if ties else by_time.rangeBetween(*until)
    within = rows.withColumns({f"_{name}_within": fold(F.col(f"_{name}")).over(by_time) for name, (fold, _) in found.items()})
    totals = rows.groupBy(*keys, bucket).agg(*[fold(f"_{name}").alias(f"_{name}") for name, (fold, _) in found.items()])
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(*keys, bucket, *[fold(f"_{name}").over(earlier).alias(f"_{name}_carry") for name, (fold, _) in found.items()])

    def both(name: str, fold: Callable[[Column], Column]) -> Column:
        parts = F.col(f"_{name}_within"), F.col(f"_{name}_carry")
        return sum((F.coalesce(part, F.lit(0)) for part in parts), F.lit(0)) if fold is F.sum else F.greatest(*parts)

    joined = within.join(carries, [*keys, bucket])
    kept = [c for c in rows.columns if c != bucket and c not in named]
    return joined.select(*kept, *[both(name, fold).alias(name) for name, (fold, _) in found.items()])
