"""Interleaving sources in proportion to target weights by Pfair scheduling.

Each source's documents form blocks of equal volume. A block may be placed from its release slot
on and has a deadline, both set by the source's weight; in each slot the released block with the
earliest deadline is placed. Every source then stays within one block of its target share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 100_000        # characters in a block
SLOTS = 1000           # slots after which the schedule repeats; weights are rounded to 1 in so many
TEMPER = 0.5           # default weights: each source's share of the volume to this power
BUCKET = 2_000         # documents of one source that are put in order together


def quotas(weights: Mapping[str, float], slots: int) -> dict[str, int]:
    """Slots for each source out of ``slots``, by largest remainders, at least one each."""
    total = sum(weights.values())
    free = slots - len(weights)
    exact = {s: free * w / total for s, w in weights.items()}
    out = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: slots - sum(out.values())]:
        out[s] += 1
    return out


def schedule(quota: Mapping[str, int]) -> dict[str, list[int]]:
    """The slot of each block of each source in one period. Block k of a source with n of P slots
    is released at k P / n, rounded down, and due by (k + 1) P / n, rounded up."""
    period = sum(quota.values())
    coming = sorted((k * period // n, -(-(k + 1) * period // n), s) for s, n in quota.items() for k in range(n))
    slots: dict[str, list[int]] = {s: [] for s in quota}
    ready: list[tuple[int, str]] = []
    at = 0
    for slot in range(period):
        while at < period and coming[at][0] <= slot:
            heapq.heappush(ready, coming[at][1:])
            at += 1
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id", source_col: str = "source",
    text_col: str = "text", block: int = BLOCK, size: Column | None = None,
) -> DataFrame:
    """``docs`` with mix_slot and mix_place, by which to order them; columns of these names are
    replaced. No row is dropped or repeated.

    ``weights``: positive target weight of each source, null among them; sources without one share
    the smallest. By default, a source weighs its volume to the power TEMPER. ``size`` is a row's
    volume, by default the characters of its text, at least 1. While every source has blocks left,
    its volume in the first n slots differs from its target by less than one block; a document
    longer than a block takes the slots of those it fills. Once a source has run out, the others
    go on in their proportions. Within a source, documents follow a hash of their ids.

    One row for each source comes to the driver, none for documents.
    """
    size = F.greatest(F.length(text_col), F.lit(1)) if size is None else size
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_place")]
    rows = docs.select(
        F.struct(*kept).alias("row"), name.alias("_source"), F.coalesce(size, F.lit(1)).cast("long").alias("_size"),
        F.xxhash64(id_col).alias("_order"),
    )
    volumes = {r[0]: r for r in rows.groupBy("_source").agg(F.sum("_size"), F.count(F.lit(1))).collect()}
    if not volumes:
        return docs.drop("mix_slot", "mix_place").withColumns({"mix_slot": F.lit(0).cast("long"), "mix_place": F.lit(0).cast("long")})
    if weights is None:
        wanted = {s: r[1] ** TEMPER for s, r in volumes.items()}
    else:
        given = {"null" if s is None else f"={s}": w for s, w in weights.items()}
        wanted = {s: given.get(s, min(given.values())) for s in volumes}
    turns = schedule(quotas(wanted, max(SLOTS, 10 * len(wanted))))
    period = sum(map(len, turns.values()))
    plan = docs.sparkSession.createDataFrame(
        [(s, -(-volumes[s][2] // BUCKET), slots) for s, slots in turns.items()],
        "_source string, _buckets long, _slots array<int>",
    )
    rows = rows.join(F.broadcast(plan), "_source").withColumn("_bucket", F.pmod("_order", "_buckets"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum")).select(
        "_source", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")
    )
    earlier = Window.partitionBy("_source", "_bucket").orderBy("_order", F.col("row")[id_col]).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    rows = rows.join(starts, ["_source", "_bucket"]).withColumn("mix_place", start)
    number = F.expr(f"mix_place div {block}")
    slot = F.expr("_number div size(_slots)") * period + F.get("_slots", F.expr("cast(_number % size(_slots) as int)"))
    return rows.withColumn("_number", number).select("row.*", slot.alias("mix_slot"), "mix_place")
