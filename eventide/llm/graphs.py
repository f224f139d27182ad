"""Connected components of links between documents or vectors, and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root
from eventide.sources.tables_io import materialize

HOT_SHARE = 1000


def join_split(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right``, which has each value of ``on`` once, when a few values may hold
    most rows of ``left``.

    Values holding more than 1/1000 of the rows number fewer than 1000, so their rows of
    ``right`` are broadcast and ``left`` stays where it is; only the rest is shuffled by key.
    ``left`` is read several times and should be a stored table. ``how``: inner or left.
    """
    sizes = left.groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    total = left.agg(F.count(F.lit(1)).alias("_total"))
    hot = sizes.join(F.broadcast(total), F.col("_rows") * HOT_SHARE > F.col("_total")).select(on)
    hot = F.broadcast(hot.where(F.col(on).isNotNull()))
    few = F.broadcast(right.join(hot, on, "left_semi"))
    rest = left.join(hot, on, "left_anti")
    return left.join(hot, on, "left_semi").join(few, on, how).unionByName(rest.join(right, on, how))


def one_row_each(rows: DataFrame, key: str, first_by: str) -> DataFrame:
    """``rows`` with one row for each value of ``key``: the one whose ``first_by`` sorts first, null
    last. Rows without a key all stay. Only rows whose key repeats are grouped."""
    again = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    again = materialize(again.select(key), "repeated-keys")  # its size is known when the joins are planned
    # Maps cannot be hashed as they are.
    hashed = [F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in rows.dtypes]
    order = F.struct(F.col(first_by).isNull(), F.col(first_by), F.xxhash64(*hashed))
    repeated = rows.join(again, key, "left_semi").select(F.col(key).alias("_key"), F.struct(*rows.columns).alias("_row"), order.alias("_order"))
    chosen = repeated.groupBy("_key").agg(F.min_by("_row", "_order").alias("_row")).select("_row.*")
    return rows.join(again, key, "left_anti").select(rows.columns).unionByName(chosen)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b): component is the smallest id reachable.

    Alternating star contractions: every node's larger neighbours, then its smaller ones, are
    hung on the smallest neighbour until nothing changes, which takes a number of rounds that
    grows with the logarithm of the longest path. Each round is checkpointed, so a lost
    executor never repeats earlier rounds.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    before = None
    while True:
        stamp = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).collect()[0]
        if stamp == before or not stamp[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        before = stamp
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = join_split(both, least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = join_split(large, least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
