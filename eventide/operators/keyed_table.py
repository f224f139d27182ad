"""A wide-column keyed table kept as rows ``(row_key, family, qualifier, version, value)``.

A cell is ``(row_key, family, qualifier)``; each stored row is one version of a cell. Where
several rows share a cell version, the greatest non-null value (byte order) stands for it.
``max`` over ``struct(version, value)`` picks the newest version and, within it, that value,
because struct ordering compares field by field and puts nulls lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.relational import group_first_n

CELL = ("row_key", "family", "qualifier")
CELL_VERSION = CELL + ("version",)


def newest(version: Column, value: Column) -> Column:
    """Aggregate: the value at the highest version (greatest non-null value among ties)."""
    return F.max(F.struct(version.alias("version"), value.alias("value")))


def current_view(cells: DataFrame) -> DataFrame:
    """One row per cell: its highest version and the value there."""
    latest = cells.groupBy(*CELL).agg(newest(F.col("version"), F.col("value")).alias("_v"))
    return latest.select(*CELL, F.col("_v.version").alias("version"), F.col("_v.value").alias("value"))


def one_row_per_version(cells: DataFrame) -> DataFrame:
    """Collapse rows sharing a cell version to the greatest non-null value."""
    return cells.groupBy(*CELL_VERSION).agg(F.max("value").alias("value"))


def retain_versions(cells: DataFrame, keep: int = 3) -> DataFrame:
    """The ``keep`` newest versions of every cell, ranked 1 (newest) .. keep."""
    versions = one_row_per_version(cells)
    return group_first_n(versions, list(CELL), [F.col("version").desc()], keep, "rank")


def sorted_by_key(cells: DataFrame, n: int | None = None) -> DataFrame:
    """Cells range-partitioned and sorted by row key, so a key-range scan of the written table
    reads only the files and row groups whose key statistics overlap the range."""
    ranged = cells.repartitionByRange(n, "row_key") if n else cells.repartitionByRange("row_key")
    return ranged.sortWithinPartitions(*CELL_VERSION)


def range_scan(cells: DataFrame, start: str, stop: str, family: str, qualifier: str) -> DataFrame:
    """Row keys in ``[start, stop)`` (byte order) with the newest value of one column.

    The key bounds are plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    in_range = cells.filter((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))
    wanted = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    picked = in_range.groupBy("row_key").agg(
        F.max(F.when(wanted, F.struct(F.col("version"), F.col("value")))).alias("_v")
    )
    return picked.select("row_key", F.col("_v.value").alias("value"))


def merge_cells(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union of new and existing cells, one row per cell version: a new cell beats an existing
    one, else the greatest non-null value wins."""
    tagged = existing.select(*CELL_VERSION, "value", F.lit(0).alias("_new")).unionByName(
        new.select(*CELL_VERSION, "value", F.lit(1).alias("_new"))
    )
    merged = tagged.groupBy(*CELL_VERSION).agg(F.max(F.struct("_new", "value")).alias("_v"))
    return merged.select(*CELL_VERSION, F.col("_v.value").alias("value"))


def cells_from_texts(texts: DataFrame, text: Column, version: Column, prefix: str,
                     family: str, qualifier: str, keep=()) -> DataFrame:
    """One cell per input row: key ``prefix + text``, the given column, value ``text``
    (plus the input columns named in ``keep``)."""
    return texts.select(
        *keep,
        F.concat(F.lit(prefix), text).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        version.alias("version"),
        text.alias("value"),
    )
