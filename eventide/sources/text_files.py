"""Folders of text files: one row per line, with file name and line number.

Lines are split on ``\\n`` only (``lineSep``), so carriage returns and tabs stay inside lines.
Line numbers come from each row's position in its file: the split's byte offset
(``_metadata.file_block_start``) orders the splits of one file, and the row's position within
its split orders the rest. A global prefix scan numbers the rows, so a very large file is
numbered by many tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import prefix_scan

LINE_SCHEMA = "value string"


def write_text_folder(lines: DataFrame, folder: str, file_col: str, order_col: str, line_col: str) -> None:
    """Write one UTF-8 text file per ``file_col`` value, lines in ``order_col`` order, each
    ended by a newline. Files land in ``folder/<file_col>=<name>/``."""
    (
        lines.repartition(file_col)
        .sortWithinPartitions(file_col, order_col)
        .select(F.col(line_col).alias("value"), file_col)
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy(file_col)
        .text(folder)
    )


def read_text_folder(spark: SparkSession, folder: str, file_col: str = "file_name") -> DataFrame:
    """Read a folder written by :func:`write_text_folder` back as ``file_col, line_no, line``."""
    raw = (
        spark.read.schema(f"{LINE_SCHEMA}, {file_col} string")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col(file_col),
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    ranked = prefix_scan(raw, ["_path", "_block", "_pos"], rank="_rank")
    first = ranked.groupBy("_path").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "_path").select(
        file_col, (F.col("_rank") - F.col("_first") + 1).cast("int").alias("line_no"), "line"
    )


def read_lines(spark: SparkSession, folder: str, file_col: str = "file_name") -> DataFrame:
    """The lines of a folder written by :func:`write_text_folder`, without numbers."""
    rows = spark.read.schema(f"{LINE_SCHEMA}, {file_col} string").option("lineSep", "\n").text(folder)
    return rows.select(F.col("value").alias("line"))
