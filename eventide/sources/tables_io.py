"""Writing a result as a table in the shared work folder and reading it back.

A written table cuts the lineage (an executor lost later recomputes from the table, not
from the raw input) and is how jobs hand results to quarantine or output folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventide.session import work_dir


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` under a fresh folder of the work root and return the table read back."""
    path = write_table(df, work_dir(df.sparkSession, name), partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
