"""A table kept as numbered versions: readers see the newest whole one, writers add the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """Versions are folders ``version=1``, ``version=2``, ... of Parquet files below ``folder``. A version is
    written elsewhere and then moved to its name in one step, so a failed write is never seen."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def newest(self) -> int:
        """The number of the newest version; 0 before the first."""
        if not self._files.exists(self._path(self.folder)):
            return 0
        names = [entry.getPath().getName() for entry in self._files.listStatus(self._path(self.folder))]
        return max((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), default=0)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/version={self.newest}")

    def add(self, df: DataFrame) -> int:
        """Write ``df``, which may read the newest version, as the next one."""
        number, written = self.newest + 1, f"{self.folder}/_written-{uuid.uuid4().hex}"
        df.write.parquet(written)
        target = self._path(f"{self.folder}/version={number}")
        if self._files.exists(target) or not self._files.rename(self._path(written), target):
            raise OSError(f"version {number} of {self.folder} was written by someone else")
        return number
