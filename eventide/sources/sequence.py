"""A counter source: 1, 2, 3, ... as numbers or prefixed texts, optionally once per source
instance (each instance emits the whole sequence)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, n: int, instances: int = 1, prefix: str | None = None) -> DataFrame:
    """Rows ``instance, value`` for values 1..n, repeated for every instance."""
    df = spark.range(1, n + 1).withColumnRenamed("id", "value")
    if instances > 1:
        df = df.withColumn("instance", F.explode(F.sequence(F.lit(0), F.lit(instances - 1))))
    else:
        df = df.withColumn("instance", F.lit(0))
    if prefix is not None:
        df = df.withColumn("value", F.concat(F.lit(prefix), F.col("value").cast("string")))
    return df.select("instance", "value")


def sequence_stream(spark: SparkSession, rows_per_batch: int, prefix: str | None = None) -> DataFrame:
    """An unbounded counter as a stream: each micro-batch adds ``rows_per_batch`` values."""
    df = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    value = F.col("value") + 1
    return df.select((F.concat(F.lit(prefix), value.cast("string")) if prefix is not None else value).alias("value"))
