"""Jobs over the keyed speed table and the speed topic that feeds it.

Messages become cells under row key ``'lastSpeed' + text``, column ``f:slv``, value ``text``,
version = the message's broker timestamp in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators import keyed_table as kt
from eventide.operators.history import looking_back
from eventide.sources import topic
from eventide.sources.tables_io import materialize
from eventide.session import default_parallelism

ROW_PREFIX = "lastSpeed"
FAMILY = "f"
QUALIFIER = "slv"


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return tables.table(spark, root, "speed_cells", *kt.CELL_VERSION, "value")


def keyed_current_view(spark: SparkSession, root: str) -> DataFrame:
    """The value at the highest version of every cell."""
    return kt.current_view(_cells(spark, root))


_CURRENT_SQL = """
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC NULLS LAST) AS rn FROM speed_cells) WHERE rn = 1
"""
KEYED_CURRENT_VIEW_SQL = _CURRENT_SQL


def keyed_version_retention(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """The newest ``keep`` versions of every cell, rewritten as a table sorted by row key."""
    kept = kt.retain_versions(_cells(spark, root).distinct(), keep)
    return materialize(kt.sorted_by_key(kept), "keyed_version_retention").select(
        *kt.CELL_VERSION, "value", "rank"
    )


KEYED_VERSION_RETENTION_SQL = """
SELECT row_key, family, qualifier, version, value, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
  FROM (SELECT row_key, family, qualifier, version, max(value) AS value FROM speed_cells GROUP BY ALL))
WHERE rank <= 3
"""


def keyed_table_range_scan(spark: SparkSession, root: str, start: str = "lastSpeed1",
                           stop: str = "lastSpeed4") -> DataFrame:
    """Row keys in ``[start, stop)`` with their newest f:slv value."""
    return kt.range_scan(_cells(spark, root), start, stop, FAMILY, QUALIFIER)


KEYED_TABLE_RANGE_SCAN_SQL = """
WITH r AS (SELECT * FROM speed_cells WHERE row_key >= 'lastSpeed1' AND row_key < 'lastSpeed4'),
     v AS (SELECT row_key, value FROM (
             SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY version DESC, value DESC NULLS LAST) AS rn
             FROM r WHERE family = 'f' AND qualifier = 'slv') WHERE rn = 1)
SELECT k.row_key, v.value FROM (SELECT DISTINCT row_key FROM r) k LEFT JOIN v USING (row_key)
"""


def decoded_messages(spark: SparkSession, root: str, spread: bool = False) -> DataFrame:
    """Speed messages once each, with decoded texts and epoch-millisecond times."""
    msgs = topic.read_topic_files(spark, f"{root.rstrip('/')}/speed_topic.parquet")
    if spread:
        msgs = msgs.repartition(default_parallelism(spark))
    return topic.once_per_message(msgs).select(
        "topic", "partition", "offset",
        F.unix_millis(F.col("timestamp")).alias("ts_ms"),
        topic.utf8_text(F.col("key")).alias("key_text"),
        topic.utf8_text(F.col("value")).alias("value_text"),
    ).withColumn("valid", F.col("value_text").isNotNull())


def speed_topic_read(spark: SparkSession, root: str) -> DataFrame:
    """The topic from its earliest offsets as texts, spread evenly over tasks first."""
    return decoded_messages(spark, root, spread=True)


SPEED_TOPIC_READ_SQL = """
SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS ts_ms,
       CASE WHEN key IS NULL THEN NULL ELSE try(decode(key)) END AS key_text,
       CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS value_text,
       value IS NOT NULL AND try(decode(value)) IS NOT NULL AS valid
FROM speed_topic
"""


def new_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells the speed topic writes: one per distinct valid message."""
    msgs = decoded_messages(spark, root).filter(F.col("valid"))
    return kt.cells_from_texts(msgs, F.col("value_text"), F.col("ts_ms"), ROW_PREFIX, FAMILY, QUALIFIER)


def speed_cells_merge(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table after merging the topic's writes, written as a new table version."""
    merged = kt.merge_cells(_cells(spark, root).distinct(), new_cells(spark, root))
    return materialize(kt.sorted_by_key(merged), "speed_cells_merge").select(*kt.CELL_VERSION, "value")


SPEED_CELLS_MERGE_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS ts_ms, try(decode(value)) AS t
           FROM speed_topic WHERE value IS NOT NULL),
     n AS (SELECT 'lastSpeed' || t AS row_key, 'f' AS family, 'slv' AS qualifier, ts_ms AS version, t AS value, 1 AS is_new
           FROM m WHERE t IS NOT NULL),
     e AS (SELECT DISTINCT row_key, family, qualifier, version, value, 0 AS is_new FROM speed_cells),
     u AS (SELECT * FROM n UNION ALL SELECT * FROM e)
SELECT row_key, family, qualifier, version, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, version
                               ORDER BY is_new DESC, value DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
"""


def keyed_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that the topic wrote to a cell, with the message that wrote it and the number of
    newer versions of that cell. Versions are counted along time, so one cell may hold most of the topic."""
    valid = decoded_messages(spark, root).where("valid")
    written = kt.cells_from_texts(valid, F.col("value_text"), F.col("ts_ms"), ROW_PREFIX, FAMILY, QUALIFIER, keep=topic.MESSAGE_ID)
    versions = written.select("row_key", "version", (-F.col("version")).alias("_age")).distinct()
    ranked = looking_back(versions, ["row_key"], "_age", {"n_newer": (F.sum, F.lit(1).cast("long"))}, False)
    return written.join(ranked, ["row_key", "version"]).select(*topic.MESSAGE_ID, "row_key", "version", "value", "n_newer")


KEYED_TABLE_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS version, try(decode(value)) AS value
           FROM speed_topic WHERE value IS NOT NULL)
SELECT topic, partition, "offset", 'lastSpeed' || value AS row_key, version, value,
       dense_rank() OVER (PARTITION BY value ORDER BY version DESC) - 1 AS n_newer
FROM m WHERE value IS NOT NULL
"""


def speed_topic_current(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the topic-to-table pipeline: per written row key, its value, newest
    version and number of distinct messages that wrote it."""
    cells = new_cells(spark, root)
    return cells.groupBy("row_key").agg(
        F.max(F.struct("version", "value")).alias("_v"), F.count(F.lit(1)).alias("n_writes")
    ).select("row_key", F.col("_v.value").alias("value"), F.col("_v.version").alias("version"), "n_writes")


SPEED_TOPIC_TO_KEYED_TABLE_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", epoch_ms(timestamp) AS ts_ms, try(decode(value)) AS t
           FROM speed_topic WHERE value IS NOT NULL)
SELECT 'lastSpeed' || t AS row_key, any_value(t) AS value, max(ts_ms) AS version, count(*) AS n_writes
FROM m WHERE t IS NOT NULL GROUP BY 1
"""
