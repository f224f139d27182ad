"""A search index over text files: which files and lines hold a word, however it is written."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import tables
from eventide.operators.udfs import flat_map, table_function
from eventide.session import work_dir
from eventide.sources.tables_io import materialize

SHARDS = 64   # folders of an index, each with the terms that hash to it


def normalised(text: str) -> str:
    """``text`` without differences of case, width and composition."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())


def line_terms(line: str | None) -> Iterator[tuple[str, int]]:
    """Each term of a line, a longest run of letters, marks and numbers, with how often it occurs."""
    import regex

    yield from Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", normalised(line or ""))).items()


def index_lines(lines: DataFrame) -> DataFrame:
    """One row per term and file of ``lines`` (``file_name, line_no, line``): occurrences, the lines they are on
    and the number of files that hold the term."""
    found = flat_map(lines, table_function(line_terms, "term string, times int"), "line")
    held = found.groupBy("term", "file_name").agg(F.sum("times").alias("n"), F.array_sort(F.collect_set("line_no")).alias("lines"))
    held = materialize(held, "terms_of_files")
    files = held.groupBy("term").agg(F.count(F.lit(1)).alias("n_files"))
    return held.join(files, "term")


def _shard(term):
    return F.pmod(F.xxhash64(term), F.lit(SHARDS)).cast("int")


def write_index(index: DataFrame, folder: str) -> None:
    """Write an index for :func:`look_up`: a folder for each shard of terms, in their order. A term in very many
    files is spread over several tasks."""
    order = ["shard", "term", "file_name"]
    sharded = index.withColumn("shard", _shard(F.col("term")))
    sharded.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(folder)


def look_up(spark: SparkSession, folder: str, word: str) -> DataFrame:
    """The files and lines that hold ``word``. Only the folder of its shard is read, and of that only the
    row groups whose range of terms it falls in."""
    term = normalised(word)
    shard = spark.range(1).select(_shard(F.lit(term))).first()[0]
    return spark.read.parquet(folder).where((F.col("shard") == shard) & (F.col("term") == term)).drop("shard")


def text_search_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The search index of all text files, as written to ``folder``."""
    folder = folder or work_dir(spark, "text_search_index")
    index = index_lines(tables.table(spark, root, "text_lines", "file_name", "line_no", "line"))
    write_index(index, folder)
    return spark.read.schema(index.schema).parquet(folder).select("term", "file_name", "n", "lines", "n_files")
