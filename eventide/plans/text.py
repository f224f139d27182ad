"""Word-count jobs over lines of text.

Tokenizers (see :mod:`eventide.functions.text`):

* words: lower-cased, split on runs of characters other than ASCII letters, digits and '_',
  empty pieces dropped;
* words keeping a leading empty piece (Java ``split`` semantics);
* tokens between single spaces, case and punctuation kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import tables
from eventide.functions.text import nonword_tokens, nonword_tokens_keep_leading, space_tokens
from eventide.sources.tables_io import materialize


def _lines(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return tables.table(spark, root, "text_lines", *(cols or ("line",)))


def count_tokens(lines: DataFrame, tokens, out_col: str) -> DataFrame:
    """Occurrences of each token over all lines (partial counts per task, then one shuffle)."""
    return lines.select(F.explode(tokens).alias(out_col)).groupBy(out_col).agg(F.count(F.lit(1)).alias("n"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Words of a ``line`` column and their counts, written to an output folder and read back."""
    counts = count_tokens(lines, nonword_tokens(F.col("line")), "word")
    return materialize(counts, "text_word_count")


def text_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words and their counts over the text_lines table."""
    return word_counts(_lines(spark, root))


TEXT_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def text_word_count_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Tokens split on single spaces and their counts, written to an output folder."""
    counts = count_tokens(_lines(spark, root), space_tokens(F.col("line")), "token")
    return materialize(counts, "text_word_count_spaces")


TEXT_WORD_COUNT_SPACES_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM text_lines)
GROUP BY token
"""


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tokens of the splitter that keeps a leading empty piece."""
    return _lines(spark, root).select(F.explode(nonword_tokens_keep_leading(F.col("line"))).alias("word")).distinct()


DISTINCT_WORDS_SQL = """
WITH l AS (SELECT lower(line) AS s FROM text_lines),
     t AS (SELECT s, regexp_replace(s, '[^A-Za-z0-9_]+$', '') AS stripped FROM l)
SELECT DISTINCT unnest(CASE WHEN s <> '' AND stripped = '' THEN []::VARCHAR[]
                            ELSE regexp_split_to_array(stripped, '[^A-Za-z0-9_]+') END) AS word FROM t
"""


def word_count_top_n(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word ascending)."""
    counts = count_tokens(_lines(spark, root), nonword_tokens(F.col("line")), "word")
    order = [F.col("n").desc(), F.col("word").asc()]
    return counts.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("pos"), "word", "n"
    )


WORD_COUNT_TOP_N_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS pos, word, n FROM (""" + TEXT_WORD_COUNT_SQL + """)
ORDER BY n DESC, word LIMIT 20
"""


def flat_map(spark: SparkSession, root: str) -> DataFrame:
    """One row per kept word of each line, with its 1-based position."""
    lines = _lines(spark, root, "line_id", "line")
    return lines.select("line_id", F.posexplode(nonword_tokens(F.col("line"))).alias("p", "word")).select(
        "line_id", (F.col("p") + 1).alias("pos"), "word"
    )


FLAT_MAP_SQL = """
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY i)::INTEGER AS pos, word FROM (
  SELECT line_id, unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word,
         unnest(range(1, len(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) + 1)) AS i
  FROM text_lines) WHERE word <> ''
"""


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and length of the lines of a partition; the matcher is made once for all its batches."""
    matcher = pc.MatchSubstringOptions("[A-Za-z0-9_]+")
    for batch in batches:
        lowered = batch.column("lowered")
        yield pa.RecordBatch.from_arrays(
            [batch.column("line_id"), pc.count_substring_regex(lowered, options=matcher).cast("int32"), batch.column("n_chars")],
            ["line_id", "n_words", "n_chars"],
        )


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per line: word count and length in code points, from a per-partition function."""
    lines = _lines(spark, root, "line_id", "line").select("line_id", F.lower("line").alias("lowered"), F.length("line").alias("n_chars"))
    return lines.mapInArrow(_count_words, "line_id long, n_words int, n_chars int")


MAP_PARTITIONS_SQL = """
SELECT line_id, len(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> ''))::INTEGER AS n_words,
       length(line)::INTEGER AS n_chars FROM text_lines
"""
