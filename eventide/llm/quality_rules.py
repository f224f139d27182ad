"""Quality rules on whole texts: repetition and symbol counts, and how far a text's characters and
common words lie from what its language looks like."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 50           # shorter texts fail
MOST_REPEATED = 50         # percent of words in repeated three-word windows
LEAST_CHARS = 200          # characters from which character classes are compared
LEAST_COMPARED = 80        # words from which common words are compared
MOST_CHAR_DISTANCE = 0.18  # Jensen-Shannon distance, 0 to 1, to the nearest language
MOST_WORD_DISTANCE = 0.42

SPACE = " \t\n\x0b\f\r"
DIGITS = "0123456789"
MARKS = ".,;:!?'\"-()"
SYMBOLS = "#*$%&|<>@=+/\\_^~{}[]`"
# Share of white space, digits, punctuation, symbols and letters in running text.
CHARACTERS = {
    "en": (0.165, 0.005, 0.028, 0.002, 0.80),
    "de": (0.140, 0.005, 0.023, 0.002, 0.83),
    "fr": (0.165, 0.005, 0.028, 0.002, 0.80),
    "es": (0.160, 0.005, 0.023, 0.002, 0.81),
}
# The most common words of each language, most common first.
COMMON = {
    "en": "the of and to in a is that for it was on are as with be by this from or at an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec ce",
    "es": "de la que el en y a los del se las por un para con no una su al es lo como",
}
COMMON_SHARE = 0.4   # of running text; the n-th word's part is in proportion to 1 / (n + 1)
ALL_COMMON = list(dict.fromkeys(" ".join(COMMON.values()).split()))


def _distance(found: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms that each sum to 1."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    parts = F.zip_with(found, F.array(*map(F.lit, reference)), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def _word_distance(counts: Column, total: Column, common: Sequence[str]) -> Column:
    """Of the histogram of a language's ``common`` words, all others taken together."""
    weights = [1 / (n + 2) for n in range(len(common))]
    reference = [COMMON_SHARE * w / sum(weights) for w in weights]
    shares = F.transform(F.array(*(F.lit(ALL_COMMON.index(w)) for w in common)), lambda i: F.get(counts, i) / total)
    rest = F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    return _distance(F.concat(shares, F.array(rest)), [*reference, 1 - sum(reference)])


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


# Words in three-word windows that come twice or more: window hashes are sorted with their places,
# equal neighbours found, and the places of those windows sorted again, so that each word counts
# once. That needs no row for each window.
REPEATED = """
    aggregate(
      sort_array(flatten(transform(
        array(sort_array(transform(windows, (h, i) -> struct(h as h, i as i)))),
        s -> transform(
          filter(
            transform(s, (x, k) -> struct(
              x.i as i,
              (k > 0 and get(s, k - 1).h = x.h) or (k + 1 < size(s) and get(s, k + 1).h = x.h) as twice)),
            x -> x.twice),
          x -> x.i)))),
      struct(0L as n, -3 as last),
      (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last),
      a -> a.n)
"""


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, char_distance,
    word_distance) for every row, repeated ones included; ``row`` holds all columns of ``docs``.

    Words are runs of anything but ASCII white space; a null text has none. The distances are
    those to the nearest language, null for texts too short for them to mean something. Windows
    are compared by 64-bit hashes.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split(F.translate("text", SPACE, " " * 6), " "), ""))
    rows = rows.withColumn("windows", F.expr("""
        if(size(words) < 3, array(),
           transform(slice(words, 1, size(words) - 2), (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))))"""))
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(ALL_COMMON))
    rows = rows.withColumn("common", F.transform(common, lambda w: F.array_position(F.array(*map(F.lit, ALL_COMMON)), w).cast("int")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACE, "") != "")
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length("text").alias("chars"),
        F.array(*(_count_of(F.col("text"), c) for c in (SPACE, DIGITS, MARKS, SYMBOLS))).alias("classes"),
        _count_of(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(array_distinct(windows)) = size(windows), 0L, {REPEATED})").alias("n_repeat_words"),
        F.transform(
            F.sequence(F.lit(1), F.lit(len(ALL_COMMON))), lambda i: F.size("common") - F.size(F.array_remove("common", i))
        ).alias("counts"),
    )
    rows = rows.withColumn("shares", F.transform(
        F.concat("classes", F.array(F.col("chars") - F.aggregate("classes", F.lit(0), lambda a, x: a + x))),
        lambda n: n / F.greatest("chars", F.lit(1)),
    ))
    char_distance = F.least(*(_distance(F.col("shares"), reference) for reference in CHARACTERS.values()))
    word_distance = F.least(*(_word_distance(F.col("counts"), F.greatest("n_words", F.lit(1)), words.split()) for words in COMMON.values()))
    return rows.select(
        "row", "n_words", (F.col("chars") - F.get("classes", F.lit(0))).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("chars") >= LEAST_CHARS, char_distance).alias("char_distance"),
        F.when(F.col("n_words") >= LEAST_COMPARED, word_distance).alias("word_distance"),
    )


def judge_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The measures of each row with two verdicts: ``base_failed`` for texts of fewer than 50 words
    or with more than half of their words in repeated windows, and ``kept`` for the others whose
    characters and common words lie within reach of a language. Lengths too short for a distance
    are not held against a text."""
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    near = (F.coalesce("char_distance", F.lit(0.0)) <= MOST_CHAR_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
    # A filter on the verdict must not be pushed below the measures, where each would be worked out
    # again for every word; Spark never moves one past a row number.
    numbered = F.monotonically_increasing_id() >= 0
    return text_measures(docs, text_col).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & near & numbered)
