"""Tokenizers of the word-count jobs, as array expressions.

Java's ``String.split`` drops trailing empty pieces and returns the whole text when nothing
matches; Spark's ``split`` keeps every piece. The expressions below take trailing empty pieces
away, which reproduces the Java results exactly:

* an empty text gives one empty token,
* a text made only of delimiters gives no token,
* a leading delimiter run gives a leading empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: anything but ASCII letters, digits and underscore (Java \W).
NON_WORD = "[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonword_tokens_keep_leading(line, pattern: str = NON_WORD) -> Column:
    """Lower-cased line split on runs of non-word characters, Java ``split`` semantics."""
    pieces = F.split(F.lower(_col(line)), pattern, -1)  # a run of delimiters at the end leaves one empty piece
    return F.get(F.transform(F.array(pieces), lambda p: (
        F.when((F.size(p) < 2) | (F.element_at(p, -1) != ""), p)
        .when((F.size(p) == 2) & (F.get(p, F.lit(0)) == ""), F.slice(p, 1, 0))
        .otherwise(F.slice(p, 1, F.size(p) - 1))
    )), F.lit(0))


def nonword_tokens(line, pattern: str = NON_WORD) -> Column:
    """Lower-cased words of a line: split on runs of non-word characters, empties dropped.

    Non-ASCII letters are separators, so ``Café über`` gives ``caf``, ``ber``.
    """
    return F.filter(F.split(F.lower(_col(line)), pattern, -1), lambda t: t != F.lit(""))


def space_tokens(line) -> Column:
    """Pieces between single spaces, case and punctuation kept, Java ``split(" ")`` semantics."""
    text = _col(line)
    stripped = F.rtrim(text)
    return F.when((text != "") & (stripped == ""), F.array().cast("array<string>")).otherwise(F.split(stripped, " ", -1))
