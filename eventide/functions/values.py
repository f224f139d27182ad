"""Parsing of untrusted value texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(value, max_digits: int = 18) -> Column:
    """The integer a text spells, or null.

    Accepted: an optional '-' followed by 1..max_digits ASCII digits and nothing else - no
    spaces, '+', decimals, exponents or non-ASCII digits. ``\\z`` anchors at the true end of
    the text (Java's ``$`` would also accept a trailing newline).
    """
    text = _col(value)
    pattern = f"^-?[0-9]{{1,{max_digits}}}\\z"
    return F.when(text.rlike(pattern), text.cast("long"))
