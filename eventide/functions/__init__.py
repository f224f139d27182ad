"""Column expressions shared by the operators (all JVM-side, inside whole-stage codegen)."""

from eventide.functions.text import (
    nonword_tokens,
    nonword_tokens_keep_leading,
    space_tokens,
)
from eventide.functions.time import (
    MS_PER_DAY,
    floor_div,
    format_epoch_ms,
    utc_day,
    window_end,
    window_start,
)
from eventide.functions.values import strict_int

__all__ = [
    "MS_PER_DAY",
    "floor_div",
    "nonword_tokens",
    "nonword_tokens_keep_leading",
    "space_tokens",
    "strict_int",
    "utc_day",
    "window_end",
    "window_start",
]
