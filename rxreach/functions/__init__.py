"""Column expressions shared by the operators: text normalisation and rounding."""

from rxreach.functions.rounding import (
    ratio_round_half_up,
    round_half_even,
    round_half_up,
)
from rxreach.functions.text import strip_unicode, title_case

__all__ = [
    "ratio_round_half_up",
    "round_half_even",
    "round_half_up",
    "strip_unicode",
    "title_case",
]
