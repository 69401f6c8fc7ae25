"""Column-level helpers: one-line Spark expressions shared by the operators."""

from wolens.functions.numeric import (
    clip,
    nan_to_null,
    round_half_even,
    snap_round_half_even,
)
from wolens.functions.text import (
    WHITESPACE,
    canonical_label,
    lookup,
    strip_whitespace,
    title_case,
)
from wolens.functions.uniform import uniform

__all__ = [
    "WHITESPACE",
    "canonical_label",
    "clip",
    "lookup",
    "nan_to_null",
    "round_half_even",
    "snap_round_half_even",
    "strip_whitespace",
    "title_case",
    "uniform",
]
