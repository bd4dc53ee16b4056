"""Column-level building blocks shared by the operators."""

from profitscope.functions.numeric import clip, ratio, ratio_or_zero, round_half_even, to_decimal
from profitscope.functions.text import (
    extract_project_code,
    parse_amount,
    strip_edges,
    truncate_name,
    week_label,
)

__all__ = [
    "clip",
    "extract_project_code",
    "parse_amount",
    "ratio",
    "ratio_or_zero",
    "round_half_even",
    "strip_edges",
    "to_decimal",
    "truncate_name",
    "week_label",
]
