"""Column expressions shared by the operators (all JVM-side, no Python)."""

from linewise.functions.text import (
    WORD_PATTERN,
    fold_case,
    format_count,
    is_blank,
    strip_final_cr,
    strip_leading_bom,
    tokens,
    trim_white_space,
)
from linewise.functions.values import audit_line, value_text, value_type

__all__ = [
    "WORD_PATTERN",
    "audit_line",
    "fold_case",
    "format_count",
    "is_blank",
    "strip_final_cr",
    "strip_leading_bom",
    "tokens",
    "trim_white_space",
    "value_text",
    "value_type",
]
