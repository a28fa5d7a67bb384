"""Column expressions shared by the operators."""

from adpulse.functions.fields import field, parse_int32, split_fields
from adpulse.functions.metrics import click_rate, is_click, is_impression
from adpulse.functions.terminal import TERMINAL_TYPES, TERMINAL_TYPE_NAMES, terminal_type
from adpulse.functions.text import base_name, file_day, float_text, tsv_line

__all__ = [
    "TERMINAL_TYPES",
    "TERMINAL_TYPE_NAMES",
    "base_name",
    "click_rate",
    "field",
    "file_day",
    "float_text",
    "is_click",
    "is_impression",
    "parse_int32",
    "split_fields",
    "terminal_type",
    "tsv_line",
]
