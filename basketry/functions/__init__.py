"""Column expressions shared by the operators: line grammar, item sets, display text."""

from basketry.functions.formatting import format_itemset, format_rule, shortest_double_text
from basketry.functions.parsing import line_items, line_is_valid, strip_control
from basketry.functions.sets import item_set, size_band

__all__ = [
    "format_itemset",
    "format_rule",
    "item_set",
    "line_is_valid",
    "line_items",
    "shortest_double_text",
    "size_band",
    "strip_control",
]
