"""The basket and profile line grammar.

A line is a list of 32-bit integers separated by single spaces. Characters up
to U+0020 (spaces, tabs, carriage returns and other control characters) are
stripped from both ends first. Each piece must be an optional sign followed by
ASCII digits and must fit a signed 32-bit integer, so ``+5 -3 007`` reads as
``[5, -3, 7]`` while a blank line, a double space, an inner tab, a decimal or
``2147483648`` are malformed.

Everything here is a plain Catalyst expression, so parsing runs inside
whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: U+0000 to U+0020.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# One item: optional sign, then one or more ASCII digits.
_ITEM_TOKEN = r"\A[+-]?[0-9]+\z"


def strip_control(line: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends of ``line``."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, _EDGE_CONTROL, "")


def _pieces(line: Column | str) -> Column:
    return F.split(strip_control(line), " ", -1)


def line_is_valid(line: Column | str) -> Column:
    """True when every piece of the stripped line is a signed 32-bit decimal."""
    return F.forall(
        _pieces(line),
        lambda p: p.rlike(_ITEM_TOKEN) & p.try_cast("int").isNotNull(),
    )


def line_items(line: Column | str) -> Column:
    """Items of a line in line order, repeats kept; null for a malformed line."""
    return F.when(
        line_is_valid(line),
        F.transform(_pieces(line), lambda p: p.try_cast("int")),
    )
