"""Item-set expressions.

Baskets and profiles are sets: repeats and scan order carry no meaning and
null elements are not items. The canonical form is a distinct array sorted in
the item type's natural order (numeric for integers, binary for strings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the profile size bands 0 to 3; larger profiles fall in band 4.
SIZE_BAND_BOUNDS = (25, 50, 100, 500)


def item_set(items: Column | str) -> Column:
    """Distinct non-null items in ascending order; an empty array for null."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(c, F.array()), lambda x: x.isNotNull())))


def item_set_of(items: Column | str, element_type: str) -> Column:
    """Like :func:`item_set`, typing the empty array for a null input."""
    c = F.col(items) if isinstance(items, str) else items
    empty = F.array().cast(f"array<{element_type}>")
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(c, empty), lambda x: x.isNotNull())))


def size_band(size: Column | str) -> Column:
    """Band number 0 to 4 for a profile of ``size`` distinct items."""
    s = F.col(size) if isinstance(size, str) else size
    expr = F.lit(len(SIZE_BAND_BOUNDS))
    for band in reversed(range(len(SIZE_BAND_BOUNDS))):
        expr = F.when(s <= SIZE_BAND_BOUNDS[band], F.lit(band)).otherwise(expr)
    return expr.cast("int")
