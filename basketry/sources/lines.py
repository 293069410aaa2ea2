"""Raw basket and profile lines: parse, validate, quarantine.

Lines come as rows ``(source, line_no, line)``: the text files the baskets and
profiles were delivered in. A strict read fails the job on the first
malformed line, before anything is written; a lenient read keeps the valid
lines and sets the others aside with their source, number and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import line_is_valid, line_items
from basketry.functions.sets import item_set
from basketry.operators.baskets import ITEMS, WEIGHT


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid`` and its parsed ``items`` (null when malformed)."""
    return lines.select(
        "source",
        "line_no",
        "line",
        line_is_valid("line").alias("valid"),
        line_items("line").alias(ITEMS),
    )


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Keep every row, but make any action over it fail on a malformed line.

    The check is a filter, so it cannot be pruned away with unused columns.
    """
    guard = F.when(F.col("valid"), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("malformed line "),
                F.col("line_no").cast("string"),
                F.lit(" in "),
                F.col("source"),
            )
        )
    )
    return parsed.where(guard)


def one_source(lines: DataFrame, source: str) -> DataFrame:
    """The lines of one file."""
    return lines.where(F.col("source") == F.lit(source))


def strict_items(lines: DataFrame) -> DataFrame:
    """``line_no`` and ``items`` in line order, repeats kept; malformed lines fail the job."""
    return fail_on_invalid(parse_lines(lines)).select("line_no", ITEMS)


def strict_baskets(lines: DataFrame) -> DataFrame:
    """Basket table keyed by ``line_no``; every line is a basket, blank or not."""
    return fail_on_invalid(parse_lines(lines)).select(
        "line_no", item_set(ITEMS).alias(ITEMS), F.lit(1).cast("long").alias(WEIGHT)
    )


def strict_profiles(lines: DataFrame) -> DataFrame:
    """Profiles: ``profile_id`` = line number, ``items`` = the set of the line's items."""
    return fail_on_invalid(parse_lines(lines)).select(
        F.col("line_no").alias("profile_id"), item_set(ITEMS).alias(ITEMS)
    )


def validated_lines(lines: DataFrame, as_set: bool = False) -> DataFrame:
    """Every line with ``valid`` and ``items`` (as a set when ``as_set``)."""
    parsed = parse_lines(lines)
    items = F.when(F.col("valid"), item_set(ITEMS)) if as_set else F.col(ITEMS)
    return parsed.select("source", "line_no", "line", "valid", items.alias(ITEMS))


def quarantine(validated: DataFrame) -> DataFrame:
    """Malformed lines with their source, line number and raw text."""
    return validated.where(~F.col("valid")).select("source", "line_no", "line")


def lenient_baskets(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines as a basket table keyed by source and line_no, quarantined lines)."""
    v = validated_lines(lines, as_set=True)
    baskets = v.where("valid").select("source", "line_no", ITEMS, F.lit(1).cast("long").alias(WEIGHT))
    return baskets, quarantine(v)
