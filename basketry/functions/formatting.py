"""Display text for itemsets and rules.

Itemsets print as ``{1,2}: 5`` (no space after the comma) and rules as
``{1, 2} => 3: 0.6`` (one space after the comma). A confidence prints as the
shortest decimal that reads back as the same double, always with a fractional
part, switching to ``1.0E-4`` style below 0.001 and from 10 million up.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def double_text(x: float) -> str:
    """Shortest round-trip text of ``x`` in the JVM's ``Double.toString`` layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digit_tuple, exp = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, digit_tuple)).rstrip("0")
    exp += len("".join(map(str, digit_tuple))) - len(digits)
    digits = digits.lstrip("0") or "0"
    point = len(digits) + exp  # digits before the decimal point
    sci_exp = point - 1
    if -3 <= sci_exp < 7:
        if exp >= 0:
            body = digits + "0" * exp + ".0"
        elif point > 0:
            body = digits[:point] + "." + digits[point:]
        else:
            body = "0." + "0" * (-point) + digits
    else:
        body = digits[0] + "." + (digits[1:] or "0") + "E" + str(sci_exp)
    return ("-" if sign else "") + body


@pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else double_text(float(v)))


def shortest_double_text(value: Column | str) -> Column:
    """Column form of :func:`double_text`, evaluated in Arrow batches."""
    return _double_text_udf(F.col(value) if isinstance(value, str) else value)


def format_itemset(items: Column | str, freq: Column | str) -> Column:
    """``{1,2}: 5``: items joined by a bare comma, then the count."""
    i = F.col(items) if isinstance(items, str) else items
    f = F.col(freq) if isinstance(freq, str) else freq
    return F.concat(F.lit("{"), F.array_join(i, ","), F.lit("}: "), f.cast("string"))


def format_rule(antecedent: Column | str, consequent: Column | str, confidence: Column | str) -> Column:
    """``{1, 2} => 3: 0.6``: antecedent joined by comma and space, then the confidence."""
    a = F.col(antecedent) if isinstance(antecedent, str) else antecedent
    c = F.col(consequent) if isinstance(consequent, str) else consequent
    return F.concat(
        F.lit("{"),
        F.array_join(a, ", "),
        F.lit("} => "),
        c.cast("string"),
        F.lit(": "),
        shortest_double_text(confidence),
    )
