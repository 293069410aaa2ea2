"""The basket and profile line grammar, strict and lenient reads, and numbered text folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.functions.parsing import line_is_valid, line_items
from basketry.sources import lines as L
from basketry.sources.text import number_file_lines

GOOD = {
    "1 2": [1, 2],
    "  1 2  ": [1, 2],
    "\t1 2\r": [1, 2],
    "+5 -3 007": [5, -3, 7],
    "2147483647 -2147483648": [2147483647, -2147483648],
    "0": [0],
}
BAD = ["", "   ", "1  2", "1\t2", "1.5", "2147483648", "-2147483649", "a", "1,2", "--1"]


def _lines(spark, texts, source="D.dat"):
    return spark.createDataFrame([(source, i, t) for i, t in enumerate(texts)], "source string, line_no long, line string")


def test_grammar(spark):
    texts = list(GOOD) + BAD
    rows = (
        spark.createDataFrame([(t,) for t in texts], "line string")
        .select("line", line_is_valid("line").alias("ok"), line_items("line").alias("items"))
        .collect()
    )
    got = {r["line"]: (r["ok"], r["items"]) for r in rows}
    for t, items in GOOD.items():
        assert got[t] == (True, items), t
    for t in BAD:
        assert got[t] == (False, None), t


def test_strict_read_fails_on_a_bad_line(spark):
    with pytest.raises(Exception, match="malformed line 1"):
        L.strict_baskets(_lines(spark, ["1 2", "1  2", "3"])).collect()


def test_lenient_read_quarantines(spark):
    baskets, bad = L.lenient_baskets(_lines(spark, ["1 2 2", "x", "3", "", "4 -1"]))
    assert sorted((r["line_no"], r["items"]) for r in baskets.collect()) == [(0, [1, 2]), (2, [3]), (4, [-1, 4])]
    assert sorted((r["line_no"], r["line"]) for r in bad.collect()) == [(1, "x"), (3, "")]


def test_profiles_are_sets_numbered_by_line(spark):
    profiles = L.strict_profiles(_lines(spark, ["3 3 1", "2"], "U.dat")).orderBy("profile_id").collect()
    assert [(r["profile_id"], r["items"]) for r in profiles] == [(0, [1, 3]), (1, [2])]


def test_numbered_text_folder_round_trip(spark, out_dir):
    texts = [f"{i} {i + 1}" for i in range(500)]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_no long, line string").repartition(7)
    back = number_file_lines(spark, lines, out_dir, files=4).orderBy("line_index").collect()
    assert [(r["line_index"], r["line"]) for r in back] == list(enumerate(texts))
    assert lines.where(F.col("line_no") < 0).count() == 0
