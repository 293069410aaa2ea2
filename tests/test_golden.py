"""Small hand-checked cases: ordering, ties, thresholds, edge cases and the main job's files."""

from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from basketry import (
    association_rules,
    conditional_bases,
    encode_baskets,
    frequent_items,
    frequent_itemsets,
    rank_items,
    rank_rules,
    recommend,
    recommend_by_band,
    shard_baskets,
    support_threshold,
)
from basketry.operators.baskets import as_basket_table, compact_prefixes
from basketry.plans.file_jobs import run_main_job
from basketry.sources.text import read_text_folder

BASKETS_F1 = ["1 2 3", "1 2 10", "1 2", "1 3", "1 2 3 10", "2 3", "1 10", "1 2 3", "1 7", "2"]
PROFILES_F1 = ["1", "3", "1 2", "10", "7", "1 2 3 10", "3 3 1", "2 10", "99 2", "1 3 10"]
RECS_F1 = [2, 1, 3, 1, 0, 0, 2, 1, 1, 2]

FREQ_LINES_F1 = ["1", "10", "10 1", "10 2", "10 2 1", "2", "2 1", "3", "3 1", "3 2", "3 2 1"]
FREQ_COUNTS_F1 = {
    (1,): 8, (10,): 3, (1, 10): 3, (2, 10): 2, (1, 2, 10): 2, (2,): 7,
    (1, 2): 5, (3,): 5, (1, 3): 4, (2, 3): 4, (1, 2, 3): 3,
}
# The rules in recommendation order: antecedent, consequent, confidence.
RULES_F1 = [
    ((2, 10), 1, Fraction(2, 2)), ((10,), 1, Fraction(3, 3)), ((3,), 1, Fraction(4, 5)), ((3,), 2, Fraction(4, 5)),
    ((2, 3), 1, Fraction(3, 4)), ((1, 3), 2, Fraction(3, 4)), ((2,), 1, Fraction(5, 7)), ((1, 10), 2, Fraction(2, 3)),
    ((10,), 2, Fraction(2, 3)), ((1,), 2, Fraction(5, 8)), ((1, 2), 3, Fraction(3, 5)), ((2,), 3, Fraction(4, 7)),
    ((1,), 3, Fraction(4, 8)), ((1, 2), 10, Fraction(2, 5)), ((1,), 10, Fraction(3, 8)), ((2,), 10, Fraction(2, 7)),
]


def _baskets(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "basket_id long, items array<int>")
    return as_basket_table(df, keep=["basket_id"])


def _split(line):
    return [int(x) for x in line.split()]


def _profiles(spark, lines):
    df = spark.createDataFrame([(i, _split(x)) for i, x in enumerate(lines)], "profile_id long, items array<int>")
    return df.select("profile_id", F.array_sort(F.array_distinct("items")).alias("items"))


def _lines(spark, source, lines):
    return spark.createDataFrame([(source, i, x) for i, x in enumerate(lines)], "source string, line_no long, line string")


def _itemsets(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


@pytest.fixture(scope="module")
def f1(spark):
    return _baskets(spark, [_split(x) for x in BASKETS_F1])


def test_f1_threshold_items_and_ranks(f1):
    (row,) = support_threshold(f1, 0.2).collect()
    assert (row["n_baskets"], row["min_count"]) == (10, 2)
    items = {r["item"]: r["freq"] for r in frequent_items(f1, 0.2).collect()}
    assert items == {1: 8, 2: 7, 3: 5, 10: 3}
    ranks = {r["item"]: r["rank"] for r in rank_items(frequent_items(f1, 0.2)).collect()}
    assert ranks == {1: 0, 2: 1, 3: 2, 10: 3}


def test_f1_itemsets(f1):
    assert _itemsets(frequent_itemsets(f1, 0.2, key=["basket_id"])) == FREQ_COUNTS_F1


def test_f1_itemsets_without_key_and_with_partitions(f1):
    assert _itemsets(frequent_itemsets(f1, 0.2, num_partitions=3)) == FREQ_COUNTS_F1


def test_f1_matches_mllib_fpgrowth(f1):
    assert _itemsets(frequent_itemsets(f1, 0.2, strategy="fpgrowth")) == FREQ_COUNTS_F1


def test_f1_rules_in_rank_order(f1):
    rules = association_rules(frequent_itemsets(f1, 0.2, key=["basket_id"]), 0.0)
    ranked = rank_rules(rules).collect()
    got = sorted(ranked, key=lambda r: (r["rule_rank"], r["antecedent"]))
    assert len(got) == 16
    expected = {(a, c): conf for a, c, conf in RULES_F1}
    for r in got:
        assert r["confidence"] == float(expected[(tuple(r["antecedent"]), r["consequent"])])
    # Rank = 1 + number of rules strictly better by (confidence desc, consequent asc).
    keys = [(-float(conf), c) for _, c, conf in RULES_F1]
    for r in got:
        mine = (-r["confidence"], r["consequent"])
        assert r["rule_rank"] == 1 + sum(1 for k in keys if k < mine)


def test_f1_recommendations(spark, f1):
    rules = association_rules(frequent_itemsets(f1, 0.2, key=["basket_id"]), 0.0)
    profiles = _profiles(spark, PROFILES_F1)
    recs = {r["profile_id"]: r["rec"] for r in recommend(profiles, rules, default=0).collect()}
    assert [recs[i] for i in range(len(PROFILES_F1))] == RECS_F1
    banded = {r["profile_id"]: r["rec"] for r in recommend_by_band(profiles, rules, default=0).collect()}
    assert banded == recs


def test_f1_shards_and_conditional_bases(spark, f1):
    ranked = rank_items(frequent_items(f1, 0.2))
    encoded = encode_baskets(f1, ranked, ["basket_id"]).where(F.size("ranks") > 0)
    shards = compact_prefixes(shard_baskets(encoded, 2)).collect()
    got = {(r["shard"], tuple(r["prefix"])): r["weight"] for r in shards}
    assert got == {
        (0, (0,)): 4, (0, (0, 1, 2)): 3, (0, (0, 2)): 1, (0, (1, 2)): 1,
        (1, (0, 1)): 3, (1, (0, 1, 2, 3)): 1, (1, (0, 1, 3)): 1, (1, (0, 3)): 1, (1, (1,)): 2,
    }
    bases = {(r["rank"], tuple(r["prefix"])): r["weight"] for r in conditional_bases(encoded).collect()}
    assert bases == {
        (0, ()): 8, (1, ()): 2, (1, (0,)): 5, (2, (0,)): 1, (2, (0, 1)): 3, (2, (1,)): 1,
        (3, (0,)): 1, (3, (0, 1)): 1, (3, (0, 1, 2)): 1,
    }


def test_f1_main_job_files(spark, out_dir):
    recs = run_main_job(
        _lines(spark, "D.dat", BASKETS_F1), _lines(spark, "U.dat", PROFILES_F1), out_dir, min_support=0.2
    )
    assert {r["profile_id"]: r["rec"] for r in recs.collect()} == dict(enumerate(RECS_F1))
    freq = read_text_folder(spark, f"{out_dir}/Freq").orderBy("line_index").collect()
    assert [r["line"] for r in freq] == FREQ_LINES_F1
    rec = read_text_folder(spark, f"{out_dir}/Rec").orderBy("line_index").collect()
    assert [int(r["line"]) for r in rec] == RECS_F1
    with pytest.raises(FileExistsError):
        run_main_job(_lines(spark, "D.dat", BASKETS_F1), _lines(spark, "U.dat", PROFILES_F1), out_dir, min_support=0.2)


def test_f2_numeric_tie_break(spark):
    baskets = _baskets(spark, [[1, 9], [1, 10], [1, 9], [1, 10], [1], [9]])
    rules = association_rules(frequent_itemsets(baskets, 0.3, key=["basket_id"]))
    got = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in rules.collect()}
    assert got == {((10,), 1): 1.0, ((9,), 1): 2 / 3, ((1,), 9): 2 / 5, ((1,), 10): 2 / 5}
    recs = recommend(_profiles(spark, ["1", "1 9", "9 10", "5"]), rules, default=0)
    assert [r["rec"] for r in recs.orderBy("profile_id").collect()] == [9, 10, 1, 0]


def test_f3_threshold_in_doubles(spark):
    baskets = _baskets(spark, [[1]] * 7 + [[2]] * 93)
    (row,) = support_threshold(baskets, 0.07).collect()
    assert row["min_count"] == 8
    assert _itemsets(frequent_itemsets(baskets, 0.07, key=["basket_id"])) == {(2,): 93}


def test_f3_empty_and_null_baskets_count(spark):
    baskets = _baskets(spark, [[1], [], None, [None]])
    (row,) = support_threshold(baskets, 0.5).collect()
    assert row["n_baskets"] == 4
    assert frequent_itemsets(baskets, 0.5, key=["basket_id"]).count() == 0


def test_f3_repeated_items_count_once(spark):
    baskets = _baskets(spark, [[1, 1, 2]])
    assert _itemsets(frequent_itemsets(baskets, 1.0, key=["basket_id"])) == {(1,): 1, (2,): 1, (1, 2): 1}


def test_f3_no_rules_gives_default(spark):
    baskets = _baskets(spark, [[1], [2], [3]])
    rules = association_rules(frequent_itemsets(baskets, 0.3, key=["basket_id"]))
    assert rules.count() == 0
    recs = recommend(_profiles(spark, ["1", "2 3"]), rules, default=0).collect()
    assert sorted(r["rec"] for r in recs) == [0, 0]
    nulls = recommend(_profiles(spark, ["1"]), rules).collect()
    assert nulls[0]["rec"] is None


def test_f3_item_zero_is_an_item(spark):
    baskets = _baskets(spark, [[0, 5], [0, 5], [5]])
    rules = association_rules(frequent_itemsets(baskets, 0.5, key=["basket_id"]))
    recs = recommend(_profiles(spark, ["5", "6"]), rules).orderBy("profile_id").collect()
    assert [r["rec"] for r in recs] == [0, None]


@pytest.mark.parametrize("support", [-0.1, 1.5])
def test_f3_support_outside_unit_interval(spark, f1, support):
    with pytest.raises(ValueError):
        frequent_itemsets(f1, support)


def test_f3_negative_partitions(f1):
    with pytest.raises(ValueError):
        frequent_itemsets(f1, 0.2, num_partitions=-1)
