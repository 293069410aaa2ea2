"""Text file pipeline, merges in any order, several recommendations, rules per file and resumed streams."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from basketry import closed_itemsets, frequent_itemsets, recommend_top_k
from basketry.operators.baskets import as_basket_table
from basketry.plans import feed_jobs as J
from basketry.plans import file_jobs
from basketry.sources.lines import validated_lines
from basketry.sources.tables import read_table
from basketry.sources.text import path_exists, read_text_folder
from test_golden import BASKETS_F1, FREQ_LINES_F1, PROFILES_F1, RECS_F1


def _rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def _write(folder, name, lines, end):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(end.join(lines) + end)


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_pipeline_on_text_files(spark, out_dir, end):
    _write(f"{out_dir}-in", "D.dat", BASKETS_F1, end)
    _write(f"{out_dir}-in", "U.dat", PROFILES_F1, end)
    recs = file_jobs.run_pipeline(spark, f"{out_dir}-in", out_dir, min_support=0.2)
    assert _rows(recs) == sorted(enumerate(RECS_F1), key=repr)
    freq = read_text_folder(spark, f"{out_dir}/Freq").orderBy("line_index").collect()
    assert [r["line"] for r in freq] == FREQ_LINES_F1
    rec = read_text_folder(spark, f"{out_dir}/Rec").orderBy("line_index").collect()
    assert [int(r["line"]) for r in rec] == RECS_F1
    with pytest.raises(FileExistsError):
        file_jobs.run_pipeline(spark, f"{out_dir}-in", out_dir, min_support=0.2)


def test_pipeline_writes_nothing_after_a_malformed_line(spark, out_dir):
    _write(f"{out_dir}-in", "D.dat", BASKETS_F1, "\n")
    _write(f"{out_dir}-in", "U.dat", [*PROFILES_F1, "1  2"], "\n")
    with pytest.raises(Exception, match="malformed line 10"):
        file_jobs.run_pipeline(spark, f"{out_dir}-in", out_dir, min_support=0.2)
    assert not path_exists(spark, out_dir)


def test_merges_in_any_order_give_one_table(spark, odd, out_dir):
    feed = read_table(spark, odd, "basket_feed")
    want = _rows(J.merged_baskets(J.merge_deliveries(None, feed)))
    part = F.pmod(F.xxhash64("basket_id", "landed_at"), F.lit(3))
    for k in (2, 0, 1, 0):
        merged = J.upsert_table(spark, out_dir, feed.where(part == k))
    assert _rows(J.merged_baskets(merged)) == want
    os.makedirs(f"{out_dir}/9")  # a merge that broke off
    assert _rows(J.merged_baskets(J.upsert_table(spark, out_dir, feed.limit(5)))) == want


def _random_baskets(spark):
    rng = random.Random(5)
    sets = [sorted(rng.sample(range(8), rng.randint(0, 6))) for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(sets)), "basket_id long, items array<int>")
    return sets, rows


def test_top_k_against_brute_force(spark):
    sets, rows = _random_baskets(spark)
    rule_map = brute.rules(brute.mine(sets, 0.05))
    rules = spark.createDataFrame([(list(a), c, x) for (a, c), x in rule_map.items()],
                                  "antecedent array<int>, consequent int, confidence double")
    profiles = rows.withColumnRenamed("basket_id", "profile_id")
    want = []
    for i, items in enumerate(sets):
        best = defaultdict(float)
        for (a, c), confidence in rule_map.items():
            if c not in items and set(a) <= set(items):
                best[c] = max(best[c], confidence)
        order = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:3]
        want += [(i, n, c, confidence) for n, (c, confidence) in enumerate(order, 1)]
    assert _rows(recommend_top_k(profiles, rules, 3)) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        recommend_top_k(profiles, rules, 0)


def test_closed_itemsets_against_brute_force(spark):
    sets, rows = _random_baskets(spark)
    sets += [[1, 2, 20]] * 9  # 20 never comes without 1 and 2
    rows = spark.createDataFrame(list(enumerate(sets)), "basket_id long, items array<int>")
    found = brute.mine(sets, 0.05)
    want = []
    for items, freq in found.items():
        larger = [n for other, n in found.items() if items < other]
        if freq not in larger:
            want.append((tuple(sorted(items)), freq, not larger))
    mined = frequent_itemsets(as_basket_table(rows, keep=["basket_id"]), 0.05, key=["basket_id"])
    assert _rows(closed_itemsets(mined)) == sorted(want, key=repr)
    assert len(want) < len(found)


def test_rules_by_source_against_brute_force(spark, small, out_dir):
    baskets = defaultdict(list)
    for r in validated_lines(read_table(spark, small, "basket_lines")).where("valid").collect():
        baskets[r["source"]].append(r["items"])
    want = {}
    for source, sets in baskets.items():
        if len(sets) >= 10:
            found = brute.mine(sets, max(0.05, 9.5 / len(sets)))
            want |= {(source, *rule): confidence for rule, confidence in brute.rules(found).items()}
    got = file_jobs.save_rules_by_source(spark, small, out_dir).collect()
    assert {(r["source"], tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in got} == want
    assert len(got) == len(want) > 0
    with pytest.raises(FileExistsError):
        file_jobs.save_rules_by_source(spark, small, out_dir)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_profiles_meet_rules_of_their_own_store_only(spark, data_root, tables, out_dir):
    tables = f"{data_root}/{tables}"
    got = {(r["source"], r["profile_id"]): r["rec"] for r in file_jobs.score_profiles_by_store(spark, tables, out_dir).collect()}
    stores = {}
    for r in spark.read.parquet(f"{out_dir}/mined/rules").collect():
        rules = stores.setdefault(r["source"].split("/")[1], {})
        rule = tuple(r["antecedent"]), r["consequent"]
        rules[rule] = max(r["confidence"], rules.get(rule, 0))
    lines = file_jobs.validate_profile_lines(spark, tables).where("valid").collect()
    want = {
        (r["source"], r["profile_id"]): brute.recommend(r["items"], stores.get(r["source"].split("/")[1], {})) or 0
        for r in lines
    }
    assert got == want
    assert any(got.values())


def test_store_of_a_path(spark):
    paths = ["drops/store-0055/2026-01-01/a.dat", "exports/all-stores/D.dat", "D.dat", "in/D.dat", "//x"]
    rows = spark.createDataFrame([(p,) for p in paths], "source string")
    found = [r[0] for r in rows.select(file_jobs.store_of("source")).collect()]
    assert found == ["store-0055", "all-stores", None, None, ""]
