"""Scoring with the best rules first, in one block of rules or many."""

from __future__ import annotations

import random

import pytest

import brute
from basketry.operators.recommend import recommend
from basketry.plans.file_jobs import score_by_store


def test_without_rules_or_profiles(spark):
    rules = spark.createDataFrame([], "antecedent array<int>, consequent int, confidence double")
    profiles = spark.createDataFrame([(1, [1, 2])], "profile_id bigint, items array<int>")
    assert [tuple(r) for r in recommend(profiles, rules, default=0).collect()] == [(1, 0)]
    assert recommend(profiles.limit(0), rules).count() == 0


def test_stores_are_scored_without_a_join_of_profiles_and_rules(spark):
    low, high = -(2**31), 2**31 - 1
    rules = [("d/a/1", [low], high, 0.5), ("d/a/2", [low], 3, 0.5), ("d/b/1", [low], low + 1, 0.9), ("x", [low], 8, 1.0)]
    rules = spark.createDataFrame(rules, "source string, antecedent array<int>, consequent int, confidence double")
    profiles = [("u/a/1", 1, [low]), ("u/a/1", 2, [3, low]), ("u/b/1", 1, [low]), ("u/c/1", 1, [low]), ("y", 1, [low])]
    profiles = spark.createDataFrame(profiles, "source string, profile_id bigint, items array<int>")
    recs = score_by_store(rules, profiles)
    assert sorted(map(tuple, recs.collect())) == [
        ("u/a/1", 1, 3), ("u/a/1", 2, high), ("u/b/1", 1, low + 1), ("u/c/1", 1, 0), ("y", 1, 0)
    ]
    assert "Aggregate" not in recs._jdf.queryExecution().toString()
