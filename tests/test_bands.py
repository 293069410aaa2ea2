"""Scoring by size bands: how the profiles of a band are spread."""

from __future__ import annotations

from basketry import recommend_by_band


def test_a_band_has_as_many_tasks_as_its_size_asks_for(spark, capsys):
    profiles = spark.createDataFrame([(k, [1, k + 2]) for k in range(30)], "profile_id bigint, items array<int>")
    rules = spark.createDataFrame([([1], 2, 0.5)], "antecedent array<int>, consequent int, confidence double")
    for parts, way in ((None, "REPARTITION_BY_COL"), (3, "REPARTITION_BY_NUM")):
        found = recommend_by_band(profiles, rules, partitions_per_band=parts)
        capsys.readouterr()
        found.explain()
        plan = capsys.readouterr().out
        assert plan.count(way) == plan.count("REPARTITION_BY") == 5
        assert [(r["profile_id"], r["rec"]) for r in found.collect()] == [(0, None), *((k, 2) for k in range(1, 30))]
