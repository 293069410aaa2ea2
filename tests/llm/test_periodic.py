"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm.jobs import periodic_run_summary
from basketry.llm.periodic import collapse_runs, periodic_runs


def _all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inner = (all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and end > start and not any(inner):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _words(choose: random.Random) -> list[int]:
    words, kinds = [], choose.choice([1, 2, 3, 6])
    for _ in range(choose.randrange(8)):
        words += [choose.randrange(kinds) for _ in range(choose.randrange(1, 8))] * choose.choice([1, 1, 2, 4, 7])
    return words


def test_runs_equal_those_found_period_by_period():
    choose = random.Random(3)
    for _ in range(400):
        texts = [_words(choose) for _ in range(choose.randrange(1, 5))]
        bounds = np.cumsum([0, *map(len, texts)])
        got = periodic_runs(np.array([w for text in texts for w in text], np.int64), bounds)
        assert got.tolist() == [[k, *run] for k, text in enumerate(texts) for run in _all_runs(text)]


def test_collapsed_texts_keep_each_first_period(spark):
    long = " ".join(f"w{k}" for k in range(20_000))
    texts = {
        1: None, 2: "", 3: " \t\n", 4: "ha ha ha ha ha", 5: "so ha ha\tha ha\nha  ha end", 6: "a b a b a b a b a",
        7: "a b a b a b a b a", 8: f"{long} {long} {long} {long} tail", 9: "x y x y x y x y x y x y",
    }
    want = {
        1: "", 2: "", 3: "", 4: "ha ha ha ha ha", 5: "so ha end", 6: "a b", 7: "a b", 8: f"{long} tail", 9: "x y",
    }
    rows = [(k, text, "r", [k]) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row string, runs array<int>").repartition(2)
    found = {r["row"]["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert {k: r["collapsed"] for k, r in found.items()} == want
    assert tuple(found[5]["longest"]) == (1, 6, 1) and found[4]["longest"] is None and found[4]["runs"] == []
    assert tuple(found[8]["longest"]) == (0, 80_000, 20_000)
    assert found[5]["row"]["runs"] == [5]
    summary = {r["doc_id"]: r for r in periodic_run_summary(docs).collect()}
    assert summary[6]["exponent_milli"] == 4500 and summary[1]["start"] is None and summary[1]["n_runs"] == 0
    assert periodic_run_summary(docs.limit(0)).count() == 0
