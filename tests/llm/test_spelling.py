"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from basketry.llm.spelling import document_words, near_words, spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    forms, near = {}, {}
    for word, n in counts.items():
        others = [x for x in counts if _near(word, x)]
        near[word] = len(others)
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, n, near[word], counts[forms[word]] if forms[word] else None)
    return found


@pytest.mark.parametrize("letters", ["ab", "abcé", "ßçxyzäöü"])
def test_variants_equal_those_of_all_pairs(spark, letters):
    choose = random.Random(len(letters))
    made = {"".join(choose.choice(letters) for _ in range(choose.randrange(7, 11))) for _ in range(150)}
    made |= {w[:k] + choose.choice(letters) + w[k:] for w in sorted(made) for k in [choose.randrange(len(w))]}
    counts = {w: choose.choice([1, 2, 3, 30, 400]) for w in sorted(made)}
    rows = [(w, "more") for w, n in counts.items() for _ in range(n)] + [(None, "more"), ("short", None), ("short", None)]
    words = spark.createDataFrame(rows, "word string, n string").repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert got == _variants({w: n for w, n in counts.items() if n >= 2}, 10)


def test_each_pair_is_found_once(spark):
    words = ["aaaaaaa", "aaaaaaaa", "aaaaaab", "baaaaaa", "aabaaaa", "bbbbbbb"]
    found = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n bigint")).collect()
    want = Counter(frozenset((a, b)) for a in words for b in words if a < b and _near(a, b))
    assert Counter(frozenset((r["word"], r["other"])) for r in found) == want


def test_words_of_odd_texts(spark):
    texts = [(1, "Über-Maß, naïve_IDEA 12abc"), (2, None), (3, ""), (None, "Émile's"), (5, "漢字 a×b")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = sorted((r["doc_id"] or 0, r["word"]) for r in document_words(docs).collect())
    assert found == sorted(
        [(1, "Über"), (1, "maß"), (1, "naïve"), (1, "idea"), (1, "abc"), (0, "Émile"), (0, "s"), (5, "a×b")]
    )
    assert spelling_variants(document_words(docs.limit(0))).count() == 0
    with pytest.raises(ValueError, match="times"):
        spelling_variants(document_words(docs), times=1)
