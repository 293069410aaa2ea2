"""The stages from raw documents to packed sequences, one by one and together.

All texts are made up for these tests, the credentials in them too.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import corpus_pipeline as P
from test_corpus import TEXTS, _prose

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, kept int"
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, a credential, and columns named like those of the stages."""
    texts = [*TEXTS, f"{_prose(8, 60)} password = {KEY} {_prose(9, 20)}"]
    rows = [(k, text, "en", None, None if text is None else len(text), "r", 7) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA).repartition(3)


def _rows(table):
    return sorted((tuple(r) for r in table.collect()), key=repr)


def test_one_of_equal_texts_stays(spark, docs):
    groups = defaultdict(list)
    for r in _rows(docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    want = [min(g, key=lambda r: (-len(r[1] or ""), r[0])) for g in groups.values()]
    assert _rows(P.without_copies(spark, docs, "")) == sorted(want, key=repr)


def test_one_of_near_copies_stays(spark, docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()

    unique = docs.dropDuplicates(["doc_id"])
    rows = _rows(unique)
    sets = {r[0]: shingles(r[1]) for r in rows}
    first = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    first[b] = min(first[a], first[b])
    got = P.without_near_copies(spark, unique, "")
    assert got.columns == docs.columns and _rows(got) == [r for r in rows if first[r[0]] == r[0]]


def test_only_credentials_change(spark, docs):
    got = P.without_secrets(spark, docs, "")
    assert got.columns == docs.columns
    before, after = (sorted(_rows(t), key=lambda r: r[0]) for t in (docs, got))
    changed = {a[0]: (a, b) for a, b in zip(before, after, strict=True) if a != b}
    # A text of the letter a alone reads as one long hexadecimal number.
    assert changed.keys() == {12, len(TEXTS)} and changed[12][1][1] == "[secret]"
    for old, new in changed.values():
        assert KEY not in new[1] and new[4] == len(new[1]) and new[:1] + new[5:] == old[:1] + old[5:]


def test_good_documents_stay(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = P.good_documents(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    labels = [r for r in labels if r["quality"] is not None and r["doc_id"] in known]
    right = sum((r["doc_id"] in ids) == (r["quality"] == 1) for r in labels)
    assert right >= 0.95 * len(labels) > 0


def test_all_stages(spark, small):
    pieces = P.run(spark, small).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        documents[r["doc_id"], r["doc_tokens"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents
    for parts, total in [*((v, k[1]) for k, v in documents.items()), *((v, None) for v in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == total if total is not None else at <= 2048


def test_stages_on_an_empty_table(spark, docs, small):
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), small).count() == 0
