"""Corpus operators against plain Python, round trips and held-out labels.

All texts are made up for these tests, the credentials in them too.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import bpe, exact_dedup, near_dedup, neighbours, packing, quality, repeats, secrets, token_files, warc
from basketry.llm.components import components
from basketry.llm.jobs import tokenizer_file
from basketry.llm.suffix_array import suffix_array
from basketry.plans.context import scratch_path

SCHEMA = "doc_id bigint, text string, row string, uid string, score double"
WORDS = "the quick brown fox jumps over a lazy dog while seven old owls watch it from their tree".split()


def _prose(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + str(choose.randrange(40)) for _ in range(words))


def _edited(text: str, every: int) -> str:
    return " ".join(w if k % every else w + "x" for k, w in enumerate(text.split(" "), 1))


TEXTS = [
    None, "", " \t\n", "one", "One two", "one  two\n", _prose(1, 300), _prose(1, 300), _prose(1, 300) + " ",
    _edited(_prose(1, 300), 60), _prose(2, 40) + _prose(1, 300)[:900] + _prose(3, 40), _prose(4, 30_000),
    "a" * 1500, "é ́x 漢字 🎉 it's WE'LL 1234 <|endoftext|> \x1c\x00", "THE!! END!! " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, repeated rows, a missing id, and columns named like the operators' own."""
    rows = [(k, text, "r", "u", 0.5) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(file: str, end: list[int]) -> dict:
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    found = tokenizer.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {k: x.ids + end for k, x in enumerate(found)}


def _raw(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_suffix_array_sorts_suffixes():
    choose = random.Random(5)
    for _ in range(500):
        s = [choose.randrange(choose.choice([1, 2, 6])) for _ in range(choose.randrange(30))]
        assert suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda k: s[k:])


def test_prefix_encoding_equals_the_library(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library, want = Tokenizer.from_file(path), _ids("word_bpe_49k.json", [])
    rows = bpe.encode_documents(docs, path).filter("doc_id is not null").collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.ids == want[row.doc_id] and row.decoded == library.decode(row.ids, skip_special_tokens=False)
        assert row.ids_sha256 == hashlib.sha256(_raw(row.ids)).hexdigest()
    assert bpe.encode_documents(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    path, want = scratch_path(spark, "test"), _ids("word_bpe_49k.json", [2])
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    rows, start = token_files.read_token_files(spark, path).orderBy("start").collect(), 0
    assert [r.doc_id for r in rows] == [None, *range(7), *range(6, len(TEXTS))]
    for row in rows:
        assert row.start == start and row.n_tokens == len(row.ids) and row.ids_crc32 == zlib.crc32(_raw(row.ids))
        assert row.doc_id is None or row.ids == want[row.doc_id]
        start += row.n_tokens
    path = scratch_path(spark, "test")
    token_files.write_token_files(empty, tokenizer_file("word_bpe_49k.json"), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_variable_length_values():
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack_values(*token_files.pack_values(values[:n]), n).tolist() == values[:n].tolist()


def test_packing_places_every_id_once(docs, empty):
    path, want = tokenizer_file("byte_bpe_50k.json"), _ids("byte_bpe_50k.json", [1])
    once = docs.filter("doc_id is not null").distinct()
    rows = packing.pack_documents(once, path).collect()
    for doc_id, ids in want.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum((r.ids for r in pieces), []) == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    sizes: Counter = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes.values())
    assert packing.pack_documents(empty, path).count() == 0


def test_exact_duplicates(docs, empty):
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    groups: dict = {}
    for k, text in [*enumerate(TEXTS), (6, TEXTS[6])]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), k))
    for row in (r for r in rows if r.row.doc_id is not None):
        bare = re.sub(r"[\x20\x09-\x0D]", "", row.row.text or "")
        assert (row.keep_id, row.group_size) == (min(groups[bare])[1], len(groups[bare]))
        assert row.text_sha256 == hashlib.sha256(bare.encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(groups) + 1
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = {r.row.doc_id: r for r in near_dedup.near_duplicates(docs.filter("doc_id is not null").distinct()).collect()}
    assert [rows[k].n_shingles for k in (0, 1, 2, 3, 4)] == [0, 0, 0, 1, 1]
    assert {k: r.component_id for k, r in rows.items() if r.component_id != k} == {5: 4, 7: 6, 8: 6, 9: 6}
    assert all(r.kept == (r.component_id == k) for k, r in rows.items())
    assert near_dedup.near_duplicates(docs.filter("doc_id = 6")).filter("kept").count() == 1
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 140)} | {200: 200}


@pytest.mark.parametrize("many", [50_000, 1])
def test_repeats_equal_brute_force(docs, empty, many):
    raw = {k: (t or "").encode() for k, t in [*enumerate(TEXTS), (-1, TEXTS[6])]}
    times = Counter(x[k : k + 400] for x in raw.values() for k in range(len(x) - 399))
    for row in repeats.remove_repeats(docs, many).filter("row.doc_id is not null").collect():
        text = raw[row.row.doc_id]
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 399):
            if times[text[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(x for x, y in zip(text, gone) if not y)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), gone.sum(), spans, kept)
    assert repeats.remove_repeats(empty, many).count() == 0


def test_quality_on_held_out_documents(spark, data_root, docs, empty):
    folder = os.path.join(data_root, "sf0.1")
    texts, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    model = quality.fit_quality(texts, labels)
    scored = quality.score_quality(texts, model).select("row.doc_id", "score").join(labels, "doc_id")
    right = F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))
    assert scored.filter(quality.held_out(F.col("doc_id"))).agg(right).first()[0] > 0.97
    assert quality.score_quality(docs, model).filter("score between 0 and 1").count() == len(TEXTS) + 2
    none = quality.fit_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, none).filter("score = 0.5").count() == len(TEXTS) + 2
    assert quality.score_quality(empty, model).count() == 0


def test_secrets(spark, empty):
    hexes = [hashlib.sha1(str(k).encode()).hexdigest() for k in range(400)]
    rows = [(k, f"{_prose(k, 30)} password = \"{h[:18]}\" {_prose(k, 9)} token: {h} end") for k, h in enumerate(hexes)]
    rows += [(1000 + k, _prose(k, 50)) for k in range(400)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = secrets.fit_secrets(known)
    new = [(1, None), (2, "é PassWord='abcdef' AKIA" + "Q7" * 8 + " " + "0f" * 12), (3, "token=abc AKIA12 0f0f"),
           (4, _prose(5, 30) + " password ~ " + hexes[7][:18] + " " + _prose(6, 9)), (5, _prose(7, 60))]
    found = {r.row.doc_id: r for r in secrets.scan_secrets(spark.createDataFrame(new, known.schema), model).collect()}
    assert found[2].spans == "assign:2:18,access:20:40,hex:41:65" and found[2].redacted == "é [secret]' [secret] [secret]"
    assert found[2].base_sha256 == hashlib.sha256(found[2].spans.encode()).hexdigest()
    assert [found[k].spans for k in (1, 3, 5)] == ["", "", ""] and found[1].redacted is None
    assert found[4].spans.startswith("learned:")
    assert secrets.scan_secrets(empty, model).count() == 0 and secrets.fit_secrets(empty)


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x?y", "same\r\n\r\nWARC/1.1"), (2, None, "same\r\n\r\nWARC/1.1"), (3, "b c\r\n", "é"),
             (4, "u", None), (4, "u", None), (None, "v", "z"), (5, "w", "x" * 300_000)]
    path = scratch_path(spark, "test")
    warc.write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = warc.assemble_captures(warc.read_records(spark, path)).collect()
    found = sorted((warc_id(r.response.record_id) or 0, r.response.kind, r.response.payload_bytes) for r in rows)
    assert found == [(0, "response", 1), (1, "revisit", 16), (2, "response", 16), (3, "response", 2),
                     (4, "response", 0), (4, "response", 0), (5, "response", 300_000)]
    for row in rows:
        assert row.request.record.concurrent_to == row.metadata.record.concurrent_to == row.response.record_id
        if row.response.kind == "response":
            digest = base64.b32encode(hashlib.sha1(bytes(row.response.payload)).digest()).decode()
            assert row.response.payload_digest == digest
        else:
            assert warc_id(row.response.refers_to) == 2


def test_archives_keep_every_version_of_a_page(spark):
    pages = [(1, "u", "old"), (1, "u", "newer"), (None, None, "a"), (None, None, "bc"), (None, None, "bc")]
    path = scratch_path(spark, "test")
    warc.write_warc(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert sorted(bytes(r.response.payload) for r in rows) == [b"a", b"bc", b"bc", b"newer", b"old"]


def warc_id(record_id: str) -> int | None:
    page = record_id.split(":")[2]
    return None if page == "none" else int(page)


def test_neighbours_recall_and_ties(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), rows[3]]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<float>")
    found: dict = {}
    for row in neighbours.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert sorted(found) == list(range(0, 600, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, got in found.items():
        scores = np.round(exact @ exact[query], 9)
        order = [k for k in np.lexsort((np.arange(600), -scores)) if k != query][:20]
        hits += len(set(got) & set(order))
    assert hits >= 0.9 * 20 * len(found)
    assert found[100] == [*range(101, 121)] and found[120] == [*range(100, 120)]
    assert neighbours.nearest_neighbours(table.limit(0)).count() == 0


def test_search_goes_on_until_it_settles(spark):
    count, reach = 200, 5  # points on a circle, linked to the next ones only
    angles = 2 * np.pi * np.arange(count) / count
    points = [(k, [float(np.cos(x)), float(np.sin(x))]) for k, x in enumerate(angles)]
    codes = spark.createDataFrame(points, "node bigint, embedding array<float>").mapInArrow(
        neighbours._codes, "node bigint, code binary, sides array<bigint>"
    )
    steps = [x for x in range(-reach, reach + 1) if x]
    edges = [(k, (k + x) % count, float(np.cos(angles[abs(x)]))) for k in range(count) for x in steps]
    edges = spark.createDataFrame(edges, "node bigint, other bigint, score float")
    queries = spark.createDataFrame([(0,), (70,)], "query bigint")
    found = {(r.query, r.other) for r in neighbours.search(queries, codes, edges, 60).collect()}
    assert found >= {(q, (q + x) % count) for q in (0, 70) for x in range(-28, 29) if x}


def test_queries_find_their_nearest_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ALONE", 100)
    monkeypatch.setattr(neighbours, "SHARDS", 5)
    monkeypatch.setattr(neighbours, "ASKED", 20)
    vectors = np.random.default_rng(8).normal(size=(900, 12))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = {(q, int(k)) for q in range(0, 900, 20) for k in np.argsort(-scores[q])[:20]}
    assert len(found) == len(nearest)
    assert len({(r.query_id, r.vec_id) for r in found} & nearest) >= 0.95 * len(nearest)


def test_members_of_crowded_places_meet_elsewhere(spark):
    vectors = np.random.default_rng(5).normal(size=(1100, 8))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "node bigint, embedding array<float>")
    codes = rows.mapInArrow(neighbours._codes, "node bigint, code binary, sides array<bigint>")
    places = codes.select(
        F.explode(F.expr("sequence(0L, 7L)")).alias("place"), "node", "code",
        F.lit(float("-inf")).cast("float").alias("least"),
    )
    found = {(r.node, r.other) for r in neighbours._compared(places, 0).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert sum((k, int(x)) in found for k, x in enumerate(scores.argmax(axis=1))) > 0.9 * len(vectors)


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(k, [float(k), 1.0, 0.5]) for k in range(1, 45)] + [(60, [9.0]), (80, [1.0] * 6), (100, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table).collect()
    assert {r["query_id"] for r in found} == {20, 40}
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 20] == list(range(44, 24, -1))
