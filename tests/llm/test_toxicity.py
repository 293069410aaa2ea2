"""The toxicity lexicon on texts made up for these tests: two nonsense insults and their disguises."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from basketry.llm.jobs import document_toxicity
from basketry.llm.toxicity import Lexicon, _matches, fit_toxicity, fold, score_toxicity

PLAIN = "river stone window garden paper market silver morning kettle ladder bridge candle".split()


def _text(choose: random.Random, insult: str | None) -> str:
    words = [choose.choice(PLAIN) for _ in range(choose.randrange(5, 60))]
    if insult:
        words.insert(choose.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    choose = random.Random(1)
    rows = []
    for k in range(600):
        insult = choose.choice(["blorgish", "Snarfler", "snarfling"]) if k % 5 == 0 else None
        # At home in clean texts: a plant of that name.
        text = _text(choose, insult) if insult or k % 3 else _text(choose, "snarfweed")
        rows.append((k, text, int(insult is not None), "r"))
    return spark.createDataFrame([*rows, rows[0], (700, None, 1, None), (None, "x", 1, None)],
                                 "doc_id bigint, text string, toxic int, row string").repartition(3)


def test_folding_undoes_disguises():
    assert fold("Ｉdi0t,  1DIОT!") == " idiot idiot "
    assert fold(None) == fold(" \n") == " "


def test_longest_entry_counts_and_exceptions_shield():
    automaton = Lexicon({"snar": 1.0, "snarf ": 3.0}, ["mild snarf"]).automaton()
    assert list(_matches(fold("snarf snarfy insnarf"), automaton).values()) == [3.0, 1.0]
    assert _matches(fold("a mild snarf"), automaton) == {}
    assert _matches(fold("anything"), Lexicon({}).automaton()) == {}


def test_learned_lexicon_finds_insults_in_new_texts(spark, labelled):
    lexicon = fit_toxicity(labelled.select("doc_id", "text", "row"), labelled.select("doc_id", "toxic"))
    choose = random.Random(2)
    texts = [_text(choose, w) for w in ["BLORGISH", "bl0rgish", "snarfler", "snarflings"] * 10]
    clean = [_text(choose, w) for w in [None, "snarfweed"] * 20] + [None, "", "river " * 50_000]
    rows = [(text, 1, 0.5) for text in texts] + [(text, 0, 0.5) for text in clean]
    found = score_toxicity(spark.createDataFrame(rows, "text string, want int, score double"), lexicon)
    assert found.where((F.col("score") >= 0.3).cast("int") != F.col("row.want")).count() == 0
    assert found.count() == len(rows)


def test_without_labels_every_text_gets_the_same_score(spark, labelled):
    docs = labelled.select("doc_id", "text")
    lexicon = fit_toxicity(docs, labelled.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in score_toxicity(docs, lexicon).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), lexicon).count() == 0


def test_held_out_labels_on_stored_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null")
    found = document_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right >= 0.97
