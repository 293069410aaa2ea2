"""Toxicity by a weighted lexicon, found in whole texts with an Aho-Corasick automaton.

Texts are folded first: small letters, look-alike letters of other scripts and digits
used as letters become plain ones, and all else parts words. The lexicon holds words and
beginnings of words, each weighted by how much more often toxic texts have it than clean
ones; where several match, the longest counts. Exceptions are words and pairs of words
that contain such an entry but are at home in clean texts: inside them nothing counts. The
sum of the weights, over the logarithm of the text's length, gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage

TRAINING_DOCS = 6000
MAX_ENTRIES = 20_000
LEAST_WEIGHT = 2.0
# How unlikely a chance find must be, as a logarithm: about one in a million entries.
LEAST_EVIDENCE = 12.0
EXCEPTION_DOCS = 3
BEGINNINGS = range(4, 11)

# Cyrillic and Greek letters that look like Latin ones, and digits that stand for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁ" + "αεικνορτυχ" + "0134578", "abekmhopctyxijsd" + "aeikvoptux" + "oieastb"))


class _Folding(dict):
    """A table for ``str.translate`` that works out each character when it first occurs."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).lower()
        plain = "".join(LOOK_ALIKES.get(c, c) for c in plain)
        self[code] = plain if plain.isalnum() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text's words in plain small letters, with one space around each."""
    words = (text or "").translate(_FOLDING).split()
    return f" {' '.join(words)} " if words else " "


@dataclass
class Lexicon:
    """Weights of beginnings of words, of whole words (they end in a space), and exceptions."""

    weights: dict[str, float]
    exceptions: Sequence[str] = ()
    slope: float = 1.0
    bias: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds all entries, each as (length, weight); exceptions have no weight."""
        entries = {f" {term}": weight for term, weight in self.weights.items()}
        entries |= {fold(phrase): None for phrase in self.exceptions if fold(phrase) != " "}
        found = ahocorasick.Automaton()
        for entry, weight in entries.items():
            found.add_word(entry, (len(entry), weight))
        if not entries:
            return None
        found.make_automaton()
        return found


def _matches(text: str, automaton: ahocorasick.Automaton | None) -> dict[int, float]:
    """Where words of a folded text start that the lexicon knows, and their weights."""
    found: dict[int, float] = {}
    excepted = []
    for end, (size, weight) in automaton.iter(text) if automaton else ():
        start = end + 1 - size
        if weight is None:
            excepted.append((start, end))
        else:
            found[start] = weight  # longer entries end later
    for start, end in excepted:
        for at in [at for at in found if start <= at < end]:
            del found[at]
    return found


def _strength(text: str, automaton: ahocorasick.Automaton | None) -> float:
    return sum(_matches(text, automaton).values()) / float(np.log2(4 + text.count(" ")))


def _terms(text: str) -> set[str]:
    """All words of a folded text, and their beginnings."""
    words = set(text.split())
    return {w[:size] for w in words for size in BEGINNINGS if size <= len(w)} | {f"{w} " for w in words}


def _phrases(text: str, automaton: ahocorasick.Automaton | None) -> set[str]:
    """Each word that the lexicon knows, alone, with the word before it and with the next one."""
    found = set()
    for start in _matches(text, automaton):
        end = text.index(" ", start + 1)
        found.add(text[start + 1 : end])
        if start:
            found.add(text[text.rindex(" ", 0, start) + 1 : end])
        if end + 1 < len(text):
            found.add(text[start + 1 : text.index(" ", end + 1)])
    return found


def _counted(sample: DataFrame, parts: Callable[[str], Iterable[str]]) -> DataFrame:
    """How many toxic and clean texts of ``sample`` have each part: ``part``, ``toxic``, ``clean``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts = Counter(), Counter()
            for text, label in zip(rows["text"].to_pylist(), rows["label"].to_pylist()):
                counts[label].update(parts(fold(text)))
            names = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict(
                {"part": names, "toxic": [counts[1][x] for x in names], "clean": [counts[0][x] for x in names]},
                schema=pa.schema([("part", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]),
            )

    found = sample.select("text", "label").mapInArrow(count, "part string, toxic bigint, clean bigint")
    return found.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _weight(toxic_docs: int, clean_docs: int) -> Column:
    """The logarithm of how much more often toxic texts have a part than clean ones."""
    toxic = (F.col("toxic") + 0.5) / (toxic_docs + 1)
    return F.log(toxic / ((F.col("clean") + 0.5) / (clean_docs + 1)))


def _learn_weights(sample: DataFrame, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """The strongest entries. A beginning is left out if a longer one covers nearly all its toxic texts."""
    counts = cut_lineage(_counted(sample, _terms).where(F.col("toxic") >= EXCEPTION_DOCS), "terms")
    shorter = F.least(F.length("part") - 1, F.lit(max(BEGINNINGS)))
    longer = counts.groupBy(F.substring("part", F.lit(1), shorter).alias("part")).agg(F.max("toxic").alias("longer"))
    share = toxic_docs / (toxic_docs + clean_docs)
    both = F.col("toxic") + F.col("clean")
    evidence = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))
    ).otherwise(0.0)
    entries = (
        counts.join(longer, "part", "left")
        .withColumn("weight", _weight(toxic_docs, clean_docs))
        .withColumn("evidence", evidence)
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
        .where(F.coalesce(F.col("longer") < 0.9 * F.col("toxic"), F.lit(True)))
        .orderBy(F.desc("evidence"), "part")
        .limit(MAX_ENTRIES)
    )
    return {r["part"]: r["weight"] for r in entries.select("part", "weight").collect()}


def _fit_curve(strengths: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the logistic curve from strengths to labels, by Newton's method."""
    inputs = np.column_stack([strengths, np.ones(len(strengths))])
    values, ridge = np.zeros(2), np.diag([0.1, 0.01])
    for _ in range(30):
        scores = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        gradient = inputs.T @ (scores - labels) + ridge @ values
        values -= np.linalg.solve((inputs * (scores * (1 - scores))[:, None]).T @ inputs + ridge, gradient)
        values = np.clip(values, -30, 30)
    return float(max(values[0], 0.0)), float(values[1])


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, exceptions: Sequence[str] = ()
) -> Lexicon:
    """Learn a lexicon from at most ``max_docs`` labelled documents that are not held out.

    ``labels`` has doc_id and toxic (0 or 1); of a document with several labels the more common
    one counts, null labels don't. The sample is taken by a hash of the id, and equal texts in it
    count once. ``exceptions`` are phrases inside which nothing is toxic; others are learned. The
    lexicon has at most MAX_ENTRIES entries. Without labels every score will be 0.5.
    """
    known = labels.filter(labels["toxic"].isNotNull() & labels["doc_id"].isNotNull() & ~held_out(labels["doc_id"]))
    known = known.groupBy("doc_id").agg((F.avg("toxic") >= 0.5).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    sample = cut_lineage(texts.groupBy("text").agg(F.max("label").alias("label")), "labelled")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic_docs, clean_docs = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_docs or not clean_docs:
        return Lexicon({}, tuple(exceptions), 0.0, float(np.log((toxic_docs + 0.5) / (clean_docs + 0.5))))
    lexicon = Lexicon(_learn_weights(sample, toxic_docs, clean_docs), tuple(exceptions))
    if lexicon.weights:
        phrases = _counted(sample, lambda text, found=lexicon.automaton(): _phrases(text, found))
        clean = phrases.where((F.col("clean") >= EXCEPTION_DOCS) & (_weight(toxic_docs, clean_docs) < LEAST_WEIGHT / 2))
        learned = clean.orderBy(F.desc("clean"), "part").limit(MAX_ENTRIES).select("part").collect()
        lexicon.exceptions = (*exceptions, *(r["part"] for r in learned))

    found = _with_strength(sample, lexicon).select("row.label", "strength").toPandas()
    lexicon.slope, lexicon.bias = _fit_curve(found["strength"].to_numpy(), found["label"].to_numpy())
    return lexicon


def _with_strength(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, and the lexicon's ``strength`` in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for rows in batches:
            texts = rows.column(0).field("text")
            found = [_strength(fold(text.as_py()), automaton) for text in texts]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.float64())], ["row", "strength"])

    nested = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return nested.mapInArrow(run, f"row {nested.schema['row'].dataType.simpleString()}, strength double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, and ``score``: near 1 for toxic texts, near 0 for clean ones.

    Only the whole text counts, never other columns. Null and empty texts have no matches
    and get the score of the bias.
    """
    strength = F.least(F.greatest(F.lit(lexicon.slope) * F.col("strength") + lexicon.bias, F.lit(-30.0)), F.lit(30.0))
    return _with_strength(docs, lexicon).select("row", (1 / (1 + F.exp(-strength))).alias("score"))
