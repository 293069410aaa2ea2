"""Spelling variants: words one edit apart, each led back to the form that is common.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such pairs are found with asymmetric chunks. The shorter word (of two equally
long ones, either) is cut into two disjoint chunks; the other word stands for all its
positional grams of their lengths. One edit leaves one of the two chunks whole, and
moves it by one place at most, so the pair meets on an equal chunk and gram. Only
grams within one place of a chunk can meet it, so only those are made.

Words with a common stem share a chunk by the thousand. A chunk therefore goes
together with a half of what lies beside it: the edit leaves one of these halves
whole too. That keeps every pair and splits each hot stem into small groups.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
_KINDS = 4


def document_words(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """Each maximal run of letters in the texts, A-Z lower-cased: ``doc_id`` and ``word``.

    Runs shorter than ``least_length`` are left out. Null and empty texts have none.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    found = found.where(F.length("word") >= least_length)
    return found.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _meeting_points(word: Column, length: Column, moved: int) -> list[Column]:
    """What a word shows of itself to words ``moved`` letters shorter, for each kind of meeting.

    ``length`` is the shorter word's. With ``moved`` 0 these are also its own chunks: the
    first one with the first or last half of the rest, and the second one likewise.
    """
    first = F.floor(length / 2).cast("int")
    rest = length - first
    half, quarter = F.floor(rest / 2).cast("int"), F.floor(first / 2).cast("int")
    end = length + moved + 1

    def tail(size: Column) -> Column:
        return F.substring(word, end - size, size)

    start = F.lit(1)
    return [
        F.substring(word, start, first + half),
        F.concat(F.substring(word, start, first), F.lit("|"), tail(rest - half)),
        F.concat(F.substring(word, start, quarter), F.lit("|"), tail(rest)),
        tail(rest + first - quarter),
    ]


def _placed(words: DataFrame, moves: Sequence[int]) -> DataFrame:
    """One row for each meeting point, keyed by a hash of it, its kind and the shorter word's length."""
    points = []
    for moved in moves:
        length = F.length("word") - moved
        for kind, point in enumerate(_meeting_points(F.col("word"), length, moved)):
            place = F.xxhash64(length, F.lit(kind), point)
            points.append(F.struct(place.alias("place"), F.lit(kind).alias("kind")))
    return words.select("word", "n", F.explode(F.array(*points)).alias("_at")).select("word", "n", "_at.*")


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words one edit apart, once: ``word``, ``n``, ``other``, ``other_n``.

    ``words`` has each ``word`` once, with its count ``n``. The first of a pair is the
    shorter one, or the smaller of two equally long ones. Words of fewer than four letters
    have empty chunks; they meet all others of their length.
    """
    chunks = _placed(words, [0])
    grams = _placed(words, [0, 1]).select("place", "kind", F.col("word").alias("other"), F.col("n").alias("other_n"))
    first = F.least(F.length("word"), F.length("other"))
    moved = F.length("other") - F.length("word")
    # A pair can meet in several ways; the first of them counts.
    same = [
        F.when((moved == 0) & (a == b), kind).when((moved == 1) & (a == c), kind)
        for kind, (a, b, c) in enumerate(
            zip(
                _meeting_points(F.col("word"), first, 0),
                _meeting_points(F.col("other"), first, 0),
                _meeting_points(F.col("other"), first, 1),
                strict=True,
            )
        )
    ]
    return (
        chunks.join(grams, ["place", "kind"])
        .where(
            ((moved == 1) | ((moved == 0) & (F.col("word") < F.col("other"))))
            & (F.levenshtein("word", "other", 1) == 1)
            & (F.coalesce(*same) == F.col("kind"))
        )
        .select("word", "n", "other", "other_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """For each word with a form, the end of its chain of forms: ``word`` and ``root``.

    Each turn doubles the part of the chain that a row spans. A form is far more common than
    its word, so chains are short and have an end.
    """
    links = cut_lineage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        links = cut_lineage(
            links.join(further, "root", "left").select(
                "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")
            ),
            "roots",
        )
        if links.where("_moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_variants(
    words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """The common form behind each word of ``words`` (one row for each occurrence, in ``word``).

    Words need ``least_length`` letters and ``least_count`` occurrences; others, and null ones,
    are as if they weren't there. A word's ``form`` is its most frequent near word (of equally
    frequent ones the smallest) if that is at least ``times`` as frequent, else null; ``root`` is
    where following the forms ends, the word itself if it has none. ``n`` counts the word,
    ``form_n`` the form, and ``n_near`` the near words.
    """
    if times < 2:
        raise ValueError("a form has to be more frequent than its variants: times must be at least 2")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = cut_lineage(counted.where(F.col("n") >= least_count), "words")
    pairs = near_words(counted)
    both = pairs.select(
        F.explode(
            F.array(
                F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
            )
        ).alias("_pair")
    ).select("_pair.*")
    best = both.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("_less"), "near")).alias("_best")
    )
    common = -F.col("_best._less")
    has_form = common >= F.lit(times) * F.col("n")
    found = counted.join(best, "word", "left").select(
        "word",
        F.when(has_form, F.col("_best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, common).alias("form_n"),
    )
    found = cut_lineage(found, "forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
