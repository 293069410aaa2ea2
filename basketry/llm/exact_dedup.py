"""Exact duplicates by radix partitioning on the leading bytes of the texts.

Texts are split into groups by their next bytes, again and again, until a group
holds one text or its texts have ended. Each pass looks at a longer run of bytes
than the one before, so even very long texts are done after a few passes. What is
compared are the bytes themselves; no digest decides whether texts are equal.

A pass counts groups with partial aggregation and joins the counts back, so a
group with a third of all rows is never gathered in one task. Texts without a
twin, nearly all of them, leave after the first pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage

FIRST_BYTES = 128
WIDEN = 16


def without_space(text: Column) -> Column:
    """``text`` in UTF-8 without spaces, tabs, line ends, vertical tabs and form feeds; null: empty."""
    text = F.coalesce(text, F.lit(""))
    for character in " \n\t\r\x0b\x0c":
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.encode(text, "UTF-8")


def _groups(rows: DataFrame) -> DataFrame:
    """uid, doc_id, n_chars and group (a uid) of every row whose text has a twin.

    ``rows`` has uid, doc_id, n_chars and the binary column ``rest``.
    """
    live, settled, width = rows.withColumn("group", F.lit(0).cast("long")), None, FIRST_BYTES
    while True:
        live = live.withColumn("_next", F.substring("rest", 1, width))
        sizes = live.groupBy("group", "_next").agg(F.count(F.lit(1)).alias("_n"), F.min("uid").alias("_group"))
        split = live.join(sizes.filter("_n > 1"), ["group", "_next"]).select(
            "uid", "doc_id", "n_chars", F.col("_group").alias("group"),
            (F.octet_length("_next") < width).alias("ended"),
            F.expr(f"substring(rest, {width + 1}, octet_length(rest))").alias("rest"),
        )
        split = cut_lineage(split, "radix")
        ended = split.filter("ended").drop("ended", "rest")
        settled = ended if settled is None else settled.unionByName(ended)
        live = split.filter("not ended").drop("ended")
        if live.isEmpty():
            return settled
        width *= WIDEN


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find texts that are equal but for white space; one row for each row of ``docs``.

    Rows: ``row`` (a struct of all columns of ``docs``), keep_id, group_size,
    kept and text_sha256 (of the text without white space). Of equal texts, the
    row with the most characters stays, then the smallest doc_id. Null and
    empty texts are equal. Of repeated rows that share a doc_id, one stays. A row
    without a doc_id stays only if no equal text of the same length has one.
    """
    bare = without_space(F.col("row.text"))
    base = cut_lineage(
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        .withColumn("uid", F.monotonically_increasing_id())
        .withColumn("text_sha256", F.sha2(bare, 256)),
        "texts",
    )
    length = F.coalesce(F.length("row.text"), F.lit(0)).alias("n_chars")
    groups = _groups(base.select("uid", F.col("row.doc_id").alias("doc_id"), length, bare.alias("rest")))
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.isnull("doc_id").alias("none"), "doc_id", "uid"))
    stays = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_size"), best.alias("_best"))
    found = groups.join(stays, "group").select("uid", "_size", "_best")
    alone = F.isnull("_size")
    return base.join(found, "uid", "left").select(
        "row",
        F.when(alone, F.col("row.doc_id")).otherwise(F.col("_best.doc_id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("uid") == F.col("_best.uid"))).alias("kept"),
        "text_sha256",
    )
