"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a table. It is written as
Parquet and read again as the next one's ``docs``, so a lost executor repeats no
earlier stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import exact_dedup, near_dedup, packing, quality, secrets
from basketry.llm.jobs import tokenizer_file
from basketry.plans.context import cut_lineage
from basketry.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the table ``labels``, doesn't reject."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model).filter("score >= 0.5").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(docs).filter("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each component of nearly equal documents."""
    return near_dedup.near_duplicates(docs).filter("kept").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each credential in them replaced by a mark; n_chars follows the new text."""
    found = secrets.scan_secrets(docs, secrets.fit_secrets(docs))
    changed = F.col("spans") != ""
    columns = {
        "text": F.when(changed, F.col("redacted")).otherwise(F.col("row.text")),
        "n_chars": F.when(changed, F.length("redacted").cast("long")).otherwise(F.col("row.n_chars")),
    }
    return found.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents as token ids, placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
