"""The corpus jobs over the stored tables: each takes (spark, tables_dir) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    bpe,
    exact_dedup,
    near_dedup,
    neighbours,
    packing,
    periodic,
    quality,
    repeats,
    secrets,
    token_files,
    toxicity,
    warc,
)
from basketry.plans.context import scratch_path
from basketry.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the corpus as token ids and list each document as read back from the files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece of a document."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = exact_dedup.exact_duplicates(docs)
    return found.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of both results."""
    docs = read_table(spark, tables_dir, "documents")
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list each capture as read back from them."""
    path = scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path), with_payload=False)
    return captures.select(
        warc.captured_page(F.col("response.record_id")).alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.kind").alias("record_type"),
        warc.captured_page(F.col("response.refers_to")).alias("refers_to"),
        F.col("response.url").alias("url"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    doc_id = F.col("row.doc_id")
    return quality.score_quality(docs, model).select(
        doc_id.alias("doc_id"), quality.held_out(doc_id).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are nearly equal to others, and which one of each component stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_dedup.near_duplicates(docs)
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents: the patterns' finds and those that the trained tagger adds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.fit_secrets(docs), redact=False)
    return found.select(F.col("row.doc_id").alias("doc_id"), *[c for c in found.columns if c != "row"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once long passages that occur twice are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.remove_repeats(docs)
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """For each document its longest periodic run, and digests of all runs and of the text without repeats."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a lexicon learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    doc_id = F.col("row.doc_id")
    return toxicity.score_toxicity(docs, lexicon).select(
        doc_id.alias("doc_id"), toxicity.held_out(doc_id).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
