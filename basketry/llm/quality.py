"""Text quality by supervised subword embeddings.

Every word, every run of three to five bytes and every word that repeats the one
before it has a learned vector in a hashed table. A document is the average of its
vectors; a softmax over two classes gives the score. Training is stochastic
gradient descent in numpy over a bounded sample of labelled documents.

Both layers are linear, so for scoring the table shrinks to one number for each
bucket, and whole batches of texts are scored with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import prefix_sums, run_hashes, words
from basketry.llm.tokens import string_bytes, text_slices

BITS = 16
REPEATED = 1 << BITS  # the bucket of a word that repeats the one before it
GRAMS = (3, 4, 5)
TRAINING_DOCS = 6000
DIMENSIONS = 8
EPOCHS = 4
LEAST_STEPS = 4000
RATE = 2.0
_BYTES = 2 << 20


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of each kind of feature, and the range of them that belongs to each text."""
    shift = np.uint32(32 - BITS)
    wide = data.astype(np.uint32)
    gram = wide[:-1] + (wide[1:] << np.uint32(8)) if len(wide) > 1 else wide[:0]
    for n in GRAMS:
        count = max(0, len(wide) - n + 1)
        gram = gram[:count] * np.uint32(0x01000193) + wide[n - 1 :]
        starts = np.minimum(offsets[:-1], count)
        yield (gram * np.uint32(0x9E3779B1)) >> shift, starts, np.maximum(starts, np.minimum(offsets[1:] - n + 1, count))
    firsts, ends = words(data, offsets)
    hashes = run_hashes(prefix_sums(data), firsts, ends)
    bounds = np.searchsorted(firsts, offsets)
    yield (hashes >> np.uint64(64 - BITS)).astype(np.uint32), bounds[:-1], bounds[1:]
    same = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    same = same[~np.isin(same, bounds)]
    bounds = np.searchsorted(same, bounds)
    yield np.full(len(same), REPEATED, np.uint32), bounds[:-1], bounds[1:]


def scores(texts: pa.Array, table: np.ndarray, bias: float) -> np.ndarray:
    """The score of each text: the average of its features' numbers, through a logistic function."""
    data, offsets = string_bytes(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, starts, ends in _features(data, offsets):
        sums = np.zeros(len(buckets) + 1)
        np.cumsum(table[buckets], out=sums[1:])
        total += sums[ends] - sums[starts]
        count += ends - starts
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """The number of each bucket and the bias, learned from texts and their labels (0 or 1)."""
    examples = []
    for row in range(len(texts)):
        data, offsets = string_bytes(texts.slice(row, 1))
        found = np.concatenate([x[0] for x in _features(data, offsets) if len(x[0])] or [np.empty(0, np.uint32)])
        buckets, counts = np.unique(found, return_counts=True)
        if len(buckets):
            examples.append((buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32), int(labels[row])))
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.1, ((1 << BITS) + 1, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    epochs = max(EPOCHS, min(50, LEAST_STEPS // max(1, len(examples))))
    step, steps = 0, max(1, epochs * len(examples))
    for _ in range(epochs):
        for at in random.permutation(len(examples)):
            buckets, weights, label = examples[at]
            rate = RATE * (1 - step / steps)
            step += 1
            hidden = weights @ vectors[buckets]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= 0.1 * rate * np.outer(hidden, error)
            bias -= 0.01 * rate * error
            # A document's features share its gradient; scaled up, as each weight is tiny.
            vectors[buckets] -= (rate * 20 * weights)[:, None] * back
    return vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0])


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never learned from."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, float]:
    """Learn from at most ``max_docs`` labelled documents that are not held out.

    ``labels`` has doc_id and quality (0 or 1); of a document with several labels
    the more common one counts, null labels don't. The sample is taken by a hash of
    the id and trained on in one task. Without labels every score will be 0.5.
    """
    known = labels.filter(labels["quality"].isNotNull() & labels["doc_id"].isNotNull() & ~held_out(labels["doc_id"]))
    known = known.groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("label"))
    # Some more than asked for, as labels may name documents that are not there.
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches) or [pa.RecordBatch.from_pylist([], _SAMPLE)])
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        text = pa.chunked_array(rows.column("text")).combine_chunks()
        table, bias = train(text, rows.column("label").to_numpy())
        yield pa.RecordBatch.from_pydict({"model": [table.astype("<f4").tobytes()], "bias": [bias]})

    _SAMPLE = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())])
    model = texts.coalesce(1).mapInArrow(learn, "model binary, bias double").first()
    if model is None:
        return np.zeros((1 << BITS) + 1, np.float32), 0.0
    return np.frombuffer(model["model"], "<f4"), model["bias"]


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """All columns of ``docs`` in the struct ``row``, and ``score``: near 1 for good texts, near 0 for bad.

    Only the whole text counts, never other columns. Null and empty texts have no
    features and get the score of the bias.
    """
    table, bias = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            text = rows.column(0).field("text")
            found = [scores(part, table, bias) for _, part in text_slices(text, _BYTES)]
            found = pa.array(np.concatenate([*found, np.empty(0)]))
            yield pa.RecordBatch.from_arrays([rows.column(0), found], names=["row", "score"])

    nested = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return nested.mapInArrow(run, f"row {nested.schema['row'].dataType.simpleString()}, score double")
