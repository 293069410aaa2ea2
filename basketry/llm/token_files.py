"""Token ids of a corpus as compact binary blocks, in ascending order of doc_id.

Ids are replaced by their rank of frequency over the whole corpus, so common
tokens take one byte and others two or more. The lengths stand apart, two bits
for each id, in control bytes. Reading looks four lengths up for each control
byte and gathers all values with numpy, with no loop over ids.

A file is a Parquet part of blocks. Spark's writer commits it, so files of lost
executors never appear and any store that Spark can write to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tokens import gather, library_encoder, text_slices
from basketry.plans.context import cut_lineage

BLOCK_IDS = 1 << 20
# The four lengths in bytes that each control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    width = 2 if values.max(initial=0) <= 0xFFFF else 4
    values = values.astype(f"<u{width}")
    used = np.ones((len(values), width), bool)
    more = np.zeros(len(values) + -len(values) % 4, np.uint8)
    for k in range(1, width):
        used[:, k] = values >= 1 << 8 * k
        more[: len(values)] += used[:, k]
    control = more[::4] | more[1::4] << 2 | more[2::4] << 4 | more[3::4] << 6
    return control.tobytes(), values.view(np.uint8)[used.reshape(-1)].tobytes()


def unpack_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values that ``pack_values`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    values = raw[starts].astype(np.uint32)
    for k in range(1, int(sizes.max(initial=0))):
        longer = np.flatnonzero(sizes > k)
        values[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and the raw ids of each document, its end id included."""

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer)
        for rows in batches:
            for first, texts in text_slices(rows.column(1)):
                ids, sizes = encode(texts)
                ends = np.cumsum(sizes)
                raw = np.insert(ids, ends, end_id).astype("<u4")
                wide = bool(len(raw)) and int(raw.max()) > 0xFFFF
                width = 4 if wide else 2
                data = raw.tobytes() if wide else raw.astype("<u2").tobytes()
                bounds = (np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * width).astype(np.int32)
                values = pa.BinaryArray.from_buffers(
                    pa.binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).slice(first, len(texts)), pa.array(np.full(len(texts), width, np.int32)), values],
                    names=["doc_id", "width", "raw"],
                )

    rows = docs.select(docs["doc_id"].cast("bigint"), docs["text"])
    return rows.mapInArrow(encode_all, "doc_id bigint, width int, raw binary")


def _ids(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
    for width, raw in zip(rows.column("width").to_pylist(), rows.column("raw")):
        yield np.frombuffer(raw.as_buffer(), "<u2" if width == 2 else "<u4")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, np.int64)
    for rows in batches:
        found = np.bincount(np.concatenate([*_ids(rows), np.empty(0, np.uint32)]).astype(np.int64))
        if len(found) > len(counts):
            counts = np.concatenate([counts, np.zeros(len(found) - len(counts), np.int64)])
        counts[: len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), add ``end_id``, and write blocks to ``path``.

    A null or empty text is just ``end_id``. Rows without a doc_id come first,
    rows that share one stand side by side; other columns are ignored. Beside
    the blocks, ``path``/ranks keeps which id each rank stands for: at most one
    row for each entry of the vocabulary, the only data that goes through the
    driver.
    """
    spark = docs.sparkSession
    tokens = cut_lineage(_tokenize(docs, tokenizer, end_id), "tokens")
    counts = tokens.select("width", "raw").mapInArrow(_count_ids, "id bigint, n bigint").groupBy("id").agg(F.sum("n"))
    ranked = [row[0] for row in sorted(counts.collect(), key=lambda row: (-row[1], row[0]))]
    spark.createDataFrame([(ranked,)], "ids array<bigint>").write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked), dtype=np.uint32)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([*held, np.empty(0, np.uint16)])
            control, data = pack_values(rank_of[ids])
            return pa.RecordBatch.from_pylist(
                [{"part": part, "start": before, "n_ids": len(ids), "doc_ids": list(doc_ids),
                  "sizes": [len(x) for x in held], "control": control, "data": data}],
                schema=_BLOCK,
            )

        size = 0
        for rows in batches:
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), _ids(rows)):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    before, size = before + size, 0
                    doc_ids.clear(), held.clear()
        if held:
            yield block()

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(to_blocks, _BLOCK_DDL).write.parquet(f"{path}/blocks")


_BLOCK = pa.schema(
    [("part", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
     ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())]
)
_BLOCK_DDL = (
    "part bigint, start bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, control binary, data binary"
)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the blocks in ``path``: doc_id, start, n_tokens, ids_crc32 and, with ``with_ids``, ids.

    ``start`` counts the ids of all documents before, over the whole corpus.
    """
    ranked = spark.read.parquet(f"{path}/ranks").first()
    id_of = np.array(ranked[0] if ranked else [], dtype=np.uint32)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                ids = id_of[unpack_values(row["control"], row["data"], row["n_ids"])].astype("<u4")
                sizes = np.array(row["sizes"], np.int64)
                starts = np.cumsum(sizes) - sizes
                raw = memoryview(ids.tobytes())
                crcs = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist())]
                columns = [pa.array([row["part"]] * len(sizes), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(starts + row["start"]), pa.array(sizes), pa.array(crcs, pa.int64())]
                names = ["part", "doc_id", "in_part", "n_tokens", "ids_crc32"]
                if with_ids:
                    bounds = pa.array(np.append(starts, len(ids)).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    blocks = spark.read.schema(_BLOCK_DDL).parquet(f"{path}/blocks")
    # One row for each file: a short table, whatever the corpus holds.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    ddl = "part bigint, doc_id bigint, in_part bigint, n_tokens bigint, ids_crc32 bigint"
    found = blocks.mapInArrow(documents, ddl + (", ids array<int>" if with_ids else ""))
    start = (F.col("_before") + F.col("in_part")).alias("start")
    return found.join(parts, "part").select(
        "doc_id", start, "n_tokens", "ids_crc32", *(["ids"] if with_ids else [])
    )
