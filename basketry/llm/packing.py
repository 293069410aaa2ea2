"""Hierarchical packing of token sequences into windows of several lengths.

Documents are cut at the longest window. What is left of each goes to the
smallest window that holds it, every window length is packed by itself, and the
gaps of longer windows are filled with pieces waiting for shorter ones, the last
of them cut to fit. So every sequence but a partition's last few is exactly one
window long, and those last few are powers of two: nothing is padded.

Tasks pack their own partition as it streams by and hold only waiting pieces, so
there is no shuffle, hot sources don't matter and a lost task is simply rerun.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketry.llm.tokens import library_encoder, text_slices

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 32_768
WAITING = 64


class _Packer:
    """Packs the pieces of one partition; a piece is [doc_id, start, ids, doc_tokens]."""

    def __init__(self, windows: tuple[int, ...], partition: int):
        self.windows = sorted(windows)
        self.waiting = {w: deque() for w in self.windows}
        self.tokens = dict.fromkeys(self.windows, 0)
        self.sequences = partition << 32
        self.steps: dict[int, int] = {}
        self.first_step = partition << 32
        self.next_step = self.first_step
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        longest, total = self.windows[-1], len(ids)
        full = total - total % longest
        for start in range(0, full, longest):
            self._write([[doc_id, start, ids[start : start + longest], total]], longest)
        if full < total:
            self._wait([doc_id, full, ids[full:].copy(), total])

    def _wait(self, piece: list, front: bool = False) -> None:
        window = next(w for w in self.windows if len(piece[2]) <= w)
        (self.waiting[window].appendleft if front else self.waiting[window].append)(piece)
        self.tokens[window] += len(piece[2])
        while not front and len(self.waiting[window]) > WAITING and self.tokens[window] >= window:
            self._fill(window, window)

    def _take(self, room: int, upto: int) -> list:
        """A waiting piece of at most ``room`` ids, from the longest window that has one, or else part of one."""
        choice = None
        for window in reversed([w for w in self.windows if w <= upto]):
            if self.waiting[window]:
                choice = window
                if len(self.waiting[window][0][2]) <= room:
                    break
        doc_id, start, ids, total = self.waiting[choice].popleft()
        self.tokens[choice] -= len(ids)
        if len(ids) > room:
            self._wait([doc_id, start + room, ids[room:], total], front=True)
        return [doc_id, start, ids[:room], total]

    def _fill(self, length: int, upto: int) -> None:
        pieces, room = [], length
        while room:
            pieces.append(self._take(room, upto))
            room -= len(pieces[-1][2])
        self._write(pieces, length)

    def finish(self) -> None:
        """Pack what still waits into full windows, then into ever smaller powers of two."""
        while left := sum(self.tokens.values()):
            self._fill(min(self.windows[-1], 1 << (left.bit_length() - 1)), self.windows[-1])

    def _write(self, pieces: list[list], length: int) -> None:
        # A step group holds sequences of one length and always the same number of tokens.
        if self.steps.get(length, 0) % max(1, STEP_TOKENS // length) == 0:
            self.steps[length, "id"] = self.next_step
            self.next_step += 1
        self.steps[length] = self.steps.get(length, 0) + 1
        offset = 0
        for doc_id, start, ids, total in pieces:
            raw = ids.astype("<u4").tobytes()
            row = (doc_id, start, len(ids), zlib.crc32(raw), total, self.sequences, offset, length)
            self.rows.append((*row, self.steps[length, "id"], ids))
            offset += len(ids)
        self.sequences += 1


_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id")),
        *((name, pa.int64()) for name in ("offset", "window", "step_group")),
    ]
)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    windows: tuple[int, ...] = WINDOWS,
    with_ids: bool = True,
) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences; one row for each piece.

    A document is the ids of its whole text by the ``tokenizers`` file
    ``tokenizer`` and then ``end_id``. ``windows`` are powers of two. Rows:
    doc_id, start (ids of the document before the piece), length, ids_crc32,
    doc_tokens, sequence_id, offset in the sequence, window (the sequence's
    length), step_group (sequences of one length, equal in tokens) and, with
    ``with_ids``, ids.

    A null or empty text is just ``end_id``. Rows that share a doc_id, or have
    none, are documents of their own. Other columns are ignored. No rows give
    no rows.
    """
    schema = _SCHEMA.append(pa.field("ids", pa.list_(pa.int32()))) if with_ids else _SCHEMA

    def batch(packer: _Packer) -> pa.RecordBatch:
        columns = list(zip(*packer.rows)) or [()] * (len(_SCHEMA) + 1)
        packer.rows = []
        arrays = [pa.array(x, type=pa.int64()) for x in columns[:-1]]
        if with_ids:
            ends = np.cumsum([0, *map(len, columns[-1])]).astype(np.int32)
            ids = np.concatenate([np.empty(0, np.uint32), *columns[-1]]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)))
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = library_encoder(tokenizer), _Packer(windows, TaskContext.get().partitionId())
        for rows in batches:
            doc_ids = rows.column(0).to_pylist()
            for first, texts in text_slices(rows.column(1)):
                ids, sizes = encode(texts)
                ends = np.cumsum(sizes)
                for doc_id, size, end in zip(doc_ids[first : first + len(texts)], sizes.tolist(), ends.tolist()):
                    packer.add(doc_id, np.append(ids[end - size : end], np.uint32(end_id)))
                yield batch(packer)
        packer.finish()
        yield batch(packer)

    fields = ", ".join(f"{x.name} {'array<int>' if x.name == 'ids' else 'bigint'}" for x in schema)
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"]).mapInArrow(pack, fields)
