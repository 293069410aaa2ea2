"""Remove long passages that occur more than once in a corpus, found with suffix arrays.

A passage counts if it is a string of ``LENGTH`` bytes that starts at two places,
in one document or in two; every byte that such a string covers goes.

1. Each place where such a string could start has an anchor: the byte within reach
   whose following bytes hash lowest. Equal strings have equal anchors. Starts that
   share an anchor are kept as one stretch, so there is a row for each hundred bytes.
2. Stretches whose anchored bytes occur once drop out, most of a corpus. Those that
   are equal as a whole are repeated and need no further look.
3. The rest meet their likes by anchor. Cut into blocks that line up at the anchors,
   they form one string of symbols; its suffix array shows which of them share a long
   run of blocks, and the strings of those are counted by 64-bit hashes.

An anchor in very many different stretches would overload a task. Its strings are
counted one by one instead, with partial aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import mix, prefix_sums, run_hashes
from basketry.llm.suffix_array import suffix_array
from basketry.llm.tokens import gather, string_bytes, text_slices
from basketry.plans.context import cut_lineage

LENGTH = 400
REACH = LENGTH // 2  # starts from which an anchor is looked for; it and the bytes after it lie in the string
GRAM = 16
BLOCK = LENGTH // 5  # any string of LENGTH bytes holds four whole blocks
RUN = 4
CELL_ROWS = 20_000
MANY = 50_000
_BYTES = 1 << 20


def _text_id(docs: DataFrame) -> Column:
    """Equal only for equal rows, and the same whenever the table is read."""
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("uid")


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor and text of each stretch, with hashes of anchor and whole."""
    rows = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if not len(rows):
        return tuple(np.empty(0, np.int64) for _ in range(6))
    sums = prefix_sums(data)
    places = np.arange(len(data) - GRAM + 1)
    order = (run_hashes(sums, places, places + GRAM) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    # The least value of each window of REACH, from running minima of blocks in both directions.
    blocks = np.full(-(-len(order) // REACH) * REACH + REACH, np.iinfo(np.uint64).max)
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, REACH)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = gather(offsets[rows], np.diff(offsets)[rows] - LENGTH + 1)
    anchors = (np.minimum(behind[starts], ahead[starts + REACH - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(starts)))
    low, anchor = starts[first], anchors[first]
    row = np.searchsorted(offsets, low, side="right") - 1
    key = run_hashes(sums, anchor, anchor + REACH)
    whole = mix(run_hashes(sums, low, low + sizes - 1 + LENGTH) + (anchor - low).astype(np.uint64))
    return low - offsets[row], sizes, anchor - low, row, key.view(np.int64), whole.view(np.int64)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for first, texts in text_slices(rows.column(1), _BYTES):
            low, sizes, lead, row, key, whole = stretches(*string_bytes(texts))
            uids = rows.column(0).slice(first, len(texts)).to_numpy()[row] if len(row) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(uids), pa.array(low), pa.array(sizes.astype(np.int16)), pa.array(lead.astype(np.int16)),
                 pa.array(key), pa.array(whole)],
                names=["uid", "low", "starts", "lead", "key", "whole"],
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From whole texts and the stretches wanted of each, the stretches with their bytes."""
    schema = pa.schema([("uid", pa.int64()), ("low", pa.int64()), ("starts", pa.int16()), ("lead", pa.int16()),
                        ("key", pa.int64()), ("many", pa.bool_()), ("bytes", pa.binary())])
    for rows in batches:
        for uid, text, wanted in zip(rows.column(0).to_pylist(), rows.column(1), rows.column(2)):
            raw = text.as_buffer().to_pybytes()
            found = wanted.as_py()
            for x in found:
                x |= {"uid": uid, "bytes": raw[x["low"] : x["low"] + x["starts"] - 1 + LENGTH]}
            yield pa.RecordBatch.from_pylist(found, schema=schema)


def _share_blocks(sums: np.ndarray, bounds: np.ndarray, lead: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which stretches have a run of RUN blocks in common with another, by the suffix array of them all."""
    skip = lead % BLOCK
    counts = (np.diff(bounds) - skip) // BLOCK
    row = np.repeat(np.arange(len(lead)), counts)
    number = gather(np.zeros(len(lead), np.int64), counts)
    at = bounds[row] + skip[row] + number * BLOCK
    place = (number - (lead // BLOCK)[row]).astype(np.uint64)
    blocks = mix(run_hashes(sums, at, at + BLOCK) + mix(key.view(np.uint64)[row] + place))
    # A symbol of its own ends each stretch.
    ends = np.cumsum(counts)
    symbols = np.insert(blocks, ends, np.arange(len(lead), dtype=np.uint64))
    owner = np.insert(row, ends, np.arange(len(lead)))
    order = suffix_array(symbols)
    order = order[order + RUN <= len(symbols)]
    same = np.ones(len(order) - 1, bool)
    for k in range(RUN):
        same &= symbols[order[1:] + k] == symbols[order[:-1] + k]
    shared = np.zeros(len(lead), bool)
    shared[owner[order[1:][same]]] = shared[owner[order[:-1][same]]] = True
    return shared


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of repeated strings, as ranges; rows come sorted by key.

    Of keys with ``many`` stretches, all strings are returned with their hashes, to
    be counted elsewhere.
    """
    held: list[pa.RecordBatch] = []

    def result(uid: np.ndarray, first: np.ndarray, last: np.ndarray, string: np.ndarray | None) -> pa.RecordBatch:
        string = pa.nulls(len(uid), pa.int64()) if string is None else pa.array(string)
        return pa.RecordBatch.from_arrays(
            [pa.array(uid), pa.array(first), pa.array(last), string], names=["uid", "first", "last", "string"]
        )

    def strings(rows: pa.Table) -> tuple[np.ndarray, ...]:
        """Row, start and hash of every string in the stretches."""
        data, bounds = string_bytes(rows.column("bytes").combine_chunks().cast(pa.large_binary()))
        starts = rows.column("starts").to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(starts)), starts)
        at = gather(bounds[:-1], starts)
        hashes = run_hashes(prefix_sums(data), at, at + LENGTH)
        return row, rows.column("low").to_numpy()[row] + at - bounds[row], hashes

    def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        many = rows.filter(rows.column("many"))
        for part in range(0, len(many), 2000):
            some = many.slice(part, 2000)
            row, start, hashes = strings(some)
            yield result(some.column("uid").to_numpy()[row], start, start, hashes.view(np.int64))
        rows = rows.filter(pc.invert(rows.column("many")))
        if len(rows) < 2:
            return
        data, bounds = string_bytes(rows.column("bytes").combine_chunks().cast(pa.large_binary()))
        lead, key = rows.column("lead").to_numpy().astype(np.int64), rows.column("key").to_numpy()
        rows = rows.filter(pa.array(_share_blocks(prefix_sums(data), bounds, lead, key)))
        if not len(rows):
            return
        row, start, hashes = strings(rows)
        _, code, times = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = np.flatnonzero(times[code] > 1)
        if len(twice):
            new = np.flatnonzero((np.diff(twice, prepend=-2) > 1) | (np.diff(row[twice], prepend=-1) != 0))
            last = np.append(new[1:], len(twice)) - 1
            uid = rows.column("uid").to_numpy()[row[twice[new]]]
            yield result(uid, start[twice[new]], start[twice[last]], None)

    for rows in batches:
        held.append(rows)
        if sum(map(len, held)) >= CELL_ROWS:
            table = pa.Table.from_batches(held)
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if whole:
                yield from done(table.slice(0, whole))
                held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield from done(pa.Table.from_batches(held))


def repeated_ranges(docs: DataFrame, many: int = MANY) -> DataFrame:
    """(uid, first, last): where strings of LENGTH bytes start that also start elsewhere; ``docs`` has uid and text."""
    ddl = "uid bigint, low bigint, starts smallint, lead smallint, key bigint, whole bigint"
    found = cut_lineage(docs.mapInArrow(_find_stretches, ddl), "stretches")
    keys = found.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("whole").alias("a"), F.max("whole").alias("b")
    ).filter("n > 1").select("key", (F.col("a") != F.col("b")).alias("mixed"), (F.col("n") > many).alias("many"))
    found = cut_lineage(found.join(keys, "key"), "stretches")
    # Of equal stretches one stands for all; if there are several, all their strings are repeated.
    whole = found.filter("mixed").groupBy("key", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("uid", "low")).alias("one")
    )
    mixed = found.filter("mixed").join(whole, ["key", "whole"])
    mixed = cut_lineage(mixed.filter("n > 1 or one = struct(uid, low)"), "stretches")
    last = (F.col("low") + F.col("starts") - 1).alias("last")
    equal = found.filter("not mixed").unionByName(mixed.filter("n > 1").select(found.columns))
    wanted = mixed.filter("one = struct(uid, low)").dropDuplicates(["uid", "low"]).groupBy("uid").agg(
        F.collect_list(F.struct("low", "starts", "lead", "key", "many")).alias("wanted")
    )
    cut = docs.join(wanted, "uid").select("uid", "text", "wanted").mapInArrow(
        _cut_stretches, "uid bigint, low bigint, starts smallint, lead smallint, key bigint, many boolean, bytes binary"
    )
    spread = F.when(F.col("many"), F.xxhash64("uid", "low")).otherwise(F.col("key"))
    compared = cut.repartition(spread).sortWithinPartitions("key").mapInArrow(
        _compare, "uid bigint, first bigint, last bigint, string bigint"
    )
    compared = cut_lineage(compared, "repeats")
    single = compared.filter("string is not null")
    twice = single.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    return (
        equal.select("uid", F.col("low").alias("first"), last)
        .unionByName(compared.filter("string is null").drop("string"))
        .unionByName(single.join(twice, "string").select("uid", "first", "last"))
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out: list[tuple] = []
        for text, ranges in zip(rows.column(0).field("text"), rows.column(1)):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, removed, spans = [], 0, 0, 0
            for first, last in sorted((x["first"], x["last"]) for x in ranges.as_py() or ()):
                end = last + LENGTH
                if first > at or not spans:
                    kept.append(raw[at:first])
                    at, spans = first, spans + 1
                removed += max(0, end - at)
                at = max(at, end)
            kept = b"".join([*kept, raw[at:]])
            out.append((len(raw), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*out)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), *map(pa.array, columns, types)],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def remove_repeats(docs: DataFrame, many: int = MANY) -> DataFrame:
    """Remove every byte covered by a string of 400 bytes that also starts anywhere else.

    Texts count as UTF-8 and never run into each other; overlapping strings count.
    One row for each row of ``docs``: ``row`` (a struct of all its columns), n_bytes,
    n_removed, n_spans (runs removed), kept_sha256 and kept, the bytes that are left,
    which may start or end inside a character. Null texts count as empty. Of
    repeated rows each repeats the other, so long texts among them go entirely.
    """
    texts = docs.select(_text_id(docs), docs["text"]).filter(F.octet_length("text") >= LENGTH)
    ranges = repeated_ranges(texts, many).groupBy("uid").agg(
        F.sort_array(F.collect_set(F.struct("first", "last"))).alias("ranges")
    )
    rows = docs.select(_text_id(docs), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    nested = rows.join(ranges, "uid", "left").select("row", "ranges")
    return nested.mapInArrow(
        _remove,
        f"row {nested.schema['row'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, "
        "kept_sha256 string, kept binary",
    )
