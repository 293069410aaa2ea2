"""Near duplicates by MinHash: universal hash minima, banding, verified links, connected components.

1. Every text becomes its set of word shingles, and the set its minima under many
   hash functions. Texts with equal sets go on as one.
2. Sets that agree on all minima of some band may be similar. Those that hang
   together through bands form a group; any two similar sets are in one group.
3. Within a group, sets whose signatures agree well enough are compared in full.
   Only links that join two parts so far apart are looked for and returned, so a
   group of thousands gives thousands of links, not millions of pairs.
4. Linked sets form components, and of each component one document stays.

Large groups are cut into blocks, and every pair of blocks is compared in a task of
its own: memory is bounded and no pair is left out, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import components
from basketry.llm.hashing import BASE, mix
from basketry.llm.shingles import minima, shingle_sets
from basketry.llm.tokens import gather, text_slices
from basketry.plans.context import cut_lineage

BANDS, BAND_SIZE = 32, 4  # misses a pair with a similarity of 0.75 once in 200,000
SIMILARITY = 75  # per cent of the union
SLACK = 0.2  # five standard deviations of a signature's estimate
BLOCK_SHINGLES = 400_000
SLICE_BYTES = 1 << 20
FILTER_BITS = 1 << 27  # 16 MB


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """uid, number of shingles, two hashes of the set, and a key for each band (none for empty sets)."""
    for rows in batches:
        for first, texts in text_slices(rows.column(1), SLICE_BYTES):
            found, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            filled = np.flatnonzero(sizes)
            sums = np.zeros((2, len(texts)), np.uint64)
            if len(found):
                for k in (0, 1):
                    sums[k, filled] = np.add.reduceat(mix(found + np.uint64(k)), offsets[filled])
            least = minima(found, offsets, BANDS * BAND_SIZE).reshape(-1, BANDS, BAND_SIZE)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), least.shape[:2])
            for k in range(BAND_SIZE):
                keys = keys * BASE + least[:, :, k]
            bounds = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).slice(first, len(texts)), pa.array(sizes), *map(pa.array, sums.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(mix(keys).ravel().view(np.int64)))],
                names=["uid", "n_shingles", "set_a", "set_b", "bands"],
            )


def links(uids: np.ndarray, texts: pa.Array) -> list[tuple[int, int]]:
    """Links between similar texts that join all similar ones; no more than texts.

    Signatures choose what is compared; whether two texts are linked is decided
    on their full sets.
    """
    found, offsets = shingle_sets(texts)
    sizes, count = np.diff(offsets), len(uids)
    signature = mix(minima(found, offsets, BANDS * BAND_SIZE)).astype(np.uint8)
    distinct, codes = np.unique(found, return_inverse=True)
    order = np.argsort(codes, kind="stable")
    owners = np.repeat(np.arange(count), sizes)[order]
    first = np.searchsorted(codes[order], np.arange(len(distinct) + 1))
    part, result = np.arange(count), []
    least_equal = (SIMILARITY / 100 - SLACK) * BANDS * BAND_SIZE
    for row in range(count - 1):
        others = np.flatnonzero(part[row + 1 :] != part[row]) + row + 1
        # A similar set is also of similar size.
        small, large = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        others = others[100 * small >= SIMILARITY * large]
        others = others[(signature[others] == signature[row]).sum(axis=1) >= least_equal]
        if not len(others):
            continue
        if len(others) > 3:
            own = codes[offsets[row] : offsets[row + 1]]
            shared = np.bincount(owners[gather(first[own], first[own + 1] - first[own])], minlength=count)[others]
        else:
            own = found[offsets[row] : offsets[row + 1]]
            shared = np.array([
                len(np.intersect1d(own, found[offsets[x] : offsets[x + 1]], assume_unique=True)) for x in others
            ])
        for other in others[100 * shared >= SIMILARITY * (sizes[others] + sizes[row] - shared)]:
            if part[other] != part[row]:
                part[part == part[other]] = part[row]
                result.append((int(uids[row]), int(uids[other])))
    return result


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each cell; rows (cell, uid, text) come sorted by cell."""
    cell, uids, texts = None, [], []

    def done() -> pa.RecordBatch:
        found = links(np.array(uids), pa.array(texts, pa.string())) if len(uids) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"]
        )

    for rows in batches:
        for at, uid, text in zip(*(rows.column(k).to_pylist() for k in range(3))):
            if at != cell:
                yield done()
                cell, uids, texts = at, [], []
            uids.append(uid)
            texts.append(text)
    yield done()


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(uid, group) of all sets that share a band with another; ``sets`` has uid and bands."""
    keys = sets.select("uid", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("uid").alias("b"), F.max("uid").alias("last")).filter("b < last")
    edges = keys.join(shared.select("key", "b"), "key").filter("uid > b").select(F.col("uid").alias("a"), "b")
    return components(edges).select(F.col("node").alias("uid"), F.col("component").alias("group"))


def _probably_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose uid isn't in ``wanted``, so that a join shuffles fewer texts.

    The broadcast bitmap has FILTER_BITS bits however many rows there are. The more
    uids are wanted, the more others pass; none that is wanted is lost.
    """
    bit = F.pmod(F.xxhash64("uid"), F.lit(FILTER_BITS))
    bitmaps = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_bitmap")
    )
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "_bucket")
    return found.filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)


def _verified_links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts of one group; ``groups`` has uid, group and n_shingles."""
    blocks = groups.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("uid"), F.col("blocks")).cast("int")
    cells = groups.join(blocks, "group").select(
        "uid", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    cell = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    cells = cut_lineage(cells.select("uid", cell), "cells")
    rows = cells.join(_probably_in(texts, cells), "uid").select("cell", "uid", "text")
    return rows.repartition("cell").sortWithinPartitions("cell", "uid").mapInArrow(_link_cells, "a bigint, b bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents that share at least 75 % of their five-word shingles, in one row for each row of ``docs``.

    Rows: ``row`` (a struct of all columns of ``docs``), n_shingles, component_id
    (the smallest doc_id that can be reached over links, its own included) and
    kept: one row of each component, that with this doc_id. Texts with fewer
    words have one shingle, all their words; null and empty texts have none and
    are linked with nothing. Of repeated rows with one doc_id, one stays.
    """
    nested = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    base = cut_lineage(nested.withColumn("uid", F.monotonically_increasing_id()), "texts")
    ddl = "uid bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    sets = cut_lineage(base.select("uid", "row.text").mapInArrow(_signatures, ddl), "signatures")
    filled = sets.filter("n_shingles > 0")
    same = filled.groupBy("set_a", "set_b", "n_shingles").agg(F.min("uid").alias("b"), F.max("uid").alias("last"))
    same = same.filter("b < last").drop("last")
    copies = filled.drop("bands").join(same, ["set_a", "set_b", "n_shingles"]).filter("uid > b")
    copies = cut_lineage(copies.select(F.col("uid").alias("a"), "b"), "copies")
    distinct = filled.join(copies.select(F.col("a").alias("uid")), "uid", "left_anti")

    groups = cut_lineage(_candidate_groups(distinct).join(sets.select("uid", "n_shingles"), "uid"), "groups")
    found = cut_lineage(_verified_links(base.select("uid", "row.text"), groups), "links")
    parts = components(found.unionByName(copies)).withColumnRenamed("node", "uid")
    parts = parts.join(base.select("uid", F.col("row.doc_id").alias("doc_id")), "uid")
    first = parts.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "uid")).alias("_first"))
    parts = parts.join(first, "component").select("uid", "_first")
    alone = F.isnull("_first")
    rows = base.join(sets.select("uid", "n_shingles"), "uid").join(parts, "uid", "left")
    return rows.select(
        "row", "n_shingles",
        F.when(alone, F.col("row.doc_id")).otherwise(F.col("_first.doc_id")).alias("component_id"),
        (alone | (F.col("uid") == F.col("_first.uid"))).alias("kept"),
    )
