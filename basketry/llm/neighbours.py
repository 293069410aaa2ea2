"""Nearest neighbours by neighbour graphs: NN-descent to build them, greedy search to use them.

A neighbour of a neighbour is likely a neighbour. Nodes are dealt into shards that fit one
task, and each shard has a graph of its own. Starting from vectors that fall on the same
sides of random planes, each round compares every node with its neighbours' neighbours, in
both directions, and keeps the best. Queries walk through the graph of every shard towards
ever nearer nodes, until the best ones that they found lead to no better ones; the best of
all shards are their result. How many nodes count as best depends on the vectors: a sample
of the queries, compared with every node, tells when it's enough.

What is shuffled are nodes and queries, once for each step, never pairs of them. Only codes
of a byte for each component travel along; the result is scored on the original vectors.
Equal vectors are one node, so copies can't crowd out a neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.plans.context import cut_lineage

DEGREE = 40
LEAF = 400
TREES = 10
START_TREES = 3  # trees whose leaves are compared for the first neighbours
FIRST = 10  # first neighbours from each of these leaves
JOINED = 24  # neighbours in each direction whose own neighbours a node meets
ROUNDS = 5
SETTLED = 0.05  # share of neighbours replaced by nearer ones below which the graph is done
WIDTH = 64  # best nodes of a query that are followed at first
STEP = 8  # nodes that a query leaves at once
SAMPLE = 200  # queries that are compared with every node
ENOUGH = 0.95  # share of the sample's nearest nodes that the search must find
SHARDS = 24  # shards of a table that needs more than one, up to SHARD_NODES nodes in each
SHARD_NODES = 1 << 16
ALONE = 4096  # nodes that need one shard only
ASKED = 16_384  # queries that a task takes through a shard
_CHUNK = 512
_AT_ONCE = 256


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A scale and a signed byte for each component, and the side of random planes for each tree."""
    planes = np.empty((0, 0))
    for rows in batches:
        codes, sides = [], []
        for vector in (np.array(x, np.float64) for x in rows.column(1).to_pylist()):
            if planes.shape[1] != len(vector):
                planes = np.random.default_rng(len(vector)).normal(size=(TREES * 20, len(vector)))
            scale = np.abs(vector).max() / 127
            codes.append(np.float32(scale).tobytes() + np.rint(vector / scale).astype(np.int8).tobytes())
            sides.append((planes @ vector > 0).reshape(TREES, 20) @ (1 << np.arange(20)))
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(codes, pa.binary()), pa.array([x.tolist() for x in sides], pa.list_(pa.int64()))],
            names=["node", "code", "sides"],
        )


def _decode(codes: pa.Array) -> np.ndarray:
    """The vectors of ``codes``, all of one length, as rows."""
    if not len(codes):
        return np.empty((0, 0), np.float32)
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return raw[:, 4:].view(np.int8) * np.ascontiguousarray(raw[:, :4]).view(np.float32)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let the members of each place compare; rows (place, node, code) come sorted by place.

    Each member gets its best others. A crowded place is handled in parts.
    """

    def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        places = rows.column("place").to_numpy()
        nodes = rows.column("node").to_numpy()
        vectors = _decode(rows.column("code").combine_chunks())
        bounds = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1], [True]]))
        found: list[tuple] = []
        for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
            for low in range(first, last, _CHUNK):
                part = slice(low, min(low + _CHUNK, last))
                own = nodes[part]
                scores = vectors[part] @ vectors[part].T
                scores[own[:, None] == own] = -np.inf
                keep = min(FIRST, len(own))
                best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                values = np.take_along_axis(scores, best, axis=1)
                a, b = np.nonzero(np.isfinite(values))
                found.append((own[a], own[best[a, b]], values[a, b]))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([x[k] for x in found])) for k in range(3)], names=["node", "other", "score"]
            )

    held: list[pa.RecordBatch] = []
    for rows in batches:
        held.append(rows)
        table = pa.Table.from_batches(held)
        places = table.column("place").to_numpy()
        whole = int(np.searchsorted(places, places[-1])) if len(places) else 0
        whole = whole or (len(places) - len(places) % _CHUNK if len(places) > 20 * _CHUNK else 0)
        if whole:
            yield from done(table.slice(0, whole))
            held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield from done(pa.Table.from_batches(held))


def _compared(places: DataFrame, seed: int) -> DataFrame:
    """(node, other, score) from ``_meet``. Each place and seed has an order, and so parts, of its own."""
    parts = F.xxhash64("node", "place", F.lit(seed))
    return places.repartition("place").sortWithinPartitions("place", parts).mapInArrow(
        _meet, "node bigint, other bigint, score float"
    )


def _shards(codes: DataFrame) -> tuple[int, int]:
    """The number of nodes and of shards."""
    count = codes.count()
    return count, 1 if count <= ALONE else max(SHARDS, -(-count // SHARD_NODES))


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")


def _table(of: np.ndarray, to: np.ndarray, count: int, width: int) -> np.ndarray:
    """A row for each of ``count`` nodes: the first ``width`` that it is paired with, filled up with itself."""
    order = np.argsort(of, kind="stable")
    of, to = of[order], to[order]
    rank = np.arange(len(of)) - np.searchsorted(of, np.arange(count))[of]
    table = np.repeat(np.arange(count, dtype=np.int32)[:, None], width, axis=1)
    table[of[rank < width], rank[rank < width]] = to[rank < width]
    return table


def _pairs(nodes: np.ndarray, others: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places of both ends of each link among ``nodes``, which are ascending; ``others`` lists ids by node."""
    of, to = np.asarray(pc.list_parent_indices(others)), np.asarray(pc.list_flatten(others))
    place = np.minimum(np.searchsorted(nodes, to), len(nodes) - 1)
    here = nodes[place] == to
    return of[here], place[here]


def _best(ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` best of each row in falling order; an id that is repeated in a row, with one score, counts once."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    best = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
    best = np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, 1), axis=1), 1)
    return np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)


def _descend(vectors: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Better neighbours and their scores from first ones: a row of places for each vector, itself where it has none."""
    count = len(vectors)
    near = np.repeat(np.arange(count, dtype=np.int32)[:, None], DEGREE, axis=1)
    scores = np.full(near.shape, -np.inf, np.float32)
    for turn in range(ROUNDS + 1):
        if turn:
            of = np.repeat(np.arange(count), JOINED)
            to, value = near[:, :JOINED].ravel(), scores[:, :JOINED].ravel()
            order = np.argsort(-value)
            ways = np.hstack([near[:, :JOINED], _table(to[order], of[order], count, JOINED)])
        nearer = 0
        for low in range(0, count, _AT_ONCE):
            own = np.arange(low, min(low + _AT_ONCE, count))
            met = np.sort(ways[ways[own]].reshape(len(own), -1), axis=1) if turn else first[own]
            found = np.matmul(vectors[met], vectors[own][:, :, None])[:, :, 0]
            found[met == own[:, None]] = -np.inf
            if turn:
                found[:, 1:][met[:, 1:] == met[:, :-1]] = -np.inf
                best = np.argpartition(-found, DEGREE - 1, axis=1)[:, :DEGREE]
                met, found = np.take_along_axis(met, best, 1), np.take_along_axis(found, best, 1)
            met = np.where(np.isfinite(found), met, own[:, None])
            before = scores[own]
            near[own], scores[own] = _best(np.hstack([near[own], met]), np.hstack([scores[own], found]), DEGREE)
            nearer += np.count_nonzero(scores[own] > before)
        if turn and nearer < SETTLED * scores.size:
            break
    return near, scores


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches, which come sorted by shard, where a shard ends."""
    for rows in batches:
        shards = rows.column("shard").to_numpy()
        bounds = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        for first, last in zip(bounds, bounds[1:]):
            if last > first:
                yield rows.slice(first, last - first)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the graph of each shard from rows (shard, node, code, others), sorted by shard and node."""

    def done(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        nodes = rows.column("node").to_numpy()
        others = pa.concat_arrays(rows.column("others").chunks)
        first = _table(*_pairs(nodes, others), len(nodes), DEGREE)
        near, scores = _descend(_decode(pa.concat_arrays(rows.column("code").chunks)), first)
        for low in range(0, len(nodes), _AT_ONCE):
            of, rank = np.nonzero(np.isfinite(scores[low : low + _AT_ONCE]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[low + of]), pa.array(nodes[near[low + of, rank]]), pa.array(scores[low + of, rank])],
                names=["node", "other", "score"],
            )

    held: list[pa.RecordBatch] = []
    for rows in _by_shard(batches):
        if held and held[0].column("shard")[0] != rows.column("shard")[0]:
            yield from done(held)
            held = []
        held.append(rows)
    if held:
        yield from done(held)


def neighbour_graph(codes: DataFrame) -> DataFrame:
    """Edges (node, other, score) from each node to the nearest of its shard; ``codes`` has node, code and sides."""
    count, shards = _shards(codes)
    bits = max(0, int(np.ceil(np.log2(max(1, count / shards) / LEAF))))
    places = codes.select("node", "code", F.posexplode(F.slice("sides", 1, START_TREES)).alias("tree", "side"))
    place = (F.col("side") % (1 << min(bits, 20)) * START_TREES + F.col("tree")) * shards + _shard(shards)
    first = _compared(places.select(place.alias("place"), "node", "code"), 0)
    first = first.groupBy("node").agg(F.collect_set("other").alias("others"))
    nothing = F.array().cast("array<bigint>")
    rows = codes.join(first, "node", "left").select(
        _shard(shards).alias("shard"), "node", "code", F.coalesce("others", nothing).alias("others")
    )
    edges = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "node").mapInArrow(
        _link, "node bigint, other bigint, score float"
    )
    return cut_lineage(edges, "neighbours")


def _last_scores(sample: DataFrame, codes: DataFrame, keep: int) -> DataFrame:
    """(query, least): the score of the last of the ``keep`` nearest of all nodes, for each query of a small ``sample``."""
    sample = sample.select("query", "query_code").toArrow()
    asked, wanted = sample.column("query").to_numpy(), _decode(sample.column("query_code").combine_chunks())

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((len(asked), keep), -np.inf, np.float32)
        for rows in batches:
            if len(rows) and len(asked):
                scores = wanted @ _decode(rows.column(1)).T
                scores[asked[:, None] == rows.column(0).to_numpy()] = -np.inf
                top = -np.partition(-np.hstack([top, scores]), keep - 1, axis=1)[:, :keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(asked, keep)), pa.array(top.ravel())], names=["query", "score"]
        )

    scores = codes.select("node", "code").mapInArrow(best, "query bigint, score float")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    last = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == keep)
    return cut_lineage(last.select("query", F.col("score").alias("least")), "sample")


def _starts(sides: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """For each query, by its row of ``asked``, nodes that fall on the same sides of the planes of some tree."""
    mask = (1 << min(20, max(0, int(np.log2(len(sides) / STEP + 1))))) - 1
    found = []
    for tree in range(sides.shape[1]):
        side = sides[:, tree] & mask
        order = np.argsort(side, kind="stable")
        first = np.searchsorted(side[order], asked[:, tree] & mask)
        found.append(order[np.minimum(first[:, None] + np.arange(STEP), len(sides) - 1)])
    return np.hstack(found)


def _walk(
    vectors: np.ndarray, ways: np.ndarray, starts: np.ndarray, wanted: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Go on from ``starts`` until each query has left all of its ``width`` best nodes: these and their scores.

    Queries that are done rest while others go on.
    """
    seen = np.zeros((len(wanted), len(vectors)), bool)
    ids = np.zeros((len(wanted), width), np.int32)
    scores, left = np.full(ids.shape, -np.inf, np.float32), np.ones(ids.shape, bool)
    active, reached = np.arange(len(wanted)), starts
    while len(active):
        reached = np.sort(reached, axis=1)
        new = ~seen[active[:, None], reached]
        new[:, 1:] &= reached[:, 1:] != reached[:, :-1]
        seen[active[:, None], reached] = True
        row, column = np.nonzero(new)
        found = np.full(reached.shape, -np.inf, np.float32)
        found[row, column] = np.einsum("ij,ij->i", vectors[reached[row, column]], wanted[active[row]])
        known = [np.hstack(x) for x in ((ids[active], reached), (scores[active], found), (left[active], ~new))]
        best = np.argpartition(-known[1], width - 1, axis=1)[:, :width]
        ids[active], scores[active], left[active] = (np.take_along_axis(x, best, 1) for x in known)
        ahead = np.where(left[active], -np.inf, scores[active])
        going = np.isfinite(ahead.max(axis=1))
        active, ahead = active[going], ahead[going]
        following = np.argpartition(-ahead, STEP - 1, axis=1)[:, :STEP]
        left[active[:, None], following] = True
        reached = ways[ids[active[:, None], following]].reshape(len(active), ways.shape[1] * STEP)
    return ids, scores


def _ask_shards(graph: DataFrame, asked: DataFrame, shards: int, width: int, keep: int) -> DataFrame:
    """(query, other, score): the ``keep`` best nodes that each query of ``asked`` finds in all shards together.

    ``graph`` has shard, node, code, sides and others, ``asked`` the same of the queries' nodes.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, nodes = None, [], None
        for rows in _by_shard(batches):
            if rows.column("shard")[0] != shard:
                shard, held, nodes = rows.column("shard")[0], [], None
            at = int(np.searchsorted(rows.column("asking").to_numpy(zero_copy_only=False), True))
            if at:
                held.append(rows.slice(0, at))
            if at == len(rows) or not held:
                continue
            if nodes is None:
                table = pa.Table.from_batches(held)
                nodes = table.column("node").to_numpy()
                vectors, sides = _decode(pa.concat_arrays(table.column("code").chunks)), _sides(table.column("sides").chunks)
                of, to = _pairs(nodes, pa.concat_arrays(table.column("others").chunks))
                ways = np.hstack([_table(of, to, len(nodes), DEGREE), _table(to, of, len(nodes), DEGREE)])
            for low in range(at, len(rows), _AT_ONCE):
                part = rows.slice(low, _AT_ONCE)
                own = part.column("node").to_numpy()
                starts = _starts(sides, _sides([part.column("sides")]))
                ids, scores = _walk(vectors, ways, starts, _decode(part.column("code")), max(width, keep + 1))
                scores[nodes[ids] == own[:, None]] = -np.inf
                best = np.argsort(-scores, axis=1)[:, :keep]
                ids, scores = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)
                real = np.isfinite(scores)
                ends = np.concatenate([[0], np.cumsum(real.sum(axis=1))]).astype(np.int32)
                found = pa.StructArray.from_arrays([pa.array(-scores[real]), pa.array(nodes[ids[real]])], ["less", "other"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.ListArray.from_arrays(pa.array(ends), found)], names=["query", "found"]
                )

    # A task has one shard and a part of the queries.
    parts = -(-asked.count() // ASKED) or 1
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.lit(parts)).cast("int")
    columns = ["node", "code", "sides", "others"]
    rows = graph.select(
        F.explode(F.sequence(F.col("shard") * parts, F.col("shard") * parts + (parts - 1))).alias("shard"), *columns,
        F.lit(False).alias("asking"),
    ).unionByName(
        asked.select(
            F.explode(F.sequence(part, part + (shards - 1) * parts, F.lit(parts))).alias("shard"), "node", "code", "sides",
            F.lit(None).cast("array<bigint>").alias("others"), F.lit(True).alias("asking"),
        )
    )
    answers = rows.repartitionById(shards * parts, "shard").sortWithinPartitions("shard", "asking", "node").mapInArrow(
        answer, "query bigint, found array<struct<less: float, other: bigint>>"
    )
    best = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, keep)
    found = answers.groupBy("query").agg(best.alias("best")).select("query", F.explode("best").alias("best"))
    return found.select("query", "best.other", (-F.col("best.less")).alias("score"))


def _sides(lists: list[pa.Array]) -> np.ndarray:
    """A row for each node with its sides in every tree."""
    rows = sum(len(x) for x in lists)
    return np.concatenate([np.asarray(pc.list_flatten(x)) for x in lists]).reshape(rows, -1)


def search(queries: DataFrame, codes: DataFrame, edges: DataFrame, keep: int) -> DataFrame:
    """(query, other): the ``keep`` best nodes found for each query; ``queries`` are node ids (query).

    Each query walks through every shard. A sample of the queries goes first. As long as
    it misses too many of its nearest nodes, more nodes count as best.
    """
    count, shards = _shards(codes)
    ways = edges.groupBy("node").agg(F.collect_list("other").alias("others"))
    graph = codes.join(ways, "node", "left").select(
        _shard(shards).alias("shard"), "node", "code", "sides", F.coalesce("others", F.array().cast("array<bigint>")).alias("others")
    )
    graph = cut_lineage(graph, "graph")
    own = cut_lineage(codes.join(queries.select(F.col("query").alias("node")), "node", "left_semi"), "queries")
    sample = cut_lineage(own.orderBy(F.xxhash64("node"), "node").limit(SAMPLE), "sample")
    near = max(1, keep // 2)
    least = _last_scores(sample.select(F.col("node").alias("query"), F.col("code").alias("query_code")), codes, near)
    wanted = ENOUGH * near * least.filter("least > float('-inf')").count()
    # Scores of one pair differ in their last digits with the order of summation.
    close = F.col("score") >= F.col("least") - F.abs("least") * 1e-5
    width = WIDTH
    while width < count:
        found = _ask_shards(graph, sample, shards, width, near).join(least, "query").filter(close).count()
        if found >= wanted:
            break
        width += width // 2
    return _ask_shards(graph, own, shards, width, keep).select("query", "other")


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product, for each query found.

    Queries are the rows whose vec_id is divisible by ``every``; all other rows are
    candidates. Rows: query_id, rank from 1, vec_id, score in double precision; ties
    go to the smaller vec_id. Vectors that are null, zero, or have null or
    non-finite components take no part, nor do rows without a vec_id. Repeated rows
    count once. Vectors of another length than most take no part either (of equally
    common lengths the smallest counts). Other columns are ignored.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x.cast("double")))
    valid = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"]).filter(
        F.col("vec_id").isNotNull() & (size > 0) & (size < float("inf"))
    )
    lengths = valid.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    valid = valid.filter(F.size("embedding") == (usual["length"] if usual else 0))
    nodes = valid.distinct().groupBy("embedding").agg(F.min("vec_id").alias("node"))
    nodes = cut_lineage(nodes, "nodes")
    members = cut_lineage(valid.distinct().join(nodes, "embedding").select("node", "vec_id"), "members")
    codes = nodes.select("node", "embedding").mapInArrow(_codes, "node bigint, code binary, sides array<bigint>")
    codes = cut_lineage(codes, "codes")
    edges = neighbour_graph(codes)
    asking = members.filter(F.col("vec_id") % every == 0)
    queries = asking.select(F.col("node").alias("query")).distinct()
    found = search(queries, codes, edges, 2 * k).unionByName(queries.select("query", F.col("query").alias("other")))
    vectors_of = nodes.select("node", "embedding")
    pairs = found.join(vectors_of.select(F.col("node").alias("query"), F.col("embedding").alias("a")), "query").join(
        vectors_of.select(F.col("node").alias("other"), F.col("embedding").alias("b")), "other"
    )
    product = F.aggregate(
        F.zip_with("a", "b", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda total, x: total + x
    )
    scored = pairs.select("query", "other", product.alias("score"))
    # Of equal vectors, the first k + 1 ids are enough for any query.
    ids = members.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).filter(
        F.col("n") <= k + 1
    ).select(F.col("node").alias("other"), "vec_id")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = scored.join(ids, "other").withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
    each = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rows = asking.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(best, "query")
    return rows.filter("query_id != vec_id").withColumn("rank", F.row_number().over(each)).filter(
        F.col("rank") <= k
    ).select("query_id", "rank", "vec_id", "score")
