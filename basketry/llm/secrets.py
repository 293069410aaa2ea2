"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags each token as the beginning of a secret, inside one or outside. It
looks at the token's shape, the tokens and marks around it and the whole text's
make-up, so it also finds values that no pattern describes. It is trained on a
bounded sample in which the patterns' finds are the secrets, and decoded by Viterbi.

Nearly all tokens are outside whatever their neighbours are. They split a text into
short runs, and only those need the search; the result is that of the whole chain.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import LOWER_VALUES, prefix_sums, run_hashes, runs
from basketry.llm.tokens import string_bytes, text_slices
from basketry.plans.context import cut_lineage

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
# What any text with a find of each kind contains.
_HINTS = (r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", "AKIA[A-Z0-9]{16}", "[0-9a-f]{24}")
TRAINING_DOCS = 3000
OUTSIDE, BEGIN, INSIDE = range(3)
_BYTES = 2 << 20

_TOKEN = np.zeros(256, bool)
_TOKEN[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.-", *range(128, 256)]] = True
_DIGIT, _UPPER, _LOWER = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58], _UPPER[65:91], _LOWER[97:123] = True, True, True
_CLASS = (_DIGIT * 1 + _UPPER * 2 + _LOWER * 3).astype(np.uint8)
_LENGTHS = np.array([4, 8, 12, 16, 20, 24, 32, 40, 64])
_NEAR = 1 << 12
# Where the weights of each kind of feature begin.
_SHAPES, _BEFORE, _BEFORE2, _AFTER, _GAPS, _FILE, FEATURES = np.cumsum([0, 10 * 8 * 4, _NEAR, _NEAR, _NEAR, 16, 16])


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the finds of all patterns, by start and then kind; of one kind, none overlap."""
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(*m.span(), 2) for m in HEX.finditer(text) if m.end() - m.start() >= 24]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def _has_patterns(texts: pa.Array) -> np.ndarray:
    found = np.zeros(len(texts), bool)
    for hint in _HINTS:
        found |= np.asarray(pc.fill_null(pc.match_substring_regex(texts, hint), False))
    return found


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text of all tokens, and their features: one column for each kind."""
    starts, ends = runs(_TOKEN[data], offsets)
    rows = np.searchsorted(offsets, starts, side="right") - 1

    def count(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int32)
        np.cumsum(flags, out=sums[1:])
        return sums[b] - sums[a]

    size = ends - starts
    kinds = _CLASS[data]
    changes = count(np.concatenate([[False], kinds[1:] != kinds[:-1]]), np.minimum(starts + 1, ends), ends)
    has = sum((count(kinds == k, starts, ends) > 0) << (k - 1) for k in (1, 2, 3))
    mixed = np.searchsorted([0.15, 0.3, 0.5], changes / np.maximum(size, 1))
    shape = (np.searchsorted(_LENGTHS, size, side="right") * 8 + has) * 4 + mixed
    near = (run_hashes(prefix_sums(data, LOWER_VALUES), starts, ends) >> np.uint64(52)).astype(np.int64)

    def moved(values: np.ndarray, by: int) -> np.ndarray:
        """Each token's value from the token ``by`` places before it; 0 beyond its text."""
        result = np.zeros_like(values)
        if by > 0:
            result[by:] = np.where(rows[by:] == rows[:-by], values[:-by], 0)
        else:
            result[:by] = np.where(rows[:by] == rows[-by:], values[-by:], 0)
        return result

    before = np.concatenate([[0], ends[:-1]])[: len(starts)]
    gap = np.maximum(before, offsets[rows])
    marks = sum(
        (count(np.isin(data, list(m)), gap, starts) > 0) << k for k, m in enumerate((b"=", b":", b"\"'", b" \n\t\r"))
    )
    digits = count(_DIGIT[data], offsets[:-1], offsets[1:]) / np.maximum(np.diff(offsets), 1)
    equals = count(data == ord("="), offsets[:-1], offsets[1:])
    file = np.searchsorted([0.01, 0.05, 0.2], digits) * 4 + np.searchsorted([1, 4, 20], equals, side="right")
    features = np.stack(
        [shape + _SHAPES, moved(near, 1) + _BEFORE, moved(near, 2) + _BEFORE2, moved(near, -1) + _AFTER,
         marks + _GAPS, file[rows] + _FILE], axis=1
    )
    return starts, ends, rows, features


def train(texts: pa.Array, steps: int = 60, length: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and of steps between tags, by gradient ascent on the likelihood of the tags.

    Tokens that lie in a find of the patterns are tagged as a secret. Texts are
    cut into chains of ``length`` tokens, all of which are handled at once.
    """
    data, offsets = string_bytes(texts)
    starts, ends, rows, features = _tokens(data, offsets)
    tags = np.zeros(len(starts), np.int64)
    for row in np.flatnonzero(_has_patterns(texts)):
        text = texts[row].as_py()
        for a, b, kind in pattern_spans(text):
            if kind == "assign":
                a = ASSIGN.match(text, a).start(2)
            a, b = (offsets[row] + len(text[:x].encode()) for x in (a, b))
            own = np.flatnonzero((starts >= a) & (starts < b))
            tags[own[:1]], tags[own[1:]] = BEGIN, INSIDE
    weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    chains = len(starts) // length
    if not chains or not tags.any():
        weights[_SHAPES:_BEFORE, OUTSIDE] = 10.0
        return weights, moves
    features = features[: chains * length].reshape(chains, length, -1)
    tags = tags[: chains * length].reshape(chains, length)
    # Chains without a secret say little; one in ten of them is enough.
    kept = (tags > 0).any(axis=1) | (np.arange(chains) % 10 == 0)
    features, tags = features[kept], tags[kept]
    truth = np.eye(3)[tags]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):
        local = np.exp(weights[features].sum(axis=2))
        local /= local.sum(axis=2, keepdims=True)
        step = np.exp(moves)
        forward, backward = np.empty_like(local), np.empty_like(local)
        forward[:, 0], backward[:, -1] = local[:, 0], 1.0
        for t in range(1, length):
            ahead = forward[:, t - 1] @ step * local[:, t]
            forward[:, t] = ahead / ahead.sum(axis=1, keepdims=True)
            behind = (backward[:, -t] * local[:, -t]) @ step.T
            backward[:, -t - 1] = behind / behind.sum(axis=1, keepdims=True)
        expected = forward * backward
        expected /= expected.sum(axis=2, keepdims=True)
        both = forward[:, :-1, :, None] * step * (backward[:, 1:] * local[:, 1:])[:, :, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        error = (truth - expected).reshape(-1, 3)
        flat = features.reshape(len(error), -1)
        gradient = -0.01 * weights
        for tag in range(3):
            for k in range(flat.shape[1]):
                gradient[:, tag] += np.bincount(flat[:, k], error[:, tag], FEATURES)
        squares += gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
        change = pairs - both.sum(axis=(0, 1)) - 0.01 * moves
        move_squares += change**2
        moves += 0.5 * change / np.sqrt(move_squares)
    return weights, moves


def best_tags(scores: np.ndarray, moves: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The most likely tags of all chains; ``rows`` numbers the chain of each token."""
    tags = np.zeros(len(scores), np.int8)
    # However its neighbours are tagged, a token this far behind as a secret is outside.
    gain = max(
        moves[a, y] + moves[y, b] - moves[a, OUTSIDE] - moves[OUTSIDE, b]
        for a in range(3) for b in range(3) for y in (BEGIN, INSIDE)
    )
    edge = np.abs(moves).max() * 2
    open_ = np.flatnonzero(scores[:, 1:].max(axis=1) - scores[:, OUTSIDE] > -max(gain, edge))
    if not len(open_):
        return tags
    breaks = np.flatnonzero((np.diff(open_) > 1) | (np.diff(rows[open_]) > 0)) + 1
    for run in np.split(open_, breaks):
        first, last = run[0], run[-1]
        total = scores[first].copy()
        if first and rows[first - 1] == rows[first]:
            total += moves[OUTSIDE]
        back = []
        for at in run[1:]:
            ways = total[:, None] + moves
            back.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + scores[at]
        if last + 1 < len(rows) and rows[last + 1] == rows[last]:
            total = total + moves[:, OUTSIDE]
        tag = int(total.argmax())
        tags[last] = tag
        for at, choice in zip(run[-2::-1], reversed(back)):
            tag = tags[at] = choice[tag]
    return tags


def fit_secrets(docs: DataFrame, max_docs: int = TRAINING_DOCS) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on at most ``max_docs`` documents, as many of them with finds as there are, in one task.

    They are chosen by id alone, so no other text leaves its task. Rows without an id don't train;
    of rows that share one, the smallest text does.
    """
    hint = F.greatest(*[F.coalesce(F.col("text").rlike(x), F.lit(False)) for x in _HINTS[:2]])
    short = docs.select("doc_id", "text").filter("doc_id IS NOT NULL AND octet_length(text) < 20000")
    known = cut_lineage(short.groupBy("doc_id").agg(F.max(hint).alias("hit")), "hints")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.filter("hit").orderBy(*order).limit(max_docs * 2 // 3)
    chosen = chosen.unionByName(known.filter("NOT hit").orderBy(*order).limit(max_docs // 3)).select("doc_id")
    texts = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [x for rows in batches for x in rows.column(0).to_pylist()]
        weights, moves = train(pa.array(sorted(texts), pa.string()))
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype("<f8").tobytes()], "moves": [moves.tobytes()]})

    model = texts.select("text").coalesce(1).mapInArrow(learn, "weights binary, moves binary").first()
    if model is None:
        return train(pa.array([], pa.string()))
    return np.frombuffer(model["weights"]).reshape(-1, 3), np.frombuffer(model["moves"]).reshape(3, 3)


def text_spans(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> dict[int, list[tuple[int, int, str]]]:
    """Spans (start, end, kind) in code points of each text that has any, by its index."""
    weights, moves = model
    found = {}
    for row in np.flatnonzero(_has_patterns(texts)).tolist():
        if spans := pattern_spans(texts[row].as_py()):
            found[row] = spans
    data, offsets = string_bytes(texts)
    starts, ends, rows, features = _tokens(data, offsets)
    scores = np.zeros((len(starts), 3))
    for k in range(features.shape[1]):
        scores += weights[features[:, k]]
    tags = best_tags(scores, moves, rows)
    tagged = np.flatnonzero(tags)
    new = tagged[(tags[tagged] == BEGIN) | ~np.isin(tagged - 1, tagged) | (rows[tagged] != rows[tagged - 1])]
    lasts = np.append(new[1:], len(tags))
    for first, limit in zip(new.tolist(), lasts.tolist()):
        last = first
        while last + 1 < limit and tags[last + 1] == INSIDE and rows[last + 1] == rows[first]:
            last += 1
        row = int(rows[first])
        raw = data[offsets[row] : offsets[row + 1]].tobytes()
        a = len(raw[: starts[first] - offsets[row]].decode())
        b = a + len(raw[starts[first] - offsets[row] : ends[last] - offsets[row]].decode())
        spans = found.setdefault(row, [])
        if all(b <= x or a >= y for x, y, _ in spans):
            spans.append((a, b, "learned"))
            spans.sort(key=lambda x: (x[0], KINDS.index(x[2])))
    return {row: spans for row, spans in found.items() if spans}


def redacted(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """``text`` with every span replaced by ``mark``; overlapping spans count as one."""
    parts, at = [], 0
    for a, b, _ in spans:
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], redact: bool = True) -> DataFrame:
    """Scan every whole text of ``docs``; one row for each row.

    Rows: ``row`` (a struct of all columns of ``docs``), n_assign, n_access, n_hex,
    base_sha256 (of the patterns' spans), spans (all of them as kind:start:end,
    joined by commas; code points, end exclusive) and, with ``redact``, the text
    without its secrets. Null texts count as empty and have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            column = rows.column(0).field("text")
            for first, texts in text_slices(column, _BYTES):
                found = text_spans(texts, model)
                spans = [found.get(k, []) for k in range(len(texts))]
                shown = [[f"{kind}:{a}:{b}" for a, b, kind in x] for x in spans]
                base = [",".join(s for s, x in zip(y, z) if x[2] != "learned") for y, z in zip(shown, spans)]
                columns = [rows.column(0).slice(first, len(texts))]
                columns += [pa.array([sum(x[2] == k for x in s) for s in spans], pa.int64()) for k in KINDS[:3]]
                columns += [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base])]
                columns += [pa.array([",".join(x) for x in shown])]
                if redact:
                    clean = texts.to_pylist()
                    for k, x in found.items():
                        clean[k] = redacted(clean[k], x)
                    columns.append(pa.array(clean, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row", "n_assign", "n_access", "n_hex", "base_sha256", "spans", *(["redacted"] if redact else [])]
    nested = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    ddl = (f"row {nested.schema['row'].dataType.simpleString()}, n_assign bigint, n_access bigint, n_hex bigint, "
           "base_sha256 string, spans string")
    return nested.mapInArrow(run, ddl + (", redacted string" if redact else ""))
