"""Runs of words that repeat with a fixed period, by a dictionary of basic factors.

For each power of two, every stretch of that many words gets a name, equal for equal
stretches of one text. A name for twice the length comes from two names side by side.
Within a run, the next place where a stretch occurs again lies one period further on, as
long as the stretch is no shorter than the period. So where neighbouring stretches all
come back at the same distance, in an arithmetic progression, that distance is proposed
as a period; the run reaches from the first of them to the end of the last one's next
occurrence, and can't be extended. Each period is looked for at one length only, the
smallest power of two that is no shorter, so no run is found twice.

Whole batches of texts are named with a few array operations. Stretches that occur once
in their text have no part in any run and are dropped before the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tokens import text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
_BYTES = 4 << 20


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key a number from 1, or 0 if it occurs once; and the place of its next occurrence, or -1."""
    names, following = np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int64)
    if len(keys) > 1:
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        following[order[:-1][same]] = order[1:][same]
        number = np.cumsum(np.append(True, ~same))
        again = np.append(False, same) | np.append(same, False)
        names[order[again]] = number[again]
    return names, following


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs of all texts: rows of (text, start, length, period), in this order.

    ``words`` numbers the words of all texts, one text after the other; text k has those from
    ``bounds[k]`` to ``bounds[k + 1]``. A run has at least LEAST_WORDS words and LEAST_PERIODS
    times its smallest period, and no word next to it continues it.
    """
    total = len(words)
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    longest = int(np.diff(bounds).max(initial=0))
    places = np.arange(total)
    names, following = _named(words + texts * (int(words.max(initial=0)) + 1))
    found, size = [np.empty((0, 3), np.int64)], 1
    while len(places):
        # Where stretches of ``size`` words come back after the same distance as their neighbours.
        again = following >= 0
        starts, distances = places[again], places[following[again]] - places[again]
        near = (distances <= size) & (2 * distances > size)
        starts, distances = starts[near], distances[near]
        first = np.ones(len(starts), bool)
        first[1:] = (starts[1:] != starts[:-1] + 1) | (distances[1:] != distances[:-1])
        firsts = np.flatnonzero(first)
        lasts = np.append(firsts[1:], len(starts))[: len(firsts)] - 1
        start, period = starts[firsts], distances[firsts]
        length = starts[lasts] + size + period - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
        if LEAST_PERIODS * size >= longest:
            break
        # Names of stretches twice as long: only those whose halves both occur again.
        dense = np.zeros(total + size, np.int64)
        dense[places] = names
        places = places[(names > 0) & (dense[places + size] > 0)]
        places = places[places + 2 * size <= bounds[texts[places] + 1]]
        names, following = _named(dense[places] * (total + 1) + dense[places + size])
        size *= 2
    runs = np.concatenate(found)
    text = texts[runs[:, 0]] if len(runs) else runs[:, 0]
    runs = np.column_stack([text, runs[:, 0] - bounds[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _longest_run(runs: np.ndarray) -> tuple[int, int, int] | None:
    """The run that holds its period most often, then the first, then the one of smallest period."""
    best = None
    for start, length, period in runs.tolist():
        if best is None or length * best[2] > best[1] * period:
            best = (start, length, period)
    return best


def _collapse(texts: pa.Array) -> dict[str, list]:
    """What :func:`collapse_runs` adds to each text."""
    numbers: dict[bytes, int] = {}
    split = [(text or "").encode().split() for text in texts.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in split], dtype=np.int64)])
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for x in split for w in x), np.int64, int(bounds[-1]))
    runs = periodic_runs(ids, bounds)
    edges = np.searchsorted(runs[:, 0], np.arange(len(split) + 1))
    out: dict[str, list] = {"runs": [], "longest": [], "collapsed": []}
    for row, words in enumerate(split):
        own = runs[edges[row] : edges[row + 1], 1:]
        if len(own):
            # A word goes if some run holds it after that run's first period.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        out["runs"].append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
        best = _longest_run(own)
        out["longest"].append(best and dict(zip(("start", "length", "period"), best)))
        out["collapsed"].append(b" ".join(words).decode())
    return out


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start:bigint,length:bigint,period:bigint>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and cut each of them down to its first period.

    All columns of ``docs`` go into the struct ``row``. ``runs`` lists the runs by start, then
    period, in words counted from 0; ``longest`` is the one with the most periods (of equal ones
    the first, then that of smallest period), or null. ``collapsed`` has the words that are left,
    joined by single spaces. Words are what ASCII white space separates. Null and empty texts
    have no words and no runs. Each text is handled by itself, in memory that grows with the
    longest one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at, part in text_slices(rows.column(0).field("text"), _BYTES):
                found = _collapse(part)
                types = {"runs": pa.list_(_RUN), "longest": _RUN, "collapsed": pa.string()}
                columns = [pa.array(found[name], kind) for name, kind in types.items()]
                yield pa.RecordBatch.from_arrays([rows.column(0).slice(at, len(part)), *columns], ["row", *types])

    nested = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    row = nested.schema["row"].dataType.simpleString()
    return nested.mapInArrow(run, f"row {row}, runs array<{_RUN_SQL}>, longest {_RUN_SQL}, collapsed string")
