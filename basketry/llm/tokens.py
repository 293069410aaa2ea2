"""Token ids of whole texts, with every distinct chunk of text encoded once per worker.

A text is cut before each run of ASCII white space that follows a visible
character, and between an ASCII letter and a punctuation mark after it. None of the supported tokenizers joins text across such a cut, so
the ids of a text are the ids of its chunks, one after the other. Chunks repeat
a lot: each batch is reduced to its distinct chunks, only those unseen so far
are encoded, and the ids of the batch are gathered with numpy. For a tokenizer
that ignores case and kinds of white space, chunks that differ in these alone
count as one.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# The kind of each byte: white space, ASCII letter, punctuation mark, or any other.
_IS_SPACE, _IS_LETTER, _IS_MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[_SPACE] = _IS_SPACE
_KINDS[[*range(65, 91), *range(97, 123)]] = _IS_LETTER
_KINDS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = _IS_MARK
# White space beside the six characters of ASCII, and the start of special
# tokens; texts that hold one are encoded uncut.
_OTHER_SPACE = "[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{180e}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]|<\\|"
# Bytes as a tokenizer sees them that lower-cases texts and takes all white space for spaces.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[9:14] = 32
# A word of Latin letters alone, with at most one space before it.
_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LINE_WORDS = 32
MAX_CACHED = 700_000
SLICE_BYTES = 4 << 20


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``[start, start + length)``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of strings into runs of about ``max_bytes``, each with its first row's index."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)))
    row = 0
    while row < len(texts):
        done = int(ends[row - 1]) if row else 0
        last = max(row + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield row, texts.slice(row, last - row)
        row = last


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings, and the offset at which each starts (one more for the end)."""
    if texts.type != pa.large_binary():
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def _translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes, without an index of eight bytes for each."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), np.uint8)


def _fold(data: np.ndarray, kinds: np.ndarray, untouched: list[slice]) -> np.ndarray:
    """Lower-case ASCII letters and spaces for other white space, but for the ranges that stay ``untouched``.

    A letter before a byte outside ASCII stays too: an accent may follow, and some accents
    join with the small letter only.
    """
    folded = _translate(data, _FOLDED)
    before = np.flatnonzero((data[1:] > 127) & (kinds[:-1] == _IS_LETTER))
    folded[before] = data[before]
    for part in untouched:
        folded[part] = data[part]
    return folded


def ignores_case(tokenizer: dict) -> bool:
    """Whether a ``tokenizers`` file lower-cases texts and makes white space spaces, and does nothing else that sees either."""
    steps = (tokenizer.get("normalizer") or {}).get("normalizers", [])
    spaces = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    others = [x for x in steps if x not in ({"type": "NFC"}, {"type": "Lowercase"}, spaces)]
    special = all(x["content"].startswith("<|") and not x["normalized"] for x in tokenizer.get("added_tokens", []))
    return {"type": "Lowercase"} in steps and spaces in steps and not others and special


class ChunkEncoder:
    """Turns arrays of texts into token ids with ``encode``, a function from chunks to their ids.

    ``folds`` says that ids depend neither on the case of ASCII letters nor on the kind of white space.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], folds: bool = False):
        self.encode = encode
        self.folds = folds
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, np.uint32)
        self.used = 0

    def _encode_all(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all ``chunks`` in one array, where those of each chunk start, and how many they are."""
        found = [np.asarray(x, dtype=np.uint32) for x in self.encode(chunks)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate([*found, np.empty(0, np.uint32)]), np.cumsum(sizes) - sizes, sizes

    def _learn(self, chunks: list[str]) -> None:
        ids, starts, sizes = self._encode_all(chunks)
        known, total = len(self.index), len(ids)
        while known + len(chunks) > len(self.starts):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.sizes[known : known + len(chunks)] = sizes
        self.starts[known : known + len(chunks)] = self.used + starts
        self.ids[self.used : self.used + total] = ids
        self.used += total
        self.index.update(zip(chunks, range(known, known + len(chunks))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (null: empty) in order, and the number of ids of each text."""
        data, offsets = string_bytes(texts)
        rows = len(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(rows, np.int64)
        kinds = _translate(data, _KINDS)
        cut = np.empty(len(data), bool)
        cut[0] = True
        np.logical_and(kinds[1:] == _IS_SPACE, kinds[:-1] != _IS_SPACE, out=cut[1:])
        cut[1:] |= (kinds[1:] == _IS_MARK) & (kinds[:-1] == _IS_LETTER)
        whole = np.asarray(pc.fill_null(pc.match_substring_regex(texts, _OTHER_SPACE), False))
        for row in np.flatnonzero(whole):
            cut[offsets[row] : offsets[row + 1]] = False
        filled = offsets[:-1][offsets[:-1] < offsets[1:]]
        cut[filled] = True
        if self.folds:
            data = _fold(data, kinds, [slice(offsets[row], offsets[row + 1]) for row in np.flatnonzero(whole)])
        firsts = np.flatnonzero(cut)
        bounds = np.append(firsts, len(data)).astype(np.int32)
        chunks = pa.StringArray.from_buffers(len(firsts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) + len(distinct) > MAX_CACHED:
            self._forget()
        codes = np.fromiter(map(self.index.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(codes < 0)
        if len(new):
            codes[new] = np.arange(len(self.index), len(self.index) + len(new))
            self._learn([distinct[k] for k in new.tolist()])
        # The ids of each distinct chunk as one value of bytes, which Arrow then lines up.
        sizes = self.sizes[codes]
        values = self.ids[gather(self.starts[codes], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)]) * values.itemsize
        known = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(values)])
        found, ends = string_bytes(known.take(chunks.indices))
        return found.view(np.uint32), np.diff(ends[np.searchsorted(firsts, offsets)] // values.itemsize)


class LineEncoder(ChunkEncoder):
    """As ``ChunkEncoder``, with words joined to lines, which costs half; ``suffix`` marks the tokens that end a word."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], vocabulary: dict[str, int], suffix: str):
        super().__init__(encode, folds=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode_all(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        single = np.fromiter((x is not None for x in map(_WORD.fullmatch, chunks)), bool, len(chunks))
        words = list(compress(chunks, single))
        lines = [" ".join(words[at : at + LINE_WORDS]) for at in range(0, len(words), LINE_WORDS)]
        ids = np.fromiter(chain.from_iterable(self.encode(lines)), np.uint32)
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(words):  # a word of no token, or of several parts
            return super()._encode_all(chunks)
        others, other_starts, other_sizes = super()._encode_all(list(compress(chunks, ~single)))
        starts, sizes = np.empty((2, len(chunks)), np.int64)
        sizes[single], sizes[~single] = np.diff(stops, prepend=0), other_sizes
        starts[single], starts[~single] = stops - sizes[single], len(ids) + other_starts
        return np.concatenate([ids, others]), starts, sizes


_LOADED: dict[str, ChunkEncoder] = {}


def library_encoder(path: str) -> ChunkEncoder:
    """The encoder of a ``tokenizers`` JSON file, loaded once per worker; adds no special tokens."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        folds, suffix = ignores_case(settings), settings["model"].get("end_of_word_suffix")

        def encode(chunks: list[str]) -> Iterable[Sequence[int]]:
            return (x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False))

        by_lines = folds and suffix
        _LOADED[path] = LineEncoder(encode, tokenizer.get_vocab(), suffix) if by_lines else ChunkEncoder(encode, folds)
    return _LOADED[path]
