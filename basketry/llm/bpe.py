"""Byte-pair encoding by dynamic programming over the prefixes of each word.

Every prefix of a word has exactly one last token in the word's encoding. For a
prefix, the tokens that end there come from a suffix automaton of the
vocabulary; the right one is the token that can stand after the last token of
the prefix before it. Whether two tokens can stand side by side follows from the
merge ranks alone. Following the last tokens back from the end gives the ids.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.tokens import ChunkEncoder, text_slices

NEVER = 1 << 40
MAX_PAIRS = 2_000_000
WORD_END = "</w>"
_END_SHIFT = 0x1000  # moves a word's last symbol, which is another symbol than the same one inside a word


def symbols(token: str) -> str:
    """One character for each symbol that merging starts from."""
    if token.endswith(WORD_END) and len(token) > len(WORD_END):
        return token[: -len(WORD_END) - 1] + chr(ord(token[-len(WORD_END) - 1]) + _END_SHIFT)
    return token


class SuffixAutomaton:
    """All substrings of the words added, with the id of each word at its own state."""

    def __init__(self) -> None:
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length, self.word = [-1], [0], [-1]
        self.word_link: list[int] = []

    def _state(self, following: dict[str, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.word.append(-1)
        return len(self.next) - 1

    def _split(self, state: int, symbol: str, target: int) -> int:
        """A copy of ``target`` for its shorter strings, those that end after ``state``."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, word: str, word_id: int) -> None:
        last = 0
        for symbol in word:
            target = self.next[last].get(symbol)
            if target is not None:
                exact = self.length[target] == self.length[last] + 1
                last = target if exact else self._split(last, symbol, target)
                continue
            new, state = self._state({}, 0, self.length[last] + 1), last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][symbol]
                exact = self.length[target] == self.length[state] + 1
                self.link[new] = target if exact else self._split(state, symbol, target)
            last = new
        self.word[last] = word_id

    def finish(self) -> None:
        """For each state, find the longest word that is a suffix of its strings."""
        self.word_link = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.word_link[state] = state if self.word[state] >= 0 else self.word_link[self.link[state]]


class PrefixEncoder:
    """Encodes single words by a vocabulary whose every merge makes a token of its own."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.rank = {}
        made_by: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b = vocabulary[left], vocabulary[right]
            self.rank[a, b] = rank
            made = vocabulary[left + right]
            if made in made_by:
                raise ValueError(f"two merges make the token {left + right!r}")
            made_by[made] = (rank, a, b)
        self.automaton = SuffixAutomaton()
        for token, token_id in vocabulary.items():
            self.automaton.add(symbols(token), token_id)
        self.automaton.finish()
        # The pieces at a token's left and right edge while it is merged, and the merge that ends each.
        self.edges: tuple[dict, dict] = ({}, {})
        self.made_by = made_by
        self.fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """side 0: the left edge, 1: the right edge; smallest piece first."""
        found = self.edges[side].get(token)
        if found is None:
            found, until, piece = [], NEVER, token
            while True:
                found.append((piece, until))
                if piece not in self.made_by:
                    break
                until, *parts = self.made_by[piece]
                piece = parts[side]
            found.reverse()
            self.edges[side][token] = found
        return found

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens apart when they stand side by side.

        As pieces grow on both sides of the border, a merge over it happens if
        it comes before the merges that end its two pieces. Of equal merges
        the leftmost is done first.
        """
        known = self.fits.get((left, right))
        if known is None:
            a, b = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            known = True
            while True:
                over = self.rank.get((a[i][0], b[j][0]), NEVER)
                if over < a[i][1] and over <= b[j][1] and over < NEVER:
                    known = False
                    break
                if a[i][1] == b[j][1] == NEVER:
                    break
                if a[i][1] <= b[j][1]:
                    i += 1
                else:
                    j += 1
            if len(self.fits) >= MAX_PAIRS:
                self.fits.clear()
            self.fits[left, right] = known
        return known

    def encode(self, word: str) -> list[int]:
        """The ids of ``word``, given as one character for each starting symbol."""
        auto = self.automaton
        following, link, length, token, word_link = auto.next, auto.link, auto.length, auto.word, auto.word_link
        last = [-1]
        back = [0]
        state = matched = 0
        for end, symbol in enumerate(word, 1):
            while state and symbol not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(symbol, 0)
            matched = matched + 1 if state else 0
            at = word_link[state if matched == length[state] else link[state]] if state else 0
            while at:
                start = end - length[at]
                if not start or (last[start] >= 0 and self.can_follow(last[start], token[at])):
                    break
                at = word_link[link[at]]
            last.append(token[at] if at else -1)
            back.append(end - length[at])
        ids, at = [], len(word)
        while at:
            if last[at] < 0:
                raise ValueError("the vocabulary lacks a symbol of the text")
            ids.append(last[at])
            at = back[at]
        return ids[::-1]


class WordTokenizer:
    """Reads a ``tokenizers`` file of a BPE model with word ends and encodes chunks of text with it.

    Text is normalised and cut into words as the file says; ids of words come
    from ``PrefixEncoder``. Special tokens in a text get their own ids.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        self.names = {i: t for t, i in (vocabulary | self.special).items()}
        self.words = PrefixEncoder(vocabulary, [tuple(m) for m in spec["model"]["merges"]])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() and text.strip(" \t\n\r\v\f").isprintable():  # each character stands for itself
            return self.pattern.findall(text.lower())
        text = self.library.normalizer.normalize_str(unicodedata.normalize("NFC", text))
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.specials.split(text) if "<|" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in self._pieces(part):
                ids += self.words.encode(piece[:-1] + chr(ord(piece[-1]) + _END_SHIFT))
        return ids


_LOADED: dict[str, tuple[ChunkEncoder, np.ndarray]] = {}


def word_encoder(path: str) -> tuple[ChunkEncoder, np.ndarray]:
    """The encoder of ``path`` and the text of each id in UTF-8, built once per worker."""
    if path not in _LOADED:
        tokenizer = WordTokenizer(path)
        names = np.full(max(tokenizer.names) + 1, b"", dtype=object)
        for i, name in tokenizer.names.items():
            names[i] = name.encode()
        _LOADED[path] = (ChunkEncoder(lambda chunks: map(tokenizer.encode, chunks)), names)
    return _LOADED[path]


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids again.

    Rows: doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded text, the tokens joined by
    spaces) and, with ``with_ids``, ids and decoded. One row for each row of
    ``docs``, repeated or not; a null text counts as empty and has no tokens.
    Other columns are ignored.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *(["ids", "decoded"] if with_ids else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, token_text = word_encoder(tokenizer)
        for rows in batches:
            for first, texts in text_slices(rows.column(1)):
                ids, sizes = encode(texts)
                ends = np.cumsum(sizes)
                raw = memoryview(ids.astype("<u4").tobytes())
                hashes: tuple[list, list] = ([], [])
                decoded = []
                for size, end in zip(sizes.tolist(), ends.tolist()):
                    text = b" ".join(token_text[ids[end - size : end]].tolist())
                    hashes[0].append(hashlib.sha256(raw[4 * (end - size) : 4 * end]).hexdigest())
                    hashes[1].append(hashlib.sha256(text).hexdigest())
                    if with_ids:
                        decoded.append(text.decode())
                columns = [rows.column(0).slice(first, len(texts)), pa.array(sizes), *map(pa.array, hashes)]
                if with_ids:
                    bounds = pa.array(np.append(0, ends).astype(np.int32))
                    columns += [pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    ddl = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    rows = docs.select(docs["doc_id"].cast("bigint"), docs["text"])
    return rows.mapInArrow(run, ddl + (", ids array<int>, decoded string" if with_ids else ""))
